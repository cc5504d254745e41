"""Queries over device log files: lines, headers, readings, runs and rejects.

Functions named `*_of` take DataFrames; the others take `(spark, tables_dir)`
and read the `log_files` table from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.functions.text import ACTIVE_STATE
from powertrail.operators import logs as L
from powertrail.operators import runs as R
from powertrail.sources.tables import log_files_table

# --------------------------------------------------------------------------
# DataFrame builders


def lines_of(files: DataFrame) -> DataFrame:
    """Usable numbered lines of every file (no shuffle)."""
    return L.usable_lines(files)


def classified_of(files: DataFrame, active_state: str = ACTIVE_STATE) -> DataFrame:
    """Classified usable lines."""
    return L.classify_lines(L.usable_lines(files.select("path", "content")), active_state)


def runs_v2_of(files: DataFrame, active_state: str = ACTIVE_STATE) -> DataFrame:
    """Emitted second-rules runs with path and run_no."""
    return R.runs_v2(R.parsed_runs(files, active_state))


def runs_v1_of(files: DataFrame, active_state: str = ACTIVE_STATE) -> DataFrame:
    return R.runs_v1(R.parsed_runs(files, active_state))


def quarantine_of(files: DataFrame) -> DataFrame:
    return L.quarantined_lines(classified_of(files))


# --------------------------------------------------------------------------
# Queries over the log_files table


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable line of every log file: path, line_no, line."""
    return lines_of(log_files_table(spark, tables_dir))


def device_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header line parsed into device id, raw address, province and city."""
    files = log_files_table(spark, tables_dir)
    return L.device_headers(classified_of(files))


def parsed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable, non-rejected reading, typed, with its file id and header."""
    files = log_files_table(spark, tables_dir)
    return L.readings_with_header(files).select(
        "path", "file_id", "line_no", "device_id", "province", "city", "state", "is_on",
        *L.ATTRS, "event_time")


def log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines the sessions jobs reject or report: path, line_no, line, reason."""
    return quarantine_of(log_files_table(spark, tables_dir))


def runs_v2_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed second-rules runs of every file, before any filter."""
    return runs_v2_of(log_files_table(spark, tables_dir)).select(*R.RUN_V2_COLUMNS)


def runs_v1_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed first-rules runs of every file, before any filter."""
    return runs_v1_of(log_files_table(spark, tables_dir)).select(*R.RUN_V1_COLUMNS)


def marked_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every on reading with its run number, start flag, emission flag and id."""
    return R.on_readings(log_files_table(spark, tables_dir)).select(
        "path", "line_no", "file_id", "run_no", "is_start", "emitted",
        F.concat_ws("-", "file_id", F.col("run_no").cast("string")).alias("session_id"))


def dropped_runs_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-rules runs that are never emitted, with the reason."""
    runs = R.all_runs_v2(R.parsed_runs(log_files_table(spark, tables_dir)))
    return runs.where(~F.col("emitted")).select(
        "path", "run_no", "device_id", "start_time", "n_readings",
        F.col("drop_reason").alias("reason"))


# --------------------------------------------------------------------------
# Check SQL (DuckDB, tables as views named like the tables). An
# independent formulation used by the tests: runs are found as "islands"
# (position among lines minus position among on lines), not by windows that
# carry state forward.

LOG_LINE_CTES = r"""
split_files AS (
    SELECT path, modified_at,
           list_transform(string_split(content, chr(10)),
                          lambda x: CASE WHEN suffix(x, chr(13)) THEN x[1:length(x) - 1] ELSE x END) AS p
    FROM log_files
),
usable_files AS (
    SELECT path, modified_at,
           CASE WHEN coalesce(list_position(p, ''), 0) > 0
                THEN p[1:list_position(p, '') - 1] ELSE p END AS u
    FROM split_files
),
usable_lines AS (
    SELECT path, modified_at, unnest(range(1, len(u) + 1)) AS line_no, unnest(u) AS line
    FROM usable_files
),
classified AS (
    SELECT path, modified_at, line_no, line, string_split(line, ',') AS f,
           string_split(line, ',')[1] = '/' AS is_reading
    FROM usable_lines
),
kept AS (
    SELECT * FROM classified
    WHERE NOT (is_reading AND (len(f) < 3 OR (coalesce(f[3] = 'poweron', false) AND len(f) < 9)))
),
headers AS (
    SELECT path, line_no, modified_at, substr(f[1], 4) AS device_id,
           CASE WHEN len(f) >= 2 THEN f[2] END AS address,
           CASE WHEN substr(f[2], 3, 2) IN ('黑龙', '内蒙') THEN 3 ELSE 2 END AS w
    FROM classified WHERE NOT is_reading
),
headers_split AS (
    SELECT path, line_no, modified_at, device_id, address,
           CASE WHEN address IS NULL OR address IN ('', 'None') THEN NULL
                ELSE nullif(substr(address, 3, w), '') END AS province,
           CASE WHEN address IS NULL OR address IN ('', 'None') THEN NULL
                ELSE nullif(substr(address, 3 + w), '') END AS city
    FROM headers
),
kept_hline AS (
    SELECT *, max(CASE WHEN NOT is_reading THEN line_no END)
                  OVER (PARTITION BY path ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hline,
           coalesce(is_reading AND f[3] = 'poweron', false) AS on_
    FROM kept
),
readings AS (
    SELECT r.path, string_split(split_part(r.path, '.', 1), '/')[-1] AS file_id, r.line_no,
           h.device_id, h.province, h.city, r.f[3] AS state, r.on_ AS is_on,
           r.f[4] AS attr1, r.f[5] AS attr2, r.f[6] AS attr3, r.f[7] AS attr4, r.f[8] AS attr5,
           r.f[9] AS event_time, r.hline
    FROM kept_hline r LEFT JOIN headers_split h ON h.path = r.path AND h.line_no = r.hline
    WHERE r.is_reading
),
positions AS (
    SELECT path, line_no, is_reading, on_,
           row_number() OVER (PARTITION BY path ORDER BY line_no) AS pos_all
    FROM kept_hline
),
next_reading AS (
    SELECT path, line_no, on_,
           row_number() OVER (PARTITION BY path ORDER BY line_no) AS pos_r,
           lead(on_) OVER (PARTITION BY path ORDER BY line_no) AS next_on
    FROM positions WHERE is_reading
),
islands_v2 AS (
    SELECT path, line_no, pos_all - row_number() OVER (PARTITION BY path ORDER BY line_no) AS island
    FROM positions WHERE on_
),
runs_v2_raw AS (
    SELECT path, island, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS n
    FROM islands_v2 GROUP BY path, island
),
runs_v2_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY first_line) AS run_no FROM runs_v2_raw
),
runs_v2_every AS (
    SELECT a.path, a.run_no, fr.file_id, fr.device_id, fr.province, fr.city,
           fr.file_id || '-' || CAST(a.run_no AS VARCHAR) AS session_id,
           a.n AS n_readings, fr.event_time AS start_time, lr.event_time AS end_time,
           fr.attr1, fr.attr2, fr.attr3, fr.attr4, fr.attr5, nr.next_on
    FROM runs_v2_numbered a
    JOIN readings fr ON fr.path = a.path AND fr.line_no = a.first_line
    JOIN readings lr ON lr.path = a.path AND lr.line_no = a.last_line
    JOIN next_reading nr ON nr.path = a.path AND nr.line_no = a.last_line
),
runs_v2 AS (
    SELECT path, run_no, device_id, session_id, n_readings, start_time, end_time,
           attr1, attr2, attr3, attr4, attr5, province, city
    FROM runs_v2_every WHERE next_on = false
),
islands_v1 AS (
    SELECT path, line_no, pos_r - row_number() OVER (PARTITION BY path ORDER BY line_no) AS island
    FROM next_reading WHERE on_
),
runs_v1_raw AS (
    SELECT path, island, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS n
    FROM islands_v1 GROUP BY path, island
),
runs_v1 AS (
    SELECT fr.device_id, fr.province, fr.city, fr.attr1, fr.attr2, fr.attr3, fr.attr4, fr.attr5,
           fr.event_time AS start_time, lr.event_time AS end_time, a.n AS n_readings
    FROM runs_v1_raw a
    JOIN readings fr ON fr.path = a.path AND fr.line_no = a.first_line
    JOIN readings lr ON lr.path = a.path AND lr.line_no = a.last_line
    JOIN next_reading nr ON nr.path = a.path AND nr.line_no = a.last_line
    WHERE nr.next_on = false
)"""

LOG_LINES_SQL = f"WITH {LOG_LINE_CTES} SELECT path, line_no, line FROM usable_lines"

DEVICE_HEADERS_SQL = (f"WITH {LOG_LINE_CTES} SELECT path, line_no, device_id, address, province, city "
                      "FROM headers_split")

PARSED_READINGS_SQL = (f"WITH {LOG_LINE_CTES} SELECT path, file_id, line_no, device_id, province, "
                       "city, state, is_on, attr1, attr2, attr3, attr4, attr5, event_time FROM readings")

LOG_QUARANTINE_SQL = f"""WITH {LOG_LINE_CTES}
SELECT path, line_no, line,
       CASE WHEN is_reading THEN 'short_reading' ELSE 'header_without_address' END AS reason
FROM classified
WHERE (is_reading AND (len(f) < 3 OR (coalesce(f[3] = 'poweron', false) AND len(f) < 9)))
   OR (NOT is_reading AND len(f) < 2)"""

SECOND_RULES_RUNS_SQL = f"""WITH {LOG_LINE_CTES}
SELECT device_id, session_id, n_readings, start_time, end_time,
       attr1, attr2, attr3, attr4, attr5, province, city FROM runs_v2"""

FIRST_RULES_RUNS_SQL = f"WITH {LOG_LINE_CTES} SELECT * FROM runs_v1"

DROPPED_SECOND_RULES_RUNS_SQL = f"""WITH {LOG_LINE_CTES}
SELECT path, run_no, device_id, start_time, n_readings,
       CASE WHEN next_on THEN 'replaced_after_header' ELSE 'file_end' END AS reason
FROM runs_v2_every WHERE next_on IS NULL OR next_on"""

MARKED_RUNS_SQL = f"""WITH {LOG_LINE_CTES}
SELECT i.path, i.line_no, string_split(split_part(i.path, '.', 1), '/')[-1] AS file_id, a.run_no,
       i.line_no = a.first_line AS is_start, coalesce(e.next_on = false, false) AS emitted,
       string_split(split_part(i.path, '.', 1), '/')[-1] || '-' || CAST(a.run_no AS VARCHAR) AS session_id
FROM islands_v2 i
JOIN runs_v2_numbered a ON a.path = i.path AND a.island = i.island
JOIN runs_v2_every e ON e.path = a.path AND e.run_no = a.run_no"""

PER_FILE_RUNS_SQL = f"""WITH {LOG_LINE_CTES}
SELECT path, run_no, device_id, session_id, n_readings, start_time, end_time,
       attr1, attr2, attr3, attr4, attr5, province, city FROM runs_v2"""
