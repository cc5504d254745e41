"""The sessions jobs: raw log files to the sessions of active devices.

* Second rules (`sessions_v2`): closed runs with ids `<file id>-<run number>`,
  filtered to runs of at least `min_readings` readings, then to devices with at
  least `min_sessions` such runs.
* First rules (`sessions_v1`): the same filters over runs whose headers do not
  split them; a ten-row preview in a fixed order is the quick look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.functions.text import ACTIVE_STATE
from powertrail.operators.filters import MIN_READINGS, MIN_SESSIONS, keep_active_devices
from powertrail.operators.logs import ATTRS
from powertrail.operators.runs import RUN_V1_COLUMNS, RUN_V2_COLUMNS, line_blocks, parsed_blocks, runs_of_blocks
from powertrail.plans.logs import LOG_LINE_CTES, runs_v1_of, runs_v2_of
from powertrail.sources.tables import log_files_table

PREVIEW_ROWS = 10
PREVIEW_ORDER = ["device_id", "start_time", "end_time", "n_readings", "province", "city", *ATTRS]


def sessions_v2_of(files: DataFrame, min_readings: int = MIN_READINGS,
                   min_sessions: int = MIN_SESSIONS, active_state: str = ACTIVE_STATE,
                   keep_bookkeeping: bool = False) -> DataFrame:
    """Filtered second-rules sessions; with path and run_no when asked."""
    kept = keep_active_devices(runs_v2_of(files, active_state), min_readings, min_sessions)
    return kept if keep_bookkeeping else kept.select(*RUN_V2_COLUMNS)


def sessions_v2_of_lines(lines: DataFrame, min_readings: int = MIN_READINGS,
                         min_sessions: int = MIN_SESSIONS,
                         active_state: str = ACTIVE_STATE) -> DataFrame:
    """Filtered second-rules sessions from numbered lines (path, line_no, line) of logs of any length."""
    runs = runs_of_blocks(parsed_blocks(line_blocks(lines), active_state)).where("emitted")
    return keep_active_devices(runs, min_readings, min_sessions).select(*RUN_V2_COLUMNS)


def sessions_v2_of_blocks(blocks: DataFrame, min_readings: int = MIN_READINGS, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Filtered second-rules sessions of logs in blocks (path, block, _lines), each log of any length."""
    runs = runs_of_blocks(parsed_blocks(blocks)).where("emitted")
    return keep_active_devices(runs, min_readings, min_sessions).select(*RUN_V2_COLUMNS)


def sessions_v1_of(files: DataFrame, min_readings: int = MIN_READINGS,
                   min_sessions: int = MIN_SESSIONS, active_state: str = ACTIVE_STATE) -> DataFrame:
    return keep_active_devices(runs_v1_of(files, active_state), min_readings, min_sessions) \
        .select(*RUN_V1_COLUMNS)


def preview_of(sessions_v1: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first `n` sessions in a total order (NULLs first, text by code point)."""
    return sessions_v1.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(n)


def sessions_v2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-rules sessions of active devices, from the log_files table."""
    return sessions_v2_of(log_files_table(spark, tables_dir))


def sessions_v1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-rules sessions of active devices, from the log_files table."""
    return sessions_v1_of(log_files_table(spark, tables_dir))


def sessions_v1_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten first-rules sessions in a fixed order."""
    return preview_of(sessions_v1_job(spark, tables_dir))


# Check SQL (DuckDB): the thresholds as a window count per device.

SECOND_RULES_SESSIONS_SQL = f"""WITH {LOG_LINE_CTES},
long_runs AS (SELECT * FROM runs_v2 WHERE n_readings >= 2),
counted AS (SELECT *, count(*) OVER (PARTITION BY device_id) AS k FROM long_runs)
SELECT device_id, session_id, n_readings, start_time, end_time,
       attr1, attr2, attr3, attr4, attr5, province, city FROM counted WHERE k >= 4"""

FIRST_RULES_SESSIONS_SQL = f"""WITH {LOG_LINE_CTES},
long_runs AS (SELECT * FROM runs_v1 WHERE n_readings >= 2),
counted AS (SELECT *, count(*) OVER (PARTITION BY device_id) AS k FROM long_runs)
SELECT device_id, province, city, attr1, attr2, attr3, attr4, attr5,
       start_time, end_time, n_readings FROM counted WHERE k >= 4"""

SESSION_CTES = f"""{LOG_LINE_CTES},
long_runs_v2 AS (SELECT * FROM runs_v2 WHERE n_readings >= 2),
counted_v2 AS (SELECT *, count(*) OVER (PARTITION BY device_id) AS k FROM long_runs_v2),
sessions_v2 AS (
    SELECT path, run_no, device_id, session_id, n_readings, start_time, end_time,
           attr1, attr2, attr3, attr4, attr5, province, city FROM counted_v2 WHERE k >= 4
),
durations AS (
    SELECT *, CASE WHEN regexp_full_match(start_time, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}')
                   THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END AS start_ts,
              CASE WHEN regexp_full_match(end_time, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}')
                   THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END AS end_ts
    FROM sessions_v2
)"""

FIRST_RULES_PREVIEW_SQL = f"""{FIRST_RULES_SESSIONS_SQL}
ORDER BY device_id NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST, n_readings NULLS FIRST,
         province NULLS FIRST, city NULLS FIRST, attr1 NULLS FIRST, attr2 NULLS FIRST,
         attr3 NULLS FIRST, attr4 NULLS FIRST, attr5 NULLS FIRST
LIMIT 10"""
