"""Reports about the log files themselves: profiles, states, odd lines, devices.

Each function takes `(spark, tables_dir)` and reads `log_files` there.
Counts that only need one file's text are computed inside that file's row
(no shuffle); per-device reports are aggregates with partial combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powertrail.functions.text import ACTIVE_STATE, province_city, strip_one_cr_sql
from powertrail.functions.timefmt import minutes_between, parse_minute
from powertrail.operators import logs as L
from powertrail.operators.pinning import pinned
from powertrail.operators.staging import materialize
from powertrail.plans.logs import LOG_LINE_CTES, classified_of
from powertrail.sources.tables import log_files_table


def _headers(lines: DataFrame) -> DataFrame:
    c = L.classify_lines(lines)
    return c.where(~F.col("is_reading")).select("path", "line_no", "modified_at", *L.header_columns())


def state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per exact state text, with whether the on rule catches it."""
    c = classified_of(log_files_table(spark, tables_dir))
    r = c.where(F.col("is_reading") & ~F.col("rejected")).select("path", *L.reading_columns())
    return r.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.countDistinct("path").alias("n_files"),
    ).select("state", F.coalesce(F.col("state") == F.lit(ACTIVE_STATE), F.lit(False)).alias("is_on"),
             "n_readings", "n_files")


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings timed before the previous timed reading of the same header block."""
    r = L.readings_with_header(log_files_table(spark, tables_dir))
    r = r.withColumn("event_ts", parse_minute("event_time"))
    block = Window.partitionBy("path", "header_line").orderBy("line_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("prev_ts", F.last("event_ts", ignorenulls=True).over(block))
    return r.where(F.col("event_ts").isNotNull() & (F.col("event_ts") < F.col("prev_ts"))).select(
        "path", "line_no", "device_id", "event_time", "event_ts", "prev_ts",
        minutes_between("event_ts", "prev_ts").alias("minutes_back"))


def device_reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: timed readings and the longest silence between them.

    Within each header block of a file, readings with a readable time are put
    in time order; the gap before a reading is counted on that reading's day.
    A long gap flags a device that stopped reporting. Columns: device_id, day,
    n_readings, first_ts, last_ts, max_gap_minutes (NULL when the day has no
    earlier reading in the same block). The window works inside each file.
    """
    r = L.readings_with_header(log_files_table(spark, tables_dir))
    keys = ("path", "header_line", "line_no", "device_id")
    r = pinned(r.select(*keys, parse_minute("event_time").alias("event_ts")), keys).where(F.col("event_ts").isNotNull())
    block = Window.partitionBy("path", "header_line").orderBy("event_ts", "line_no")
    r = r.withColumn("_gap", minutes_between(F.lag("event_ts").over(block), F.col("event_ts")))
    return r.groupBy("device_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.max("_gap").alias("max_gap_minutes"))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading lines equal to the line right before them in the same file.

    Each line is compared with its predecessor inside the file's own row, so
    no file content is shuffled.
    """
    files = L.with_usable_array(log_files_table(spark, tables_dir), "path").withColumnRenamed("_lines", "_u")

    def repeats(i):
        line = F.element_at("_u", i)
        return (line == F.element_at("_u", i - 1)) & \
            (F.get(F.split(line, ",", -1), F.lit(0)) == F.lit(L.READING_MARK))

    positions = F.when(F.size("_u") >= 2, F.filter(F.sequence(F.lit(2), F.size("_u")), repeats)) \
        .otherwise(F.array().cast("array<int>"))
    return files.select("path", "_u", F.explode(positions).alias("_i")).select(
        "path", F.col("_i").cast("bigint").alias("line_no"), F.element_at("_u", F.col("_i")).alias("line"))


def file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, usable lines, headers, readings, rejects, CRLF and truncation.

    Everything is computed inside the file's row with array functions.
    """
    files = log_files_table(spark, tables_dir)
    return files.select(
        "path", "modified_at",
        F.expr(f"transform(split(content, '\\n', -1), x -> {strip_one_cr_sql('x')})").alias("_p"),
        "content",
    ).select(
        "path", "modified_at", "content", "_p",
        F.array_position("_p", F.lit("")).alias("_e"),
    ).select(
        "path", "modified_at",
        F.when(F.col("content") == "", F.lit(0))
         .otherwise(F.size("_p") - F.when(F.endswith("content", F.lit("\n")), 1).otherwise(0))
         .cast("bigint").alias("n_lines"),
        F.when(F.col("_e") > 0, F.slice("_p", F.lit(1), F.col("_e") - 1)).otherwise(F.col("_p"))
         .alias("_u"),
        F.contains("content", F.lit("\r\n")).alias("crlf"),
        F.when(F.col("_e") > 0,
               F.exists(F.slice("_p", F.col("_e").cast("int"), F.size("_p")), lambda x: x != F.lit("")))
         .otherwise(F.lit(False)).alias("truncated"),
    ).select(
        "path", "modified_at", "n_lines",
        F.size("_u").cast("bigint").alias("n_usable"),
        F.expr("size(filter(_u, x -> split(x, ',', -1)[0] != '/'))").cast("bigint").alias("n_headers"),
        F.expr("size(filter(_u, x -> split(x, ',', -1)[0] = '/'))").cast("bigint").alias("n_readings"),
        F.expr(
            "size(filter(_u, x -> split(x, ',', -1)[0] = '/' AND ("
            "size(split(x, ',', -1)) < 3 OR "
            f"(get(split(x, ',', -1), 2) = '{ACTIVE_STATE}' AND size(split(x, ',', -1)) < 9))))"
        ).cast("bigint").alias("n_rejected"),
        "crlf", "truncated",
    )


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: its last reading time, its arrival and the lag in minutes."""
    files = log_files_table(spark, tables_dir)
    lines = L.usable_lines(files.select("path", "content", "modified_at"), carry=("modified_at",))
    c = L.classify_lines(lines).where(F.col("is_reading") & ~F.col("rejected"))
    ts = parse_minute(F.get(F.col("fields"), F.lit(8)))
    per_file = c.select("path", "modified_at", ts.alias("event_ts")) \
        .where(F.col("event_ts").isNotNull()) \
        .groupBy("path", "modified_at").agg(F.max("event_ts").alias("last_event_ts"))
    return per_file.select("path", "last_event_ts", "modified_at",
                           minutes_between("last_event_ts", "modified_at").alias("lag_minutes"))


def retried_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose non-empty content was delivered under two or more paths, one row per path.

    Files with one `content_sha256` are deliveries of the same content;
    `n_files` counts them. Contents are read once, and only their fingerprints
    are shuffled.
    """
    files = log_files_table(spark, tables_dir).where(F.col("content") != "")
    keyed = materialize(files.select(F.sha2("content", 256).alias("content_sha256"), "path", "modified_at",
                                     F.char_length("content").cast("bigint").alias("n_chars")))
    repeated = keyed.groupBy("content_sha256").agg(F.count(F.lit(1)).alias("n_files")).where("n_files >= 2")
    return keyed.join(repeated, "content_sha256")


def address_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct header address with its province/city split and usage."""
    c = classified_of(log_files_table(spark, tables_dir))
    h = L.device_headers(c)
    agg = h.groupBy("address").agg(F.count(F.lit(1)).alias("n_headers"),
                                   F.countDistinct("device_id").alias("n_devices"))
    province, city = province_city("address")
    return agg.select("address", province.alias("province"), city.alias("city"),
                      "n_headers", "n_devices")


def device_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address a device reported, how often and when those files arrived."""
    files = log_files_table(spark, tables_dir)
    lines = L.usable_lines(files.select("path", "content", "modified_at"), carry=("modified_at",))
    h = _headers(lines)
    agg = h.groupBy("device_id", "address").agg(
        F.count(F.lit(1)).alias("n_headers"),
        F.countDistinct("path").alias("n_files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"))
    province, city = province_city("address")
    return agg.select("device_id", "address", province.alias("province"), city.alias("city"),
                      "n_headers", "n_files", "first_seen", "last_seen")


def device_file_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per header device: files and headers carrying it, readings under its headers."""
    files = log_files_table(spark, tables_dir)
    headers = L.device_headers(classified_of(files)).select("path", "device_id", F.lit(None).cast("boolean").alias("is_on"))
    readings = L.readings_with_header(files).where("header_line is not null").select("path", "device_id", "is_on")
    per_file = headers.union(readings).groupBy("path", "device_id").agg(
        F.count_if(F.col("is_on").isNull()).alias("headers"), F.count("is_on").alias("readings"), F.count_if("is_on").alias("on"))
    return per_file.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("headers").alias("n_headers"),
        F.sum("readings").alias("n_readings"), F.sum("on").alias("n_on"))


# --------------------------------------------------------------------------
# Check SQL (DuckDB, tables as views named like the tables).

_MINUTE_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} "
              "[0-9]{{1,2}}:[0-9]{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M') END")

STATE_COUNTS_SQL = f"""WITH {LOG_LINE_CTES}
SELECT state, coalesce(state = 'poweron', false) AS is_on, count(*) AS n_readings,
       count(DISTINCT path) AS n_files FROM readings GROUP BY ALL"""

LATE_READINGS_SQL = f"""WITH {LOG_LINE_CTES},
timed AS (SELECT *, {_MINUTE_TS.format(c="event_time")} AS event_ts FROM readings),
withprev AS (
    SELECT *, (SELECT max_by(p.event_ts, p.line_no) FROM timed p
               WHERE p.path = t.path AND p.hline IS NOT DISTINCT FROM t.hline
                 AND p.line_no < t.line_no AND p.event_ts IS NOT NULL) AS prev_ts
    FROM timed t)
SELECT path, line_no, device_id, event_time, event_ts, prev_ts,
       CAST(date_diff('minute', event_ts, prev_ts) AS BIGINT) AS minutes_back
FROM withprev WHERE event_ts < prev_ts"""

DUPLICATE_READINGS_SQL = f"""WITH {LOG_LINE_CTES}
SELECT a.path, a.line_no, a.line FROM usable_lines a JOIN usable_lines b
  ON a.path = b.path AND b.line_no = a.line_no - 1 AND a.line = b.line
WHERE string_split(a.line, ',')[1] = '/'"""

ARRIVAL_LAG_SQL = f"""WITH {LOG_LINE_CTES},
timed AS (SELECT path, {_MINUTE_TS.format(c="event_time")} AS event_ts FROM readings)
SELECT t.path, max(event_ts) AS last_event_ts, f.modified_at,
       CAST(date_diff('minute', max(event_ts), f.modified_at) AS BIGINT) AS lag_minutes
FROM timed t JOIN log_files f USING (path) WHERE event_ts IS NOT NULL GROUP BY t.path, f.modified_at"""

ADDRESS_SPLITS_SQL = f"""WITH {LOG_LINE_CTES}
SELECT address, any_value(province) AS province, any_value(city) AS city, count(*) AS n_headers,
       count(DISTINCT device_id) AS n_devices FROM headers_split GROUP BY address"""

DEVICE_ADDRESS_HISTORY_SQL = f"""WITH {LOG_LINE_CTES}
SELECT device_id, address, any_value(province) AS province, any_value(city) AS city,
       count(*) AS n_headers, count(DISTINCT path) AS n_files,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM headers_split GROUP BY device_id, address"""

DEVICE_FILE_SPREAD_SQL = f"""WITH {LOG_LINE_CTES},
h AS (SELECT device_id, count(DISTINCT path) AS n_files, count(*) AS n_headers
      FROM headers_split GROUP BY ALL),
r AS (SELECT device_id, count(*) AS n_readings, count(*) FILTER (WHERE is_on) AS n_on
      FROM readings WHERE hline IS NOT NULL GROUP BY ALL)
SELECT h.device_id, n_files, n_headers, coalesce(n_readings, 0), coalesce(n_on, 0)
FROM h LEFT JOIN r ON h.device_id IS NOT DISTINCT FROM r.device_id"""

FILE_PROFILE_SQL = f"""WITH {LOG_LINE_CTES},
u AS (SELECT path, count(*) AS n_usable,
             count(*) FILTER (WHERE NOT is_reading) AS n_headers,
             count(*) FILTER (WHERE is_reading) AS n_readings,
             count(*) FILTER (WHERE is_reading AND (len(f) < 3 OR
                    (coalesce(f[3] = 'poweron', false) AND len(f) < 9))) AS n_rejected
      FROM classified GROUP BY path)
SELECT f.path, f.modified_at,
       CASE WHEN f.content = '' THEN 0
            ELSE len(string_split(f.content, chr(10))) - CASE WHEN suffix(f.content, chr(10)) THEN 1 ELSE 0 END
       END AS n_lines,
       coalesce(n_usable, 0), coalesce(n_headers, 0), coalesce(n_readings, 0), coalesce(n_rejected, 0),
       contains(f.content, chr(13) || chr(10)) AS crlf,
       coalesce(len(list_filter(s.p[coalesce(list_position(s.p, ''), len(s.p) + 1):], lambda x: x <> '')) > 0,
                false) AS truncated
FROM log_files f JOIN split_files s USING (path) LEFT JOIN u USING (path)"""

RETRIED_FILES_SQL = """
SELECT sha256(content) AS content_sha256, path, modified_at, CAST(length(content) AS BIGINT) AS n_chars, n_files
FROM (SELECT *, count(*) OVER (PARTITION BY content) AS n_files FROM log_files WHERE content <> '')
WHERE n_files >= 2"""

DEVICE_READING_GAPS_SQL = f"""WITH {LOG_LINE_CTES},
timed AS (SELECT *, {_MINUTE_TS.format(c="event_time")} AS event_ts FROM readings),
g AS (SELECT *, date_diff('minute', lag(event_ts) OVER (PARTITION BY path, hline ORDER BY event_ts, line_no),
                          event_ts) AS gap
      FROM timed WHERE event_ts IS NOT NULL)
SELECT device_id, CAST(event_ts AS DATE) AS day, count(*) AS n_readings, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts, max(gap) AS max_gap_minutes
FROM g GROUP BY ALL"""
