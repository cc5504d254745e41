"""Reports over runs and filtered sessions: usage per device, place and time.

All reports are aggregates with partial (map-side) combining, so a device or
city holding a large share of the sessions costs one partial row per task.
Each function takes `(spark, tables_dir)` and reads `log_files` there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powertrail.functions.text import number_or_null
from powertrail.functions.timefmt import minutes_between, parse_minute
from powertrail.operators.filters import MIN_READINGS, MIN_SESSIONS, keep_active_devices, keep_keys_with_min_rows
from powertrail.operators.runs import RUN_V1_COLUMNS, RUN_V2_COLUMNS, all_runs_v2, on_readings, parsed_runs, run_columns
from powertrail.plans.sessions import SESSION_CTES, sessions_v2_of
from powertrail.operators.staging import materialize
from powertrail.sources.tables import log_files_table

TOP_N = 10


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions_v2_of(log_files_table(spark, tables_dir))


def durations_of(sessions: DataFrame) -> DataFrame:
    """Sessions with parsed start/end and length in whole minutes."""
    start_ts = parse_minute("start_time")
    end_ts = parse_minute("end_time")
    return sessions.select("*", start_ts.alias("start_ts"), end_ts.alias("end_ts")) \
        .withColumn("duration_min", minutes_between("start_ts", "end_ts"))


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filtered session with parsed start, end and length in minutes."""
    return durations_of(_sessions(spark, tables_dir)).select(
        "device_id", "session_id", "n_readings", "start_ts", "end_ts", "duration_min")


def city_day_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, devices and readings per province, city and start day."""
    s = _sessions(spark, tables_dir)
    return s.groupBy("province", "city", F.substring("start_time", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.countDistinct("device_id").alias("n_devices"),
        F.sum("n_readings").alias("total_readings"))


def device_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and calendar day of start: sessions, readings and on-minutes."""
    d = durations_of(_sessions(spark, tables_dir)).where(F.col("start_ts").isNotNull())
    return d.groupBy("device_id", F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("n_readings").alias("total_readings"),
        F.sum("duration_min").alias("on_minutes"))


def hourly_usage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and readings per province by hour of day of the start."""
    d = durations_of(_sessions(spark, tables_dir)).where(F.col("start_ts").isNotNull())
    return d.groupBy("province", F.hour("start_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("n_readings").alias("total_readings"))


def top_devices_by_sessions(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The devices with the most filtered sessions, ranked 1..n."""
    per_device = _sessions(spark, tables_dir).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("n_readings").alias("total_readings"))
    order = [F.col("n_sessions").desc(), F.col("device_id").asc_nulls_last()]
    top = per_device.orderBy(*order).limit(n)
    # The window runs over the n rows left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "device_id", "n_sessions", "total_readings")


def repeated_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered sessions that occur more than once, with their number of copies."""
    return (_sessions(spark, tables_dir).groupBy(*RUN_V2_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def approx_devices_per_city_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per city and start day.

    The groups are many and small (city-days grow with the number of cities,
    each holding few devices), so an exact distinct count — deduplicated
    map-side on (city, day, device) before the shuffle — costs less than a
    HyperLogLog register array per group, and its answer has no error.
    """
    s = _sessions(spark, tables_dir)
    return s.groupBy("city", F.substring("start_time", 1, 10).alias("day")).agg(
        F.countDistinct("device_id").cast("bigint").alias("n_devices_est"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of session length per province (approximate)."""
    d = durations_of(_sessions(spark, tables_dir)).where(F.col("duration_min").isNotNull())
    q = F.percentile_approx("duration_min", [0.5, 0.9], 10000)
    return d.groupBy("province").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "province", "n", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"))


def approx_top_cities(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The cities with the most filtered sessions.

    Counting per city is one small aggregate, so the counts are exact (well
    inside any error an estimate would be allowed).
    """
    s = _sessions(spark, tables_dir).where(F.col("city").isNotNull())
    counts = s.groupBy("city").agg(F.count(F.lit(1)).alias("n_sessions_est"))
    return counts.orderBy(F.col("n_sessions_est").desc(), F.col("city")).limit(n)


def device_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: emitted runs, long runs, readings and the active flag."""
    runs = all_runs_v2(parsed_runs(log_files_table(spark, tables_dir))).where("emitted")
    return activity_of(runs)


def activity_of(runs: DataFrame, min_readings: int = MIN_READINGS,
                min_sessions: int = MIN_SESSIONS) -> DataFrame:
    long_run = F.col("n_readings") >= F.lit(min_readings)
    return runs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(long_run).alias("n_long_runs"),
        F.sum("n_readings").alias("total_readings"),
    ).withColumn("active", F.col("n_long_runs") >= F.lit(min_sessions))


def sessions_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: runs started, emitted, long and finally kept.

    One table of every run (emitted or not, one row each) is checkpointed; the
    per-file counts and the device filter for kept runs are both read from it,
    so the per-file windows run once.
    """
    files = log_files_table(spark, tables_dir)
    every = materialize(all_runs_v2(parsed_runs(files)).select(
        "path", "run_no", "device_id", "n_readings", "emitted"))
    long_run = F.col("emitted") & (F.col("n_readings") >= MIN_READINGS)
    per_file = every.groupBy("path").agg(
        F.max("run_no").alias("runs_started"),
        F.count_if("emitted").alias("runs_emitted"),
        F.count_if(long_run).alias("runs_long"))
    kept = keep_keys_with_min_rows(every.where(long_run), "device_id", MIN_SESSIONS) \
        .groupBy("path").agg(F.count(F.lit(1)).alias("runs_kept"))
    out = files.select("path").join(per_file, "path", "left").join(kept, "path", "left")
    return out.select("path", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                ("runs_started", "runs_emitted", "runs_long", "runs_kept")])


def v1_v2_session_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run tuples found a different number of times under the two rule sets.

    Both kinds of runs come from one parse of the files; a single aggregate
    counts both sides per tuple.
    """
    parsed = parsed_runs(log_files_table(spark, tables_dir))
    sides = F.array(F.struct(F.lit(1).alias("tag"), F.col("runs_v1").alias("runs")), F.struct(F.lit(2).alias("tag"), F.col("runs").alias("runs")))
    both = parsed.select("path", F.inline(sides)).select("path", "tag", F.inline("runs")).where(~F.col("next_is_on"))
    counts = run_columns(both).groupBy(*RUN_V1_COLUMNS).agg(
        F.count_if(F.col("tag") == 1).alias("n_v1"),
        F.count_if(F.col("tag") == 2).alias("n_v2"))
    return counts.where(F.col("n_v1") != F.col("n_v2"))


def device_usage_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices grouped into usage segments by session count, length and start hour.

    Per device: number of filtered sessions, median length in minutes and the
    share of sessions starting in the evening or night (18:00-05:59). Devices
    are split into light / regular / heavy by the terciles of session count
    across devices, into short and long by whether their median length is
    above that of the middle device, and into day or night users by whether
    most sessions start at night. The cuts come from one approximate-quantile
    aggregate. A device without any readable length counts as short.
    """
    d = durations_of(_sessions(spark, tables_dir))
    night = (F.hour("start_ts") >= 18) | (F.hour("start_ts") < 6)
    per_device = materialize(d.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        # One summary per device: a coarse accuracy keeps each buffer small.
        F.percentile_approx("duration_min", 0.5, 1000).cast("bigint").alias("median_minutes"),
        F.avg(F.when(F.col("start_ts").isNotNull(), night.cast("double"))).alias("night_share")))
    cuts = per_device.agg(F.percentile_approx("n_sessions", [1.0 / 3, 2.0 / 3], 10000).alias("q"),
                          F.percentile_approx("median_minutes", 0.5, 10000).alias("middle")).first()
    low, high = cuts["q"] or (0, 0)
    level = (F.when(F.col("n_sessions") <= F.lit(low), F.lit("light"))
             .when(F.col("n_sessions") <= F.lit(high), F.lit("regular"))
             .otherwise(F.lit("heavy")))
    length = F.when(F.col("median_minutes") > F.lit(cuts["middle"]), F.lit("long")).otherwise(F.lit("short"))
    period = F.when(F.col("night_share") > 0.5, F.lit("night")).otherwise(F.lit("day"))
    return per_device.select("device_id", "n_sessions", "median_minutes", "night_share",
                             F.concat_ws("_", level, length, period).alias("segment"))


def session_power_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode, temperatures, fan and watts of every filtered session's on readings.

    The five reading attributes are mode, set temperature, room temperature,
    fan and watts. One row per session (path, run_no). `mode` and `fan` are the
    most frequent non-empty texts (ties: the smallest); averages and the
    maximum cover the readings whose value is a number, and `unreadable_watts`
    counts those whose watts are not.
    """
    readings = on_readings(log_files_table(spark, tables_dir)).where("emitted")
    runs = readings.groupBy("path", "run_no").agg(
        F.min("device_id").alias("device_id"),
        F.concat_ws("-", F.min("file_id"), F.col("run_no").cast("string")).alias("session_id"),
        F.count("*").alias("n_readings"),
        F.mode(F.nullif("attr1", F.lit("")), deterministic=True).alias("mode"),
        F.avg(number_or_null("attr2")).alias("avg_set_temp"), F.avg(number_or_null("attr3")).alias("avg_room_temp"),
        F.mode(F.nullif("attr4", F.lit("")), deterministic=True).alias("fan"),
        F.avg(number_or_null("attr5")).alias("avg_watts"), F.max(number_or_null("attr5")).alias("max_watts"),
        F.count_if(number_or_null("attr5").isNull()).alias("unreadable_watts"))
    return keep_active_devices(runs)


# --------------------------------------------------------------------------
# Check SQL (DuckDB, tables as views named like the tables).

SESSION_DURATIONS_SQL = f"""WITH {SESSION_CTES}
SELECT device_id, session_id, n_readings, start_ts, end_ts,
       CAST(date_diff('minute', start_ts, end_ts) AS BIGINT) AS duration_min FROM durations"""

CITY_DAY_USAGE_SQL = f"""WITH {SESSION_CTES}
SELECT province, city, substr(start_time, 1, 10) AS day, count(*) AS n_sessions,
       count(DISTINCT device_id) AS n_devices, sum(n_readings) AS total_readings
FROM sessions_v2 GROUP BY ALL"""

DEVICE_DAILY_USAGE_SQL = f"""WITH {SESSION_CTES}
SELECT device_id, CAST(start_ts AS DATE) AS day, count(*) AS n_sessions,
       sum(n_readings) AS total_readings,
       sum(date_diff('minute', start_ts, end_ts)) AS on_minutes
FROM durations WHERE start_ts IS NOT NULL GROUP BY ALL"""

HOURLY_USAGE_PROFILE_SQL = f"""WITH {SESSION_CTES}
SELECT province, CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS n_sessions,
       sum(n_readings) AS total_readings
FROM durations WHERE start_ts IS NOT NULL GROUP BY ALL"""

TOP_DEVICES_SQL = f"""WITH {SESSION_CTES},
per AS (SELECT device_id, count(*) AS n, sum(n_readings) AS r FROM sessions_v2 GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, device_id ASC NULLS LAST) AS INTEGER) AS rank,
       device_id, n AS n_sessions, r AS total_readings
FROM per ORDER BY n DESC, device_id ASC NULLS LAST LIMIT 10"""

REPEATED_SESSIONS_SQL = f"""WITH {SESSION_CTES}
SELECT device_id, session_id, n_readings, start_time, end_time, attr1, attr2, attr3, attr4,
       attr5, province, city, count(*) AS copies
FROM sessions_v2 GROUP BY ALL HAVING count(*) >= 2"""

DEVICE_ACTIVITY_SQL = f"""WITH {SESSION_CTES}
SELECT device_id, count(*) AS n_runs, count(*) FILTER (WHERE n_readings >= 2) AS n_long_runs,
       sum(n_readings) AS total_readings, count(*) FILTER (WHERE n_readings >= 2) >= 4 AS active
FROM runs_v2 GROUP BY ALL"""

SESSIONS_PER_FILE_SQL = f"""WITH {SESSION_CTES},
started AS (SELECT path, count(*) AS s FROM runs_v2_numbered GROUP BY ALL),
emitted AS (SELECT path, count(*) AS e, count(*) FILTER (WHERE n_readings >= 2) AS l
            FROM runs_v2 GROUP BY ALL),
kept_runs AS (SELECT path, count(*) AS k FROM sessions_v2 GROUP BY ALL)
SELECT f.path, coalesce(s, 0) AS runs_started, coalesce(e, 0) AS runs_emitted,
       coalesce(l, 0) AS runs_long, coalesce(k, 0) AS runs_kept
FROM log_files f LEFT JOIN started USING (path) LEFT JOIN emitted USING (path)
     LEFT JOIN kept_runs USING (path)"""

V1_V2_DIFF_SQL = f"""WITH {SESSION_CTES},
a AS (SELECT device_id, province, city, attr1, attr2, attr3, attr4, attr5, start_time, end_time,
             n_readings, count(*) AS n FROM runs_v1 GROUP BY ALL),
b AS (SELECT device_id, province, city, attr1, attr2, attr3, attr4, attr5, start_time, end_time,
             n_readings, count(*) AS n FROM runs_v2 GROUP BY ALL)
SELECT coalesce(a.device_id, b.device_id), coalesce(a.province, b.province),
       coalesce(a.city, b.city), coalesce(a.attr1, b.attr1), coalesce(a.attr2, b.attr2),
       coalesce(a.attr3, b.attr3), coalesce(a.attr4, b.attr4), coalesce(a.attr5, b.attr5),
       coalesce(a.start_time, b.start_time), coalesce(a.end_time, b.end_time),
       coalesce(a.n_readings, b.n_readings), coalesce(a.n, 0) AS n_v1, coalesce(b.n, 0) AS n_v2
FROM a FULL OUTER JOIN b
  ON a.device_id IS NOT DISTINCT FROM b.device_id AND a.province IS NOT DISTINCT FROM b.province
 AND a.city IS NOT DISTINCT FROM b.city AND a.attr1 IS NOT DISTINCT FROM b.attr1
 AND a.attr2 IS NOT DISTINCT FROM b.attr2 AND a.attr3 IS NOT DISTINCT FROM b.attr3
 AND a.attr4 IS NOT DISTINCT FROM b.attr4 AND a.attr5 IS NOT DISTINCT FROM b.attr5
 AND a.start_time IS NOT DISTINCT FROM b.start_time AND a.end_time IS NOT DISTINCT FROM b.end_time
 AND a.n_readings = b.n_readings
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)"""

ACTIVE_DEVICE_TALLY_SQL = f"""WITH {SESSION_CTES}
SELECT device_id, count(*) FILTER (WHERE n_readings >= 2) AS n_long_runs,
       count(*) FILTER (WHERE n_readings >= 2) >= 4 AS active
FROM runs_v2 GROUP BY ALL"""

DEVICES_PER_CITY_DAY_SQL = f"""WITH {SESSION_CTES}
SELECT city, substr(start_time, 1, 10) AS day, count(DISTINCT device_id) AS n_devices_est
FROM sessions_v2 GROUP BY ALL"""
