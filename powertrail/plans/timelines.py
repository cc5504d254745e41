"""Queries along time: sessions that run at once, a device's sessions in order, and hourly temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.functions.text import integer_or_null
from powertrail.functions.timefmt import minutes_between, parse_minute, seconds_between
from powertrail.operators import session_rows as SR
from powertrail.operators import weather as W
from powertrail.operators.filters import keep_active_devices
from powertrail.operators.ordered import positions_within
from powertrail.operators.pinning import pinned
from powertrail.operators.runs import RUN_V1_COLUMNS, RUN_V2_COLUMNS
from powertrail.operators.staging import stable
from powertrail.operators.sweep import along_time
from powertrail.plans.logs import runs_v2_of
from powertrail.plans.sessions import sessions_v2_of
from powertrail.sources.tables import log_files_table, session_lines_table, weather_lines_table

LONGEST_GAP_HOURS = 48
WHOLE_NUMBER = r"^-?[0-9]{1,9}\z"


def peaks_of(sessions: DataFrame) -> DataFrame:
    """Per city, the most sessions that ran in one minute: city, n_sessions, peak_sessions, peak_at, peak_minutes.

    A session runs from its start through its end, both minutes included.
    Equal rows count once. Sessions without a city or a readable time, or that
    end before they start, are left out. Starts and ends are added up per
    minute before they are put in order, so a busy city costs no more rows than
    it has minutes.
    """
    times = sessions.distinct().where("city is not null").select("city", parse_minute("start_time").alias("a"), parse_minute("end_time").alias("b"))
    edge = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(int(change > 0)).alias("starts"))
    edges = times.where("b >= a").select("city", F.inline(F.array(edge(F.col("a"), 1), edge(F.col("b") + F.expr("INTERVAL '1' MINUTE"), -1))))
    changes = edges.groupBy("city", "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    running = along_time(changes, "city", "at", "change").where("total > 0")
    levels = running.groupBy("city", "total").agg(F.min("at").alias("at"), F.sum(minutes_between("at", "next_at")).alias("minutes"), F.sum("starts").alias("starts"))
    return levels.groupBy("city").agg(F.sum("starts").alias("n_sessions"), F.max("total").alias("peak_sessions"),
                                      F.max_by("at", "total").alias("peak_at"), F.max_by("minutes", "total").alias("peak_minutes"))


def timeline_of(rows: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Each device's distinct session rows in time order, with the idle minutes before each.

    Idle time counts from the latest end of any earlier session. The rows are
    ordered in ranges, so one device may hold any share of them.
    """
    distinct = rows.distinct().withColumn("end_ts", parse_minute("end_time"))
    order = [F.col(c) for c in ["start_ts", *RUN_V2_COLUMNS]]
    placed = positions_within(distinct, "device_id", order, n_ranges=n_ranges, latest={"ended": F.col("end_ts")})
    idle = F.greatest(F.lit(0), minutes_between("ended", "start_ts"))
    return placed.select("device_id", F.col("pos").cast("bigint").alias("position"), "session_id", "n_readings", "start_ts", "end_ts",
                         F.when(F.col("ended").isNotNull(), idle).cast("bigint").alias("idle_minutes"))


def hourly_temperature_of(observations: DataFrame, longest_gap: int = LONGEST_GAP_HOURS) -> DataFrame:
    """One temperature per city and full hour: city, hour, temp, measured.

    Between two observations at most `longest_gap` hours apart, an hour's
    temperature lies on the straight line between them. Observations of one
    time count as one, with the mean of their distinct values.
    """
    value = F.when(F.col("w1").rlike(WHOLE_NUMBER), F.col("w1").try_cast("double"))
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    points = (observations.select("city", "obs_ts", value.alias("temp")).where("temp is not null").distinct()
              .groupBy("city", "obs_ts").agg(F.avg("temp").alias("temp")))
    near = along_time(points, "city", "obs_ts", "temp").select(
        "city", "temp", "next_value", seconds_between(epoch, "obs_ts").alias("s"), seconds_between(epoch, "next_at").alias("next_s"))
    first = F.ceil(F.col("s") / 3600)
    last = F.when(F.col("next_s") - F.col("s") <= longest_gap * 3600, F.ceil(F.col("next_s") / 3600) - 1).otherwise(F.floor(F.col("s") / 3600))
    hours = near.withColumns({"_a": first, "_b": last}).where("_a <= _b").select("*", F.explode(F.sequence("_a", "_b")).alias("h"))
    since = F.col("h") * 3600 - F.col("s")
    temp = F.when(since == 0, F.col("temp")).otherwise(
        F.col("temp") + (F.col("next_value") - F.col("temp")) * since / (F.col("next_s") - F.col("s")))
    return hours.select("city", (epoch + F.expr("make_dt_interval(0, CAST(h AS INT))")).alias("hour"), temp.alias("temp"), (since == 0).alias("measured"))


def outdoor_temperature_of(sessions: DataFrame, temperatures: DataFrame) -> DataFrame:
    """The outdoor temperature over the whole length of each session.

    `sessions` are session rows, `temperatures` has one `temp` per city and full
    hour. A session spans the hours from the last one before its start to the
    first one after its end, both included. Returns one row per session with
    n_hours, n_known (hours with a temperature), avg_temp, min_temp, max_temp.
    A session without a readable end, or that ends before it starts, spans none.

    Only distinct spans of a city meet its temperatures, cut to the hours that
    the city has, so neither a busy city nor a wrong year makes many rows.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    hour = lambda at: seconds_between(epoch, at) / 3600
    spans = sessions.withColumn("end_ts", parse_minute("end_time")).withColumns(
        {"_a": F.floor(hour("start_ts")), "_b": F.when(F.col("end_ts") >= F.col("start_ts"), F.ceil(hour("end_ts")))})
    hourly = stable(temperatures.select("city", F.floor(hour("hour")).alias("h"), "temp"))
    reach = hourly.groupBy("city").agg(F.min("h").alias("first"), F.max("h").alias("last"))
    inside = (spans.where("_b is not null").select("city", "_a", "_b").distinct().join(reach, "city").where("_a <= last and _b >= first")
              .select("city", "_a", "_b", F.explode(F.sequence(F.greatest("_a", "first"), F.least("_b", "last"))).alias("h")))
    temps = inside.join(hourly, ["city", "h"]).groupBy("city", "_a", "_b").agg(
        F.count("*").alias("n_known"), *[F.round(f("temp"), 9).alias(f"{name}_temp") for name, f in (("avg", F.avg), ("min", F.min), ("max", F.max))])
    return spans.join(temps, ["city", "_a", "_b"], "left").select(
        "device_id", "session_id", "n_readings", "city", "start_ts", "end_ts", F.coalesce(F.col("_b") - F.col("_a") + 1, F.lit(0)).alias("n_hours"),
        F.coalesce("n_known", F.lit(0)).alias("n_known"), "avg_temp", "min_temp", "max_temp")


def _earlier(lines: DataFrame) -> DataFrame:
    """Earlier session lines of either row layout, with `ok` false on those that fit neither."""
    fields = F.split("line", ",", -1)
    place = lambda c: F.when(F.size(fields) == 12, RUN_V2_COLUMNS.index(c)).when(
        F.size(fields) == 11, RUN_V1_COLUMNS.index(c) if c in RUN_V1_COLUMNS else None)
    columns = {c: F.nullif(F.get(fields, place(c)), F.lit("")) for c in RUN_V2_COLUMNS}
    columns["n_readings"] = integer_or_null(columns["n_readings"])
    return pinned(lines.select("line", *[c.alias(name) for name, c in columns.items()])).withColumn("ok", F.col("n_readings").isNotNull())


def history_of(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Earlier session lines and new runs as one history of the devices that are active over all of it.

    Earlier lines may have either row layout. Each distinct row counts once, so
    lines that repeat and files that come again change nothing.
    """
    empty = lambda c: F.col(c) if c == "n_readings" else F.nullif(c, F.lit("")).alias(c)
    both = _earlier(lines).where("ok").select(*RUN_V2_COLUMNS).union(runs.select(*[empty(c) for c in RUN_V2_COLUMNS]))
    return keep_active_devices(both.distinct())


def history_rejects_of(lines: DataFrame) -> DataFrame:
    """Earlier session lines that fit neither layout or have no whole count."""
    return _earlier(lines).where("not ok").select("line")


def city_peak_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most sessions at the same time per city, from the log files."""
    return peaks_of(sessions_v2_of(log_files_table(spark, tables_dir)))


def device_session_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's earlier sessions in time order."""
    return timeline_of(SR.session_rows(session_lines_table(spark, tables_dir)))


def hourly_city_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather feed as one temperature per city and hour."""
    return hourly_temperature_of(W.observations(weather_lines_table(spark, tables_dir)))


def session_outdoor_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every earlier session with the outdoor temperature over its whole length."""
    return outdoor_temperature_of(SR.session_rows(session_lines_table(spark, tables_dir)), hourly_city_temperature(spark, tables_dir))


def session_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of new logs and of earlier output in one table."""
    return history_of(session_lines_table(spark, tables_dir), runs_v2_of(log_files_table(spark, tables_dir)))
