"""What each device did over all its log files: whole power-on periods, and how fast it warms or cools its room."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powertrail.functions.timefmt import minutes_between
from powertrail.operators.filters import MIN_READINGS, MIN_SESSIONS, keep_active_devices
from powertrail.operators.ordered import runs_within
from powertrail.operators.staging import stable
from powertrail.plans.readings import LONGEST_GAP_MINUTES, readings_table_job


def timed(readings: DataFrame) -> DataFrame:
    """Readings with `at`: their time or, if it can't be read, that of the reading before them under the same header."""
    above = Window.partitionBy("path", "header_line_no").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return readings.withColumn("at", F.last("event_ts", ignorenulls=True).over(above))


def on_periods_of(readings: DataFrame, min_readings: int = MIN_READINGS, min_periods: int = MIN_SESSIONS, n_ranges: int | None = None) -> DataFrame:
    """Each device's power-on periods, followed through all files in time order.

    A period ends only at a reading that isn't on, not at the end of a file or
    after a silence. `closed` is false for a period that no reading follows.
    Kept are periods of at least `min_readings` readings, of devices with at
    least `min_periods` such periods. The readings of large devices are ordered
    in ranges, so one device may hold any share of them.
    """
    rows = stable(timed(readings.where("device_id is not null")).where("at is not null").select("device_id", "at", "path", "line_no", "is_on"))
    runs = runs_within(rows, "device_id", [F.col("at"), F.col("path"), F.col("line_no")], F.col("is_on"), n_ranges,
                       {"n_files": F.count_distinct("path")})
    periods = runs.select("device_id", "first.path", "first.line_no", F.col("first.at").alias("start_ts"), F.col("last.at").alias("end_ts"),
                          F.col("n_rows").alias("n_readings"), "n_files", "closed")
    return keep_active_devices(periods, min_readings, min_periods)


def untimed_of(readings: DataFrame) -> DataFrame:
    """How many readings of known devices have no time to place them by, in one row: untimed, readings."""
    return timed(readings.where("device_id is not null")).agg(F.count_if(F.col("at").isNull()).alias("untimed"), F.count("*").alias("readings"))


def room_response_of(readings: DataFrame, longest_gap: int = LONGEST_GAP_MINUTES) -> DataFrame:
    """Degrees per hour by which each device warms ('heat') or cools ('cool') its room.

    Measured between neighbouring readings of a header block, at most
    `longest_gap` minutes apart, when the device is on in the same mode at both
    and the room hasn't reached the set temperature at the first. Returns
    device_id, mode, n_steps, minutes, degrees, degrees_per_hour. A negative
    gain means that the room went the other way.
    """
    block = Window.partitionBy("path", "header_line_no").orderBy("event_ts", "line_no")
    following = F.lead(F.struct("event_ts", "is_on", "mode", "room_temp")).over(block)
    toward = F.when(F.col("mode") == "heat", 1).when(F.col("mode") == "cool", -1)
    steps = (readings.where("event_ts is not null").select("device_id", "is_on", "mode", "set_temp", "room_temp", "event_ts", following.alias("next"))
             .where("device_id is not null and is_on and next.is_on and mode = next.mode")
             .where(toward * (F.col("set_temp") - F.col("room_temp")) > 0)
             .select("device_id", "mode", minutes_between("event_ts", "next.event_ts").alias("minutes"),
                     (toward * (F.col("next.room_temp") - F.col("room_temp"))).alias("gain"))
             .where(F.col("minutes").between(1, longest_gap) & F.col("gain").isNotNull()))
    return (steps.groupBy("device_id", "mode").agg(F.count("*").alias("n_steps"), F.sum("minutes").alias("minutes"), F.round(F.sum("gain"), 9).alias("degrees"))
            .withColumn("degrees_per_hour", 60 * F.col("degrees") / F.col("minutes")))


def device_on_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole power-on periods of active devices, across log files."""
    return on_periods_of(readings_table_job(spark, tables_dir))


def device_room_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each device warms or cools its room while it runs."""
    return room_response_of(readings_table_job(spark, tables_dir))
