"""The typed readings table and what is measured on it: energy per device and day, and a forecast per city.

The table holds each reading once: a file that was delivered again counts only
the first time, and a line that a device sent twice in a row counts once. Later
jobs read it instead of the logs' text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powertrail.functions.text import number_or_null
from powertrail.functions.timefmt import minutes_between, parse_minute
from powertrail.operators import weather as W
from powertrail.operators.filters import broadcast_if_small
from powertrail.operators.logs import readings_with_header
from powertrail.operators.pinning import pinned
from powertrail.operators.staging import stable
from powertrail.sources.tables import log_files_table, weather_lines_table

#: A reading's watts count for as long as the next one comes within a day.
LONGEST_GAP_MINUTES = 1440

READINGS_COLUMNS = ["path", "line_no", "header_line_no", "device_id", "province", "city", "state", "is_on",
                    "mode", "set_temp", "room_temp", "fan", "watts", "event_ts", "day"]


def first_deliveries(files: DataFrame) -> DataFrame:
    """Of files with equal content, the one that came first (then: with the smallest path).

    Only fingerprints are shuffled. The later deliveries are few, so they are
    what the files are compared with.
    """
    keyed = stable(files.select("path", F.struct("modified_at", "path").alias("came"),
                                F.struct(F.sha2("content", 256), F.octet_length("content")).alias("same")))
    first = keyed.groupBy("same").agg(F.min("came").alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first")
    later = stable(keyed.join(first, "same").where("came > first").select("path"))
    return files.join(broadcast_if_small(later), "path", "left_anti").select(*files.columns)


def readings_of(files: DataFrame) -> DataFrame:
    """Typed readings of log files (path, modified_at, content), each once; what can't be read is NULL."""
    return readings_of_distinct(first_deliveries(files))


def readings_of_distinct(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same for files of which no two have equal content, with the files' columns of `keep`."""
    r = readings_with_header(files, keep=keep).where("not repeated")
    event_ts = parse_minute("event_time")
    return r.select("path", "line_no", F.col("header_line").alias("header_line_no"), "device_id", "province", "city", "state", "is_on",
                    F.col("attr1").alias("mode"), number_or_null("attr2").alias("set_temp"), number_or_null("attr3").alias("room_temp"),
                    F.col("attr4").alias("fan"), number_or_null("attr5").alias("watts"), event_ts.alias("event_ts"), *keep) \
        .withColumn("day", F.to_date("event_ts"))


def _held(readings: DataFrame, longest_gap: int, file: tuple[str, ...] = ("path",)) -> DataFrame:
    """Readings with the `minutes` for which their watts hold: until the next one of their header block."""
    keys = (*file, "header_line_no", "line_no", "device_id", "province", "city")
    known = pinned(readings.select(*keys, "watts", "event_ts"), keys).where("watts is not null and event_ts is not null")
    block = Window.partitionBy(*file, "header_line_no").orderBy("event_ts", "line_no")
    return known.select("device_id", "province", "city", F.to_date("event_ts").alias("day"), "watts", "event_ts",
                        minutes_between("event_ts", F.lead("event_ts").over(block)).alias("minutes")).where(F.col("minutes").between(1, longest_gap))


def hourly_load_of(readings: DataFrame, longest_gap: int = LONGEST_GAP_MINUTES, file: tuple[str, ...] = ("path",)) -> DataFrame:
    """Kilowatt-hours per device, city and clock hour: device_id, city, hour, minutes, kwh.

    Watts hold as in `energy_of`. An interval across full hours is split, so
    that each hour gets its share. Readings without a city are left out. The
    columns `file` tell files apart; readings that are partitioned by them stay
    where they are.
    """
    past = F.minute("event_ts")
    held = _held(readings, longest_gap, file).where("city is not null").select(
        "device_id", "city", "watts", (F.col("event_ts") - F.make_dt_interval(mins=past)).alias("first"), past.alias("a"), (past + F.col("minutes")).alias("b"))
    shares = held.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("b") - 1) / 60).cast("int"))).alias("k")).select(
        "device_id", "city", "watts", (F.col("first") + F.make_dt_interval(hours=F.col("k"))).alias("hour"),
        (F.least(F.col("b"), 60 * (F.col("k") + 1)) - F.greatest(F.col("a"), 60 * F.col("k"))).alias("minutes"))
    return shares.groupBy("device_id", "city", "hour").agg(F.sum("minutes").cast("bigint").alias("minutes"), (F.sum(F.col("watts") * F.col("minutes")) / 60000).alias("kwh"))


def energy_of(readings: DataFrame, longest_gap: int = LONGEST_GAP_MINUTES) -> DataFrame:
    """Kilowatt-hours per device, place and day: device_id, province, city, day, minutes, kwh.

    Below one header of a file, a reading's watts hold until the next reading
    in time, but not for longer than `longest_gap` minutes (a day at most):
    then the device was silent, and nothing is counted. An interval across
    midnight is split between both days.
    """
    held = _held(readings, longest_gap)
    to_midnight = F.lit(1440) - F.hour("event_ts") * 60 - F.minute("event_ts")
    today = F.least("minutes", to_midnight)
    shares = F.array(F.struct("day", today.alias("minutes")), F.struct(F.date_add("day", 1).alias("day"), (F.col("minutes") - today).alias("minutes")))
    return (held.select("device_id", "province", "city", "watts", F.explode(shares).alias("share")).where("share.minutes > 0")
            .groupBy("device_id", "province", "city", F.col("share.day").alias("day"))
            .agg(F.sum("share.minutes").cast("bigint").alias("minutes"), (F.sum(F.col("watts") * F.col("share.minutes")) / 60000).alias("kwh")))


def forecast_of(energy: DataFrame, observations: DataFrame, first: str, split: str, last: str) -> DataFrame:
    """Each city's daily energy from `split` to `last`, forecast from its use since `first` and the weather.

    A city's mean use is raised or lowered by how much colder or warmer a day
    is than its learning days. How strongly use follows the temperature is one
    straight line through all cities' learning days, fitted from sums. Returns
    city, day, actual_kwh, forecast_kwh for cities with some use before
    `split`; a day or city without weather gets the mean.
    """
    date = lambda text: F.lit(text).cast("date")
    # Stored, a row per city and day: the means and the days both read it.
    use = stable(energy.where("city is not null").groupBy("city", "day").agg(F.sum("kwh").alias("kwh")))
    learning = F.col("day").between(date(first), F.date_sub(date(split), 1))
    n_days = F.datediff(date(split), date(first))
    means = use.where(learning).groupBy("city").agg((F.sum("kwh") / n_days).alias("mean")).where("mean > 0")
    grid = means.select("city", "mean", F.explode(F.sequence(date(first), date(last))).alias("day"))
    warmth = observations.groupBy("city", F.to_date("obs_ts").alias("day")).agg(F.avg(number_or_null("w1")).alias("temp"))
    usual = warmth.where(learning).groupBy("city").agg(F.avg("temp").alias("usual"))
    days = stable(grid.join(use, ["city", "day"], "left").join(warmth, ["city", "day"], "left").join(usual, "city", "left")
                  .select("city", "day", "mean", F.coalesce("kwh", F.lit(0.0)).alias("kwh"), (F.col("temp") - F.col("usual")).alias("warmer")))
    # Large cities tell more than small ones, so each day has its city's mean as weight.
    line = days.where(learning & F.col("warmer").isNotNull()).agg(
        F.sum((F.col("kwh") - F.col("mean")) * F.col("warmer")).alias("xy"), F.sum(F.col("mean") * F.col("warmer") * F.col("warmer")).alias("xx")).first()
    slope = line.xy / line.xx if line.xx else 0.0
    factor = F.greatest(F.lit(0.0), F.least(F.lit(2.0), 1 + F.coalesce("warmer", F.lit(0.0)) * slope))
    return days.where(~learning).select("city", "day", F.col("kwh").alias("actual_kwh"), (F.col("mean") * factor).alias("forecast_kwh"))


def left_out_of(readings: DataFrame) -> DataFrame:
    """How many readings can't be measured, in one row: unreadable_watts, unreadable_time, readings."""
    return readings.agg(F.count_if(F.col("watts").isNull()).alias("unreadable_watts"), F.count_if(F.col("event_ts").isNull()).alias("unreadable_time"),
                        F.count("*").alias("readings"))


def readings_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of all log files, free of redelivered files and repeated lines."""
    return readings_of(log_files_table(spark, tables_dir))


def device_energy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The energy that each device used per calendar day."""
    return energy_of(readings_table_job(spark, tables_dir))


def city_energy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's daily energy in the last week of December 2015, forecast from the weeks before."""
    return forecast_of(device_energy_job(spark, tables_dir), W.observations(weather_lines_table(spark, tables_dir)), "2015-12-01", "2015-12-25", "2015-12-31")
