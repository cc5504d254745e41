"""Weather feed lines to typed observations.

A valid line has exactly eight fields separated by single spaces:
city, obs_date, obs_time, w1..w5. The five values stay opaque text (a trailing
CR stays in w5). `obs_ts` is obs_date and obs_time read to the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powertrail.functions.text import field
from powertrail.functions.timefmt import parse_second
from powertrail.operators.pinning import pinned

FIELD_COUNT = "field_count"
BAD_TIME = "bad_time"

WEATHER_VALUES = ["w1", "w2", "w3", "w4", "w5"]
OBSERVATION_COLUMNS = ["city", "obs_date", "obs_time", "obs_ts", *WEATHER_VALUES]


def split_weather_lines(lines: DataFrame) -> DataFrame:
    """Add the eight fields, `obs_ts` and `reason` (NULL when valid)."""
    f = F.split(F.col("line"), " ", -1)
    names = ["city", "obs_date", "obs_time", *WEATHER_VALUES]
    parsed = lines.withColumn("_f", f).select(
        "*", *[field("_f", i).alias(n) for i, n in enumerate(names)])
    obs_ts = parse_second(F.concat_ws(" ", "obs_date", "obs_time"))
    reason = (F.when(F.size("_f") != 8, F.lit(FIELD_COUNT))
              .when(obs_ts.isNull(), F.lit(BAD_TIME)))
    return pinned(parsed.select("*", F.when(F.size("_f") == 8, obs_ts).alias("obs_ts"),
                                reason.alias("reason")).drop("_f"))


def observations(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Valid observations: city, obs_date, obs_time, obs_ts, w1-w5 (and line)."""
    cols = OBSERVATION_COLUMNS + (["line"] if keep_line else [])
    return split_weather_lines(lines).where(F.col("reason").isNull()).select(*cols)


def weather_quarantine(lines: DataFrame) -> DataFrame:
    """Weather lines that are not observations: line, reason."""
    return split_weather_lines(lines).where(F.col("reason").isNotNull()).select("line", "reason")
