"""Nearest-in-time match within an equality group (an as-of join both ways).

For every left row, among right rows with the same group key, pick the one
whose time is closest to the left time; ties go to the earlier right time,
then to the smallest tie-break text. Left rows without a candidate keep NULLs.

Plan, chosen so that no group becomes one unbounded task and no pairs are
emitted within a group:

1. Right rows are reduced to one row per (group, exact time), keeping the
   smallest tie-break text. With times to the second inside one day this
   bounds a group at 86,400 rows, however dense the feed.
2. Left rows are reduced to their distinct (group, time) keys.
3. Both are unioned and sorted per group by time; a running `last` gives the
   latest right row at or before each key, and the same over descending time
   gives the earliest right row after it.
4. The better of the two is joined back to the left rows on (group, time).
   Adaptive execution broadcasts the match table when it is measured small and
   otherwise splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powertrail.functions.timefmt import seconds_between


def nearest_match(left: DataFrame, right: DataFrame, by: list[str], left_time: str,
                  right_time: str, tie_break: str, payload: list[str],
                  match_col: str = "match", distance_col: str = "distance_s",
                  how: str = "left") -> DataFrame:
    """Attach to each left row the nearest right row of its group.

    `payload` columns of the right side (plus `right_time` and `tie_break`)
    are returned in the struct `match_col`; `distance_col` is the absolute
    distance in whole seconds. `how='inner'` keeps only matched left rows.
    """
    obs_fields = [tie_break, *[p for p in payload if p != tie_break]]
    per_time = (_not_null(right, [*by, right_time])
                .groupBy(*by, F.col(right_time).alias("_t"))
                .agg(F.min(F.struct(*obs_fields)).alias("_obs")))
    keys = (left.where(_not_null_cond([*by, left_time]))
            .select(*by, F.col(left_time).alias("_t")).distinct())

    obs_side = per_time.select(*by, "_t", F.lit(0).alias("_kind"),
                               F.struct(F.col("_t").alias("t"), "_obs").alias("_cand"))
    key_side = keys.select(*by, "_t", F.lit(1).alias("_kind"),
                           F.lit(None).cast(obs_side.schema["_cand"].dataType).alias("_cand"))
    both = obs_side.unionByName(key_side)

    asc = Window.partitionBy(*by).orderBy("_t", "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = Window.partitionBy(*by).orderBy(F.col("_t").desc(), F.col("_kind").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    around = (both.withColumn("_prev", F.last("_cand", ignorenulls=True).over(asc))
              .withColumn("_next", F.last("_cand", ignorenulls=True).over(desc))
              .where(F.col("_kind") == 1))

    d_prev = seconds_between("_prev.t", "_t")
    d_next = seconds_between("_t", "_next.t")
    take_prev = F.col("_next").isNull() | (F.col("_prev").isNotNull() & (d_prev <= d_next))
    best = F.when(take_prev, F.col("_prev")).otherwise(F.col("_next"))
    matches = (around.select(*by, F.col("_t").alias(left_time), best.alias("_best"))
               .where(F.col("_best").isNotNull())
               .select(*by, left_time,
                       F.struct(F.col("_best.t").alias(right_time),
                                *[F.col(f"_best._obs.{p}").alias(p) for p in obs_fields])
                       .alias(match_col),
                       F.abs(seconds_between(F.col("_best.t"), F.col(left_time))).alias(distance_col)))
    return left.join(matches, on=[*by, left_time], how=how)


def _not_null_cond(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.where(_not_null_cond(cols))
