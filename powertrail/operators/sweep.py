"""Running totals and next rows along a key's time line, without one task per key.

Each day of a key is a group of its own, so a city with a large share of all
rows is spread over as many tasks as it has days. What crosses midnight, the
total so far and the first row of the next day, comes from a table with one row
per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powertrail.operators.staging import stable


def along_time(rows: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Add `total`, the sum of `value` up to and including each row, and the next row's `next_at` and `next_value`.

    `rows` has one row per key and time at most; neither is NULL. `total` is
    meant for whole numbers, whose sums don't depend on the order of addition.
    """
    dated = stable(rows.withColumn("_day", F.to_date(at)))
    in_day = Window.partitionBy(key, "_day").orderBy(at)
    days = dated.groupBy(key, "_day").agg(F.sum(value).alias("_sum"), F.min_by(F.struct(F.col(at).alias("at"), F.col(value).alias("value")), at).alias("_first"))
    by_day = Window.partitionBy(key).orderBy("_day")
    borders = days.select(key, "_day", F.lead("_first").over(by_day).alias("_after"),
                          F.coalesce(F.sum("_sum").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    following = F.coalesce(F.lead(F.struct(F.col(at).alias("at"), F.col(value).alias("value"))).over(in_day), F.col("_after"))
    return (dated.join(borders, [key, "_day"])
            .withColumn("total", F.col("_before") + F.sum(value).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_next", following)
            .select(*rows.columns, "total", F.col("_next.at").alias("next_at"), F.col("_next.value").alias("next_value")))
