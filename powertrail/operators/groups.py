"""Per-key groups of items, built in bounded pages.

Collecting every item of a key into one array would put a hot key (a device
holding a large share of all sessions) into a single row and task. Instead,
identical items are first counted (so repeats cost one row), the distinct
items are range-partitioned by (key, item), and each item gets its position in
the key's sorted sequence from a per-partition running count plus the counts
of earlier partitions. Items are then grouped into pages of at most
`page_size` positions; an item whose copies straddle pages is split between
them. A key smaller than a page yields exactly one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powertrail.operators.staging import stable

PAGE_SIZE = 100_000


def paged_groups(df: DataFrame, key: str, item: Column, page_size: int = PAGE_SIZE,
                 n_ranges: int | None = None) -> DataFrame:
    """Rows (key, page, items) where items is array<struct<item, copies>>.

    Items are sorted ascending within and across pages; NULL items are left
    out. `copies` counts repeats of the same item.
    """
    spark = df.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.select(F.col(key).alias("_k"), item.alias("_item"))
               .where(F.col("_item").isNotNull())
               .groupBy("_k", "_item").agg(F.count(F.lit(1)).alias("_c")))
    ranged = counted.repartitionByRange(n, "_k", "_item") \
        .withColumn("_part", F.spark_partition_id())
    # Both branches below must see the same range bounds, so freeze the rows.
    ranged = stable(ranged)

    before_in_part = Window.partitionBy("_part", "_k").orderBy("_item") \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_c").over(before_in_part), F.lit(0)))

    part_totals = ranged.groupBy("_part", "_k").agg(F.sum("_c").alias("_pt"))
    earlier_parts = Window.partitionBy("_k").orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(F.col("_part").alias("_op"), F.col("_k").alias("_ok"),
                                 F.coalesce(F.sum("_pt").over(earlier_parts), F.lit(0)).alias("_off"))

    placed = local.join(offsets, (local._part == offsets._op) & local._k.eqNullSafe(offsets._ok))
    start = F.col("_off") + F.col("_before")
    end = start + F.col("_c")
    size = F.lit(page_size)
    pages = placed.select(
        "_k", "_item", start.alias("_s"), end.alias("_e"),
        F.explode(F.sequence(F.floor(start / size), F.floor((end - 1) / size))).alias("page"))
    seg = (F.least(F.col("_e"), (F.col("page") + 1) * size)
           - F.greatest(F.col("_s"), F.col("page") * size))
    return (pages.select("_k", "page", F.struct(F.col("_item").alias("item"),
                                                 seg.cast("bigint").alias("copies")).alias("_x"))
            .groupBy("_k", "page").agg(F.array_sort(F.collect_list("_x")).alias("items"))
            .withColumnRenamed("_k", key))


def expand_copies(items: Column) -> Column:
    """array<struct<item, copies>> to the items with repeats written out."""
    return F.flatten(F.transform(items, lambda x: F.array_repeat(x["item"], x["copies"].cast("int"))))
