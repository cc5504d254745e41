"""Positions within a key's ordered rows, without one task per key.

A window partitioned by the key alone would send all rows of a hot key (a
user holding a large share of the events) to one task. Here the rows are
range-partitioned on (key, order), so a hot key spans many bounded ranges.
Each range numbers its rows locally; the counts of earlier ranges of the same
key, a table of one row per (range, key), give the offsets.

This is also the basis of state-run sessionizing over keyed events ("gaps and
islands"): among a key's rows, consecutive on rows share
`position - running count of on rows`. There, only large keys are put in
ranges. All rows of any other key meet in one task, where its runs are found
without moving the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powertrail.operators.staging import stable

#: A key is large from this part of an average task's rows on, so that the others fill the tasks evenly.
LARGE_PART = 1 / 8


def positions_within(df: DataFrame, key: str, order: list[Column],
                     flags: dict[str, Column] | None = None,
                     n_ranges: int | None = None, latest: dict[str, Column] | None = None,
                     ranged: bool = True, size: str | None = None) -> DataFrame:
    """Add `pos` (1-based rank in the key's order) and, per flag, a running count.

    `flags` maps an output name to a boolean column; the output counts rows
    up to and including the current one where the flag is true. `latest` maps
    an output name to a column whose greatest value among the key's earlier
    rows is given (NULL if there is none). `size` names a column for the number
    of the key's rows. Ties in `order` are broken arbitrarily (identical rows
    give identical results). Without `ranged`, a key's rows stay together in one
    task, which is cheaper if no key is large.
    """
    flags, latest, sizes = flags or {}, latest or {}, [size] if size else []
    if not ranged:
        own = Window.partitionBy(key).orderBy(*order)
        until = lambda end: own.rowsBetween(Window.unboundedPreceding, end)
        return df.select("*", F.row_number().over(own).cast("bigint").alias("pos"),
                         *[F.count_if(c).over(until(Window.currentRow)).alias(name) for name, c in flags.items()],
                         *[F.max(c).over(until(-1)).alias(name) for name, c in latest.items()],
                         *[F.count(F.lit(1)).over(until(Window.unboundedFollowing)).alias(name) for name in sizes])
    spark = df.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col("_k"), *[F.col(f"_o{i}") for i in range(len(order))]]
    base = df.select("*", F.col(key).alias("_k"),
                     *[o.alias(f"_o{i}") for i, o in enumerate(order)],
                     *[F.coalesce(c, F.lit(False)).cast("bigint").alias(f"_f_{name}")
                       for name, c in flags.items()],
                     *[c.alias(f"_g_{name}") for name, c in latest.items()])
    ranged = base.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id())
    # Both branches below must see the same range bounds, so freeze the rows.
    ranged = stable(ranged)

    local_w = Window.partitionBy("_part", "_k").orderBy(*sort_cols[1:])
    local_cum = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_lpos", F.row_number().over(local_w))
    for name in flags:
        local = local.withColumn(f"_l_{name}", F.sum(f"_f_{name}").over(local_cum))
    for name in latest:
        local = local.withColumn(f"_m_{name}", F.max(f"_g_{name}").over(local_w.rowsBetween(Window.unboundedPreceding, -1)))

    totals = ranged.groupBy("_part", "_k").agg(
        F.count(F.lit(1)).alias("_t"), *[F.sum(f"_f_{name}").alias(f"_t_{name}") for name in flags],
        *[F.max(f"_g_{name}").alias(f"_t_{name}") for name in latest])
    earlier = Window.partitionBy("_k").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_part").alias("_op"), F.col("_k").alias("_ok"),
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)).alias(f"_off_{name}")
          for name in flags],
        *[F.max(f"_t_{name}").over(earlier).alias(f"_off_{name}") for name in latest],
        *[F.sum("_t").over(Window.partitionBy("_k")).alias(name) for name in sizes])

    j = local.join(offsets, (local._part == offsets._op) & local._k.eqNullSafe(offsets._ok))
    out = j.withColumn("pos", F.col("_off") + F.col("_lpos"))
    for name in flags:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_l_{name}"))
    for name in latest:
        out = out.withColumn(name, F.greatest(f"_off_{name}", f"_m_{name}"))
    return out.select(*df.columns, "pos", *flags, *latest, *sizes)


def _large_keys(df: DataFrame, key: str, n_tasks: int) -> DataFrame | None:
    """The large keys (`_large`) if there are any; however many rows there are, they are fewer than `n_tasks / LARGE_PART`."""
    most = df.count() / n_tasks * LARGE_PART
    large = df.groupBy(F.col(key).alias("_large")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select("_large")
    found = large.collect()
    return df.sparkSession.createDataFrame(found, large.schema) if found else None


def runs_within(df: DataFrame, key: str, order: list[Column], on: Column, n_ranges: int | None = None,
                facts: dict[str, Column] | None = None) -> DataFrame:
    """Runs of consecutive on rows per key.

    Returns one row per run: key, `run_pos` (position of its first row),
    `n_rows`, `first` / `last` structs of the run's first and last rows,
    `closed` (whether a row of the key follows), and the aggregates `facts` over
    the run's rows. `df` is read several times, to find the large keys first.
    """
    n = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("_on", F.coalesce(on, F.lit(False)))
    row = F.struct(*df.columns)

    def runs_of(part: DataFrame, ranged: bool) -> DataFrame:
        ranked = positions_within(part, key, order, {"_n_on": F.col("_on")}, n, ranged=ranged, size="_size")
        return (ranked.where("_on").groupBy(key, (F.col("pos") - F.col("_n_on")).alias("_island"))
                .agg(F.min("pos").alias("run_pos"), F.count(F.lit(1)).alias("n_rows"),
                     F.min_by(row, "pos").alias("first"), F.max_by(row, "pos").alias("last"),
                     (F.max("pos") < F.max("_size")).alias("closed"), *[c.alias(name) for name, c in (facts or {}).items()])
                .drop("_island"))

    large = _large_keys(rows, key, n)
    if large is None:
        return runs_of(rows, ranged=False)
    is_large = rows[key].eqNullSafe(large["_large"])
    large = F.broadcast(large)
    return runs_of(rows.join(large, is_large, "left_anti"), ranged=False).union(runs_of(rows.join(large, is_large, "left_semi"), ranged=True))


def state_runs(df: DataFrame, key: str, order: list[Column], on: Column,
               n_ranges: int | None = None) -> DataFrame:
    """The closed runs of `runs_within`: a run still open at the key's last row is dropped."""
    return runs_within(df, key, order, on, n_ranges).where("closed").drop("closed")
