"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powertrail.operators.staging import stable


def components(links: DataFrame) -> DataFrame:
    """Give each node of `links` (a, b) a label that its whole component shares.

    In every round each node joins the neighbour with the smallest rank and the
    links are redrawn between the joined nodes. Ranks are random, which shrinks
    the graph by a constant factor however long its paths are. Only in the first
    round the smallest node ranks first: where links lead from the smallest node
    of a group to all others, one round joins the group. Only aggregates with
    map-side combining and joins on nodes are used, so a node with very many
    links is no hot spot. Returns (node, label), one row per linked node, stored
    so that plans which read it often don't follow the rounds again.
    """
    steps = []
    links = stable(links.where("a <> b").distinct())
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = lambda c, n=len(steps): F.struct((F.xxhash64(c, F.lit(n)) if n else F.col(c)).alias("rank"), F.col(c).alias("to"))
        joined = stable(both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best"))
                        .select("node", F.least("best", rank("node"))["to"].alias("label")))
        steps.append(joined)
        at = lambda end: joined.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label"))
        links = stable(links.join(at("a"), "a").join(at("b"), "b")
                       .select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).where("a <> b").distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("label"), F.col("label").alias("last"))
        found = steps.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    return stable(found)
