"""Best-fit packing of documents into training sequences, with conflicts.

A sequence takes no two documents of one source, nor two copies of one text.
Bins are kept in order of the room that they have left, and each carries a
bitmap of its sources and duplicate clusters. A document goes to the fullest
bin that it fits: the search starts at the first bin with enough room and moves
on to the next larger until one has no conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.llm.components import components
from powertrail.llm.near_duplicates import near_duplicates
from powertrail.operators.staging import stable

#: Tokens in a sequence. Byte-level models read one token per byte.
CAPACITY = 8192
#: Documents that are packed together, on average. More would hardly fill the sequences better.
GROUP_ROWS = 4096

_PLACED = "start bigint, n_tokens bigint, bin bigint, place int"


def best_fit(sizes: list[int], conflicts: list[int], capacity: int, crowded: list[bool]) -> list[tuple[int, int]]:
    """The bin and the place in it of each item; `conflicts` has a bit for whatever a bin may hold once.

    Items go from large to small. Those of a source with so many that they need
    most bins for themselves are `crowded` and go first: others fill up their
    bins, while they could no longer join the others'.
    """
    room: list[tuple[int, int]] = []  # (room left, bin), in order
    held: list[int] = []
    count: list[int] = []
    placed = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (not crowded[i], -sizes[i])):
        at = bisect_left(room, (sizes[i], -1))
        while at < len(room) and held[room[at][1]] & conflicts[i]:
            at += 1
        left, own = room.pop(at) if at < len(room) else (capacity, len(held))
        if own == len(held):
            held.append(0)
            count.append(0)
        placed[i] = own, count[own]
        held[own] |= conflicts[i]
        count[own] += 1
        if left > sizes[i]:
            insort(room, (left - sizes[i], own))
    return placed


def packed(docs: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pack documents (doc_id, n_tokens, source, cluster) into sequences of `capacity` tokens.

    A longer document is cut into pieces that fill sequences of their own, and
    a last piece that is packed like a short document. Returns a row per piece:
    `doc_id`, `start` (its first token in the document), `n_tokens`,
    `sequence_id`, and `place` in the sequence, from 0. NULL sources and
    clusters conflict with nothing. Documents without tokens (0 or NULL) have
    no piece. Rows with equal or NULL doc_ids are packed as separate documents.
    """
    docs = docs.where("n_tokens > 0").select("doc_id", F.col("n_tokens").cast("bigint").alias("n_tokens"), "source", "cluster")
    groups = docs.count() // group_rows + 1
    # Rows that are repeated many times are counted, and dealt to groups in shares.
    upto = lambda n: F.explode(F.sequence(F.lit(1).cast("bigint"), n))
    shares = (docs.groupBy(*docs.columns).agg(F.count("*").alias("times"))
              .select("*", upto(F.ceil(F.col("times") / group_rows)).alias("share")))
    grouped = (shares.withColumn("group", F.pmod(F.xxhash64("doc_id", "n_tokens", "source", "cluster", "share"), F.lit(groups)))
               .select("*", upto(F.least(F.lit(group_rows).cast("bigint"), F.col("times") - (F.col("share") - 1) * group_rows)).alias("copy"))
               .select(*docs.columns, "group"))

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        sizes = group["n_tokens"].to_pylist()
        bits: dict[tuple[str, object], int] = {}
        masks = [0] * len(sizes)
        for name in ("source", "cluster"):
            values = group[name].to_pylist()
            times = Counter(values)
            for i, value in enumerate(values):
                if value is not None and times[value] > 1:  # what comes once can't conflict
                    masks[i] |= 1 << bits.setdefault((name, value), len(bits))
        ends = [i for i, size in enumerate(sizes) if size % capacity]
        left = [sizes[i] % capacity for i in ends]
        sources = group["source"].to_pylist()
        times = Counter(sources[i] for i in ends)
        crowded = [sources[i] is not None and 2 * times[sources[i]] * capacity > sum(left) for i in ends]
        placed = best_fit(left, [masks[i] for i in ends], capacity, crowded)
        rows = [(i, sizes[i] - sizes[i] % capacity, sizes[i] % capacity, own, place) for i, (own, place) in zip(ends, placed, strict=True)]
        bins = max((own for own, _ in placed), default=-1) + 1
        for i, size in enumerate(sizes):
            for start in range(0, size - size % capacity, capacity):
                rows.append((i, start, capacity, bins, 0))
                bins += 1
        of, start, n, own, place = zip(*rows, strict=True)
        return pa.table({"doc_id": group["doc_id"].take(pa.array(of)), "group": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                         "start": pa.array(start, pa.int64()), "n_tokens": pa.array(n, pa.int64()), "bin": pa.array(own, pa.int64()),
                         "place": pa.array(place, pa.int32())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (grouped.groupBy("group").applyInArrow(pack, f"doc_id {kind}, group bigint, {_PLACED}")
            .select("doc_id", "start", "n_tokens", (F.col("group") * (1 << 32) + F.col("bin")).alias("sequence_id"), "place"))


def _n_tokens() -> Column:
    """Tokens of `text` for a byte-level model: one per byte and one that ends the text."""
    return (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("n_tokens")


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pack whole documents (doc_id, text, source) of which no two are near copies. Equal texts don't share a sequence."""
    return packed(docs.select("doc_id", _n_tokens(), "source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("cluster")))


def copy_clusters(docs: DataFrame) -> DataFrame:
    """The cluster of each text: (content, cluster), content being xxhash64 of the text.

    Near copies share a cluster, and so do texts that are equal but for white space.
    """
    classes = stable(near_duplicates(docs.select(F.xxhash64("text").alias("doc_id"), "text"), spaceless=True)
                     .select(F.col("doc_id").alias("bare"), "content", "class_id").distinct())
    # White space within words makes other words of them, so texts that differ in it only can be of several classes.
    several = classes.groupBy("bare").agg(F.min("class_id").alias("a"), F.max("class_id").alias("last")).where("a < last")
    labels = components(stable(classes.join(several, "bare").where("class_id > a").select("a", F.col("class_id").alias("b")).distinct()))
    return (classes.join(labels, classes.class_id == labels.node, "left")
            .select("content", F.coalesce("label", "class_id").alias("cluster")))


def packed_with_copies(docs: DataFrame) -> DataFrame:
    """Pack whole documents (doc_id, text, source). Copies and near copies don't share a sequence."""
    sized = docs.select("doc_id", _n_tokens(), "source", F.xxhash64("text").alias("content"))
    # Stored first, so that adaptive execution can split the join at a text with very many copies.
    return packed(stable(sized.join(stable(copy_clusters(docs)), "content")))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequences of the whole documents table."""
    return packed_with_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
