"""Near duplicates by weighted Jaccard similarity, with BagMinHash signatures.

A text is the multiset of its five-word shingles. Every shingle owns a Poisson
process of random points over time and weight. A slot of a text's signature
holds the earliest point below the shingle's weight, so two signatures agree
in a slot with a probability equal to the weighted Jaccard similarity. Weights
are split into the levels [0, 1), [1, 2), [2, 4), ...: a frequent shingle needs
points of a few levels only, and texts with different weights share the points
of the levels that both have.

Signatures are cut into bands. Texts that agree in a whole band meet in a
bucket, where the multisets themselves are compared. Large buckets are compared
in pieces first, and then only where the pieces left texts unconnected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.llm.components import components
from powertrail.llm.sizes import small_side
from powertrail.llm.words import PLAIN, annotated, mixed, windows_of, words_of
from powertrail.operators.staging import stable

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 4 slots miss a pair of similarity 0.8 three times in a million.
BANDS, BAND_SLOTS = 24, 4
#: Texts of a bucket that are compared at once; larger buckets are cut into pieces.
BUCKET_PIECE = 1024

_HASH_BITS = np.uint64((1 << 48) - 1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: row, 48-bit hash, times. A text of fewer words is one shingle."""
    words = words_of(data, offsets, PLAIN)
    at, hashes = windows_of(words, SHINGLE_WORDS, short=True)
    rows = np.repeat(np.arange(len(words.counts)), words.counts)[at]
    keys = np.sort(rows.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    keys, times = keys[heads], np.diff(np.append(heads, len(keys)))
    return (keys >> np.uint64(48)).astype(np.int64), keys & _HASH_BITS, times


def signatures(rows: np.ndarray, hashes: np.ndarray, times: np.ndarray, n: int) -> np.ndarray:
    """BagMinHash signatures of n weighted sets: the time of the first point for each set and slot."""
    slots = BANDS * BAND_SLOTS
    weight = np.bincount(rows, times, n)
    # One entry for each weight level that a shingle reaches: its lower end and its length.
    levels = np.ceil(np.log2(times)).astype(np.int64) + 1
    entry = np.repeat(np.arange(len(rows)), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    length = np.maximum(low, 1)
    seeds = mixed(hashes[entry] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    signature = np.full(n * slots, np.inf)
    open_, slack = weight > 0, 2.0
    while open_.any():
        # Points up to this time fill all slots of most sets; the others are drawn again up to a later time.
        until = (np.log(slots) + slack) / np.maximum(weight, 1)
        alive = np.flatnonzero(open_[rows[entry]])
        time, k = np.zeros(len(alive)), 0
        while len(alive):
            k += 1
            random = mixed(seeds[alive] + np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64)))
            uniform = ((random >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
            time = time - np.log(uniform) / (slots * length[alive])
            within = time <= until[rows[entry[alive]]]
            alive, time, random = alive[within], time[within], mixed(random[within])
            height = low[alive] + (random >> np.uint64(32)).astype(np.int64) % length[alive]
            under = height < times[entry[alive]]
            slot = (random & np.uint64(0xFFFFFFFF)).astype(np.int64) % slots
            np.minimum.at(signature, (rows[entry[alive]] * slots + slot)[under], time[under])
        open_ &= np.isinf(signature.reshape(n, slots)).any(axis=1)
        slack *= 2
    return signature.reshape(n, slots)


def _summary(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Shingles, a fingerprint of the multiset, and a key for each band of the signature."""
    n = len(offsets) - 1
    rows, hashes, times = shingles(data, offsets)
    first = np.searchsorted(rows, np.arange(n + 1))
    prints = np.zeros((n, 2), np.uint64)
    for k in range(2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(mixed(hashes + np.uint64(k)) + times.astype(np.uint64)))])
        prints[:, k] = sums[first[1:]] - sums[first[:-1]]
    slots = signatures(rows, hashes, times, n).view(np.uint64).reshape(n, BANDS, BAND_SLOTS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(n, 0)
    for i in range(BAND_SLOTS):
        keys = mixed(keys + slots[:, :, i])
    sizes = np.bincount(rows, times, n).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
    return [pa.array(sizes), pa.array([x.tobytes() for x in prints], pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[sizes > 0].ravel().view(np.int64)))]


def _spaceless(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each text without ASCII white space, in UTF-8."""
    return pa.array([data[a:b].tobytes().translate(None, b" \t\n\x0b\x0c\r") for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())


def _members(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Each text's multiset as a set of numbers: a shingle's second occurrence is another element."""
    rows, hashes, times = shingles(data, offsets)
    turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    elements = (mixed(np.repeat(hashes, times) + turn.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)
    first = np.searchsorted(np.repeat(rows, times), np.arange(len(offsets)))
    return [pa.array([elements[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())]


def _linked(bucket: pa.Table) -> pa.Table:
    """Links from the smallest text to all others that similar texts of a bucket connect with it."""
    ids = bucket["representative"].to_numpy()
    sets = [np.frombuffer(x, np.uint32) for x in bucket["elements"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    of = lambda x: codes[first[x]:first[x + 1]]
    left, pairs = np.argsort(ids), []
    while len(left) > 1:
        smallest, reached, left = ids[left[0]], [left[0]], left[1:]
        rest, ends = np.concatenate([of(x) for x in left]), np.cumsum(sizes[left])
        while reached and len(left):
            one = reached.pop()
            mark = np.zeros(len(values), bool)
            mark[of(one)] = True
            shared = np.diff(np.cumsum(mark[rest])[ends - 1], prepend=0)
            near = shared >= SIMILARITY * (sizes[one] + sizes[left] - shared) - 1e-9
            if near.any():
                pairs += [(smallest, ids[x]) for x in left[near]]
                reached += list(left[near])
                left = left[~near]
                if len(left):
                    rest, ends = np.concatenate([of(x) for x in left]), np.cumsum(sizes[left])
    a, b = zip(*pairs, strict=True) if pairs else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compared(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between the texts that similar ones connect in each group (bucket, one, two, representative)."""
    sets = annotated(docs, "text", "elements binary", _members).select("representative", "elements").dropDuplicates(["representative"])
    return groups.join(sets, "representative").groupBy("bucket", "one", "two").applyInArrow(_linked, "a bigint, b bigint")


def _across_pieces(large: DataFrame, labels: DataFrame, piece: int) -> DataFrame:
    """What is left to compare in buckets of several pieces, once texts within pieces are linked.

    Texts that already share a label need no more links. Most texts of a large
    bucket are copies of one and share the bucket's main label by now. The few
    others meet every piece, so the work grows with the bucket, not its square.
    """
    labelled = large.join(labels.withColumnRenamed("node", "representative"), "representative", "left") \
        .withColumn("label", F.coalesce("label", "representative"))
    main = (labelled.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket")
            .agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
            .where("all > most").select("bucket", "main", F.ceil((F.col("all") - F.col("most")) / piece).alias("crowds")))
    open_ = labelled.join(main, "bucket").withColumn("crowd", F.pmod(F.xxhash64("bucket", "representative"), F.col("crowds")))
    to = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    others = open_.where("label <> main").select("bucket", "representative", F.col("crowd").alias("one"), to("pieces").alias("two"))
    return open_.select("bucket", "representative", to("crowds").alias("one"), F.col("own").alias("two")).union(others).distinct()


def _between_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links (a, b) drawn between the labels of their texts; a text without a label is its own."""
    for end in ("a", "b"):
        of = labels.select(F.col("node").alias(end), "label")
        links = links.join(of, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    return links


def near_duplicates(docs: DataFrame, piece: int = BUCKET_PIECE, spaceless: bool = False) -> DataFrame:
    """The near-duplicate class of every document of (doc_id, text).

    Documents are linked when the weighted Jaccard similarity of their word
    shingles is 0.8 or more; a class is what links connect. Returns one row per
    document: `doc_id`, `content` (xxhash64 of the text), `class_id` (the
    smallest doc_id of the class), `class_size`, and `kept` (true for that
    smallest document). Words are runs of letters, digits and non-ASCII
    characters, A-Z read as a-z. Texts with equal multisets are compared once
    and share a class. NULL texts and texts without words are each a class of
    their own, as are rows without a doc_id, which may be of any type that has an order. Rows that share a doc_id are judged
    by their own texts. With `spaceless`, the result names each document by
    xxhash64 of its text without white space, which the same pass over the
    texts removes, instead of its doc_id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    docs = docs.withColumn("representative", F.xxhash64("doc_id", "content"))
    columns = "size bigint, exact binary, bands array<bigint>"
    if spaceless:
        marked = annotated(docs, "text", f"{columns}, spaceless binary", lambda data, offsets: [*_summary(data, offsets), _spaceless(data, offsets)])
        marked = marked.withColumn("doc_id", F.xxhash64("spaceless")).drop("spaceless")
    else:
        marked = annotated(docs, "text", columns, _summary)
    marked = stable(marked.drop("text"))
    worded = marked.where("size > 0 and doc_id is not null")
    exact = stable(worded.groupBy("exact").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min(F.struct("representative", "bands")).alias("one"))
                   .select("exact", "n", "doc_id", "one.*"))

    buckets = exact.select("representative", F.explode("bands").alias("bucket"))
    # Buckets of different bands often hold the same texts: one of them is enough.
    shared = (buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("representative")).alias("who"), F.min("representative").alias("first"))
              .where("n > 1").groupBy("n", "who").agg(F.min(F.struct("bucket", "first")).alias("it")).select("n", "it.*"))
    pieces = F.ceil(F.col("n") / piece)
    met = stable(buckets.join(shared, "bucket").withColumn("pieces", pieces)
                 .withColumn("own", F.pmod(F.xxhash64("representative", "bucket"), F.col("pieces"))))
    # The first text of a bucket goes to all its pieces and ties them together.
    everywhere = shared.withColumn("pieces", pieces).where("pieces > 1").select(
        "bucket", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)).alias("own"), F.col("first").alias("representative"))
    within = met.where("pieces = 1 or representative <> first").select("bucket", "own", "representative").unionByName(everywhere)
    links = stable(_compared(within.withColumnRenamed("own", "one").withColumn("two", F.lit(-1).cast("bigint")), docs))
    large = met.where("pieces > 1")
    labels = components(links)
    labelled = exact.drop("bands").join(labels, exact.representative == labels.node, "left").drop("node") \
        .withColumn("label", F.coalesce("label", "representative"))
    if not large.isEmpty():
        left = stable(_across_pieces(large, labels, piece))
        if not left.isEmpty():
            texts = docs.join(small_side(left.select("representative").distinct()), "representative", "left_semi")
            merged = components(_between_labels(_compared(left, texts), labels)).withColumnRenamed("label", "last")
            labelled = labelled.join(merged, labelled.label == merged.node, "left").withColumn("label", F.coalesce("last", "label"))
    classes = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.sum("n").alias("class_size"))
    of_exact = labelled.join(classes, "label").select("exact", "class_id", "class_size")
    alone = marked.where("size = 0 or doc_id is null").select(
        "doc_id", "content", F.col("doc_id").alias("class_id"), F.lit(1).cast("bigint").alias("class_size"))
    return (worded.join(of_exact, "exact").select("doc_id", "content", "class_id", "class_size").union(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every row of the documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
