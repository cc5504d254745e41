"""Text quality by a vote of the most similar labelled texts.

Texts are described by how their characters look rather than by what they
say: counts of character-shape trigrams (small letter, capital, digit, white
space, each punctuation mark) and of words that repeat. A singular value
decomposition of a labelled sample turns the counts into short
latent-semantic vectors. The sample's vectors go to every executor; each
document is compared with all of them, and the nearest vote with their label,
weighted by cosine similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.llm.words import PLAIN, annotated, windows_of, words_of

FEATURES = 1024
DIMENSIONS = 32
#: Labelled texts of each label that are kept as neighbours: the bound on what is broadcast.
NEIGHBOURS_PER_LABEL = 1000
VOTERS = 11
#: Neighbours whose cosines differ by less are equally near.
TIE = 1e-5
#: Documents whose cosines are computed at once.
COSINE_BLOCK = 1024


def _shapes() -> np.ndarray:
    shapes = np.arange(256, dtype=np.uint32)
    shapes[97:123] = shapes[128:] = ord("a")
    shapes[65:91], shapes[48:58] = ord("A"), ord("0")
    return shapes


_SHAPES = _shapes()


class Neighbours(NamedTuple):
    weights: np.ndarray  # of each feature
    centre: np.ndarray
    axes: np.ndarray  # features to dimensions
    vectors: np.ndarray  # of unit length
    labels: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of shape trigrams, and in the last three places of new, repeated and doubled words."""
    n = len(offsets) - 1
    own = _SHAPES[data]
    before, after = np.full_like(own, 32), np.full_like(own, 32)
    before[1:], after[:-1] = own[:-1], own[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = 32
    after[filled[1:] - 1] = 32
    bucket = (before * np.uint32(0x9E3779B1)) ^ (own * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    bucket = (bucket ^ (bucket >> np.uint32(15))) % np.uint32(FEATURES - 3)
    counts = np.bincount(np.repeat(np.arange(n) * FEATURES, np.diff(offsets)) + bucket, minlength=n * FEATURES)
    counts = counts.reshape(n, FEATURES).astype(np.float32)

    words = words_of(data, offsets, PLAIN)
    rows = np.repeat(np.arange(n), words.counts)
    at, hashes = windows_of(words, 3)
    threes = np.sort(rows[at].astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    again = np.bincount((threes[1:][threes[1:] == threes[:-1]] >> np.uint64(48)).astype(np.int64), minlength=n)
    doubled = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1]))
    counts[:, -3:] = np.stack([np.maximum(words.counts - again, 0), again, np.bincount(rows[doubled], minlength=n)], axis=1)
    return counts


def _shares(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fitted(docs: DataFrame, labels: DataFrame, per_label: int = NEIGHBOURS_PER_LABEL) -> Neighbours:
    """Latent-semantic vectors of up to `per_label` texts of each label 0 and 1, picked by a hash of doc_id."""
    ranked = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    sample = docs.where("text is not null").join(F.broadcast(ranked[0].union(ranked[1])), "doc_id").select("doc_id", "text", "label")

    def listed(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        counts = features(data, offsets)
        return [pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), FEATURES).cast(pa.list_(pa.float32()))]

    rows = annotated(sample, "text", "counts array<float>", listed).drop("text").orderBy("doc_id").toArrow()
    if not rows.num_rows:
        return Neighbours(*[np.zeros((0, FEATURES), np.float32)] * 4, np.zeros(0))
    shares = _shares(np.array(rows["counts"].to_pylist(), np.float32))
    weights = np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))) + 1
    centre = (shares * weights).mean(axis=0)
    centred = shares * weights - centre
    axes = np.linalg.svd(centred, full_matrices=False)[2][:DIMENSIONS].T
    return Neighbours(*(x.astype(np.float32) for x in (weights, centre, axes, _unit(centred @ axes))), rows["label"].to_numpy())


def votes(data: np.ndarray, offsets: np.ndarray, known: Neighbours) -> np.ndarray:
    """For each text the share of its nearest labelled texts that are labelled 1, weighted by similarity."""
    scores = np.zeros(len(offsets) - 1)
    if not len(known.labels):
        return scores
    for first in range(0, len(scores), COSINE_BLOCK):
        ends = offsets[first:first + COSINE_BLOCK + 1]
        vectors = _unit((_shares(features(data[ends[0]:ends[-1]], ends - ends[0])) * known.weights - known.centre) @ known.axes)
        cosines = vectors @ known.vectors.T
        voters = min(VOTERS, len(known.labels))
        last = np.partition(cosines, -voters, axis=1)[:, -voters, None]
        row, voter = np.divmod(np.flatnonzero(cosines >= last - TIE), len(known.labels))
        weight = np.maximum(cosines[row, voter], 1e-6)
        scores[first:first + COSINE_BLOCK] = np.bincount(row, weight * known.labels[voter]) / np.bincount(row, weight)
    return np.where(np.diff(offsets) > 0, np.clip(scores, 0, 1), 0)


def scored(docs: DataFrame, known: Neighbours) -> DataFrame:
    """Add `score`, 0 to 1: how strongly similar labelled texts say that the label is 1.

    The nearest labelled texts vote, and with the last of them all that are as
    near. Only the text counts. NULL and empty texts score 0, as do all texts when
    nothing was labelled. Each row is judged by itself. A column `score` of
    `docs` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(known)
    return annotated(docs, "text", "score double", lambda data, offsets: [pa.array(votes(data, offsets, sent.value))])


def quality_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return (scored(docs.withColumn("held_out", held_out), fitted(docs, labels))
            .select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
