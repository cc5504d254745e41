"""Language identification of texts that may mix languages.

Each language is a distribution over letter trigrams, learned from labelled
texts. A text is a mixture: expectation-maximisation over its words estimates
how much of it each language wrote. Languages are then admitted one by one, the
largest share first, as long as each raises the likelihood by more than a
penalty, so that chance look-alikes don't count as a second language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.llm.words import annotated, letters, sums_by_text, text_blocks, words_of

#: Trigrams are counted in this many hash buckets.
BUCKETS = 1 << 16
#: Log-likelihood that another language must add, and its share of the logarithm of the number of words.
PENALTY, PENALTY_PER_LOG_WORD = 5.0, 1.0
UNDETERMINED = "und"
#: Texts are scored in blocks of about this many bytes. A block takes some fifty times its size in memory.
BLOCK_BYTES = 1 << 19

LETTERS = letters()


class Languages(NamedTuple):
    names: list[str]
    log_shares: np.ndarray  # by language and trigram bucket


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes around each byte; what is no letter counts as a space."""
    own = np.where(LETTERS[data] != 0, data, 32).astype(np.uint32)
    before, after = np.full_like(own, 32), np.full_like(own, 32)
    before[1:], after[:-1] = own[:-1], own[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = 32
    after[filled[1:] - 1] = 32
    mixed = (before * np.uint32(0x9E3779B1)) ^ (own * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)


def learned(labelled: DataFrame) -> Languages:
    """Trigram distributions of the languages in (text, lang), counted over all rows with both."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            for first, last, data, offsets in text_blocks(batch.column(0), BLOCK_BYTES):
                buckets = _trigrams(data, offsets)
                lang = np.repeat(names.indices.to_numpy()[first:last], np.diff(offsets))
                letter = LETTERS[data] != 0
                for k in np.unique(lang):
                    counts[names.dictionary[int(k)].as_py()] += np.bincount(buckets[letter & (lang == k)], minlength=BUCKETS)
        for name, count in counts.items():
            used = np.flatnonzero(count)
            yield pa.record_batch({"lang": pa.array([name] * len(used), pa.string()), "bucket": pa.array(used.astype(np.int32)), "n": pa.array(count[used])})

    rows = (labelled.where("text is not null and lang is not null").select(F.lower("text").alias("text"), "lang")
            .mapInArrow(counted, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .toArrow())  # at most BUCKETS rows a language
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((len(names), BUCKETS))
    lang = np.searchsorted(np.array(names, object), np.array(rows["lang"].to_pylist(), object)) if names else np.zeros(0, int)
    counts[lang, rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return Languages(names, np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)).astype(np.float32))


def _mixture(odds: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text by expectation-maximisation, and the log-likelihood."""
    counts = np.diff(first)
    shares = allowed / allowed.sum(axis=0)
    for _ in range(rounds):
        joint = odds * np.repeat(shares, counts, axis=1)
        joint /= joint.sum(axis=0)
        shares = np.stack([sums_by_text(x, first) for x in joint]) / counts
    fit = np.log((odds * np.repeat(shares, counts, axis=1)).sum(axis=0) + 1e-300)
    return shares, sums_by_text(fit, first)


def _of(first: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, and where each of these texts begins among them."""
    counts = np.diff(first)
    return np.repeat(texts, counts), np.concatenate([[0], np.cumsum(counts[texts])])


def proportions(data: np.ndarray, offsets: np.ndarray, languages: Languages) -> np.ndarray:
    """The share of each language in each text of a block; all 0 for texts without letters."""
    words = words_of(data, offsets, LETTERS)
    result = np.zeros((len(languages.names), len(offsets) - 1))
    worded = words.counts > 0
    if not languages.names or not worded.any():
        return result
    buckets = _trigrams(data, offsets)
    scores = np.empty((len(languages.names), len(words.starts)))
    sums = np.zeros(len(data) + 1)
    for k, log_shares in enumerate(languages.log_shares):  # one at a time, as the sums take eight bytes for each byte of text
        np.cumsum(log_shares[buckets], dtype=np.float64, out=sums[1:])
        scores[k] = sums[words.ends] - sums[words.starts]
    odds = np.exp(np.maximum(scores - scores.max(axis=0), -50))

    _, first = _of(words.first, worded)
    shares, _ = _mixture(odds, first, np.ones((len(odds), len(first) - 1)), rounds=6)
    rank = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
    best = (rank == 0).astype(float)
    _, fit = _mixture(odds, first, best, rounds=0)
    penalty = PENALTY + PENALTY_PER_LOG_WORD * np.log(np.diff(first))
    open_ = np.ones(len(fit), bool)
    for n in range(2, len(odds) + 1):
        open_ &= np.where(rank == n - 1, shares, 0).sum(axis=0) > 0.01
        if not open_.any():
            break
        some, begins = _of(first, open_)
        wider, better = _mixture(odds[:, some], begins, (rank[:, open_] < n).astype(float), rounds=4)
        gained = better - fit[open_] > penalty[open_]
        at = np.flatnonzero(open_)
        best[:, at[gained]], fit[at[gained]] = wider[:, gained], better[gained]
        open_[at[~gained]] = False
    result[:, worded] = best
    return result


def identified(docs: DataFrame, languages: Languages) -> DataFrame:
    """Add to every document its main language and the shares of all its languages.

    Adds `lang_pred`, `score` (the main language's share of the words) and
    `languages` (name and share, largest first, ties by name). NULL texts,
    texts without any letter, and all texts when no language was learned are
    `und` with score 0. Each row is judged by itself. Columns of `docs` with
    these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(languages)

    def shares(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        found = proportions(data, offsets, sent.value)
        order = np.argsort(-found, axis=0, kind="stable").T
        names, rows = sent.value.names, np.arange(found.shape[1])[:, None]
        ordered = found.T[rows, order]
        present = ordered > 0
        values = pa.StructArray.from_arrays([pa.array([names[i] for i in order[present]], pa.string()), pa.array(ordered[present])], ["lang", "share"])
        ends = np.concatenate([[0], np.cumsum(present.sum(axis=1))]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), values)]

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = annotated(docs.withColumn("_letters", F.when(lettered, F.lower("text"))), "_letters",
                      "languages array<struct<lang:string,share:double>>", shares, BLOCK_BYTES, keep_text=False)
    main = F.col("languages")[0] if languages.names else F.lit(None).cast("struct<lang:string,share:double>")
    first: Column = F.when(F.size("languages") > 0, main)
    return (found.withColumn("lang_pred", F.coalesce(first["lang"], F.lit(UNDETERMINED)))
            .withColumn("score", F.coalesce(first["share"], F.lit(0.0))))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    languages = learned(docs.where(~held_out).select("text", "lang"))
    return (identified(docs.select("doc_id", "text", held_out.alias("held_out")), languages)
            .select("doc_id", "held_out", "lang_pred", "score", "languages"))
