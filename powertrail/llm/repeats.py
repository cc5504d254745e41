"""Removal of long passages that occur more than once, found by fixed-block anchors.

Any passage of 35 words holds a whole block of 18 words whose place in its text
is a multiple of 18, wherever the passage begins. So those blocks are the
index, and the 18-word windows at every place of every text are the probes: a
passage can only repeat if its block meets a probe elsewhere. Such hits are
then extended: the 35-word windows around them are compared as wholes, and the
windows found twice join up to the longest exact repeats.

The corpus is held in chunks of a few megabytes. For each comparison a chunk
sends its fingerprints, as packed numbers in slices by value, and gets back
those that repeat; the texts themselves are shuffled to their chunks once. Both
chunks and slices grow with the corpus. So that their product doesn't, a large
corpus sends its fingerprints in two steps: from chunks to coarse slices, and,
merged over packs of chunks, from there to fine ones.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.llm.words import (
    SPACED,
    Words,
    covered,
    sums_by_text,
    text_blocks,
    windows_of,
    words_of,
)
from powertrail.operators.staging import stable

WINDOW_WORDS = 35
CHUNK_BYTES = 8 << 20
#: Slices that every chunk sends to directly; more than these are reached in two steps.
DIRECT_SLICES = 2048

_PRINTS = "slice int, chunk bigint, once binary, more binary, anchors binary"
_FOUND = "slice int, chunk bigint, found binary"


def slicing(chunks: int, direct: int = DIRECT_SLICES) -> tuple[int, int]:
    """Coarse slices, and fine ones in each, that keep the fingerprints of about two chunks in a fine slice.

    A chunk sends a row to each coarse slice. Their number is the chunks' square
    root at most, once there are more than `direct` slices.
    """
    slices = chunks // 2 + 1
    return (slices, 1) if slices <= direct else (isqrt(slices) + 1, isqrt(slices) + 1)


def _words(texts: pa.Table) -> list[tuple[int, int, np.ndarray, np.ndarray, Words]]:
    """The words of a chunk's texts, block by block."""
    column = pa.concat_arrays(texts["text"].chunks)
    return [(first, last, data, offsets, words_of(data, offsets, SPACED))
            for first, last, data, offsets in text_blocks(column)]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur once, and those that occur more often."""
    values = np.sort(values)
    heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    single = np.diff(np.append(heads, len(values))) == 1
    return values[heads[single]], values[heads[~single]]


def _sliced(prints: np.ndarray, anchors: np.ndarray | None, slices: int, kind: type, whole: bool = False) -> dict[str, pa.Array]:
    """Fingerprints by slice, their remainder: those that occur once, those that occur more often, and the anchors.

    What is sent is the quotient, or the `whole` number.
    """
    def by_slice(values: np.ndarray) -> list[bytes]:
        at = np.argsort(values % np.uint64(slices), kind="stable")
        ends = np.searchsorted(values[at] % np.uint64(slices), np.arange(slices + 1, dtype=np.uint64))
        packed = (values[at] if whole else values[at] // np.uint64(slices)).astype(kind)
        return [packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]

    once, more = map(by_slice, _distinct(prints))
    blocks = by_slice(np.unique(anchors)) if anchors is not None else [None] * slices
    used = [k for k in range(slices) if once[k] or more[k]]
    return {"slice": pa.array(used, pa.int32()), **{name: pa.array([x[k] for k in used], pa.binary())
                                                    for name, x in (("once", once), ("more", more), ("anchors", blocks))}}


def _of_chunk(chunk: int, sliced: dict[str, pa.Array]) -> pa.Table:
    n = len(sliced["slice"])
    return pa.table({"slice": sliced["slice"], "chunk": pa.array([chunk] * n, pa.int64()), **{k: sliced[k] for k in ("once", "more", "anchors")}})


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array `known`."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x or b"", kind) for x in column.to_pylist()]


def _with_found(rows: pa.Table, keys: list[str], found: list[np.ndarray]) -> pa.Table:
    """The keys of the rows for which something was found, with what was found."""
    used = [i for i, x in enumerate(found) if len(x)]
    return rows.select(keys).take(pa.array(used, pa.int64())).append_column("found", pa.array([found[i].tobytes() for i in used], pa.binary()))


def _repeated(kind: type, keys: list[str]):
    """For the rows of one slice: which of its fingerprints each sender shares with another place."""
    def run(rows: pa.Table) -> pa.Table:
        once, more = _numbers(rows["once"], kind), _numbers(rows["more"], kind)
        twice = _distinct(np.concatenate([*once, *more, *more]))[1]
        if rows["anchors"].null_count == 0:
            twice = np.intersect1d(twice, np.concatenate(_numbers(rows["anchors"], kind)))
        # The slice goes back with the numbers, which are the fingerprints divided by the number of slices.
        return _with_found(rows, keys, [own[_among(own, twice)] for own in map(np.concatenate, zip(once, more, strict=True))])
    return run


def _repeated_prints(prints: DataFrame, kind: type, coarse: int, fine: int) -> DataFrame:
    """The fingerprints of each chunk that occur at another place too: slice, chunk, found."""
    if fine == 1:
        return prints.groupBy("slice").applyInArrow(_repeated(kind, ["slice", "chunk"]), _FOUND)

    def merged(key: tuple, rows: pa.Table) -> pa.Table:
        once, more = (np.concatenate(_numbers(rows[c], kind)) for c in ("once", "more"))
        anchors = None if rows["anchors"].null_count else np.concatenate(_numbers(rows["anchors"], kind))
        sliced = _sliced(np.concatenate([once, more, more]), anchors, fine, kind, whole=True)
        n = len(sliced["slice"])
        return pa.table({"slice": pa.array([key[0].as_py()] * n, pa.int32()), "pack": pa.array([key[1].as_py()] * n, pa.int64()),
                         "fine": sliced["slice"], **{k: sliced[k] for k in ("once", "more", "anchors")}})

    def own(rows: pa.Table, found: pa.Table) -> pa.Table:
        known = np.sort(np.concatenate([np.zeros(0, kind), *_numbers(found["found"], kind)]))
        both = [np.concatenate(x) for x in zip(_numbers(rows["once"], kind), _numbers(rows["more"], kind), strict=True)]
        return _with_found(rows, ["slice", "chunk"], [x[_among(x, known)] for x in both])

    # A pack has as many chunks as there are coarse slices, so its share of one is about a chunk's fingerprints.
    packs = stable(prints.withColumn("pack", F.floor(F.col("chunk") / coarse))).groupBy("slice", "pack")
    found = (packs.applyInArrow(merged, "slice int, pack bigint, fine int, once binary, more binary, anchors binary")
             .groupBy("slice", "fine").applyInArrow(_repeated(kind, ["slice", "pack"]), "slice int, pack bigint, found binary"))
    return packs.cogroup(found.groupBy("slice", "pack")).applyInArrow(own, _FOUND)


def _gathered(found: pa.Table, slices: int, kind: type) -> np.ndarray:
    """A chunk's repeated fingerprints from all slices, sorted."""
    parts = [np.frombuffer(x, kind).astype(np.uint64) * np.uint64(slices) + np.uint64(k)
             for k, x in zip(found["slice"].to_pylist(), found["found"].to_pylist(), strict=True)]
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *parts]))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES,
                    direct_slices: int = DIRECT_SLICES) -> DataFrame:
    """Remove from every text the words inside passages that occur elsewhere too.

    Words are what ASCII white space parts, unchanged. A word goes if any
    window of `window` words that covers it begins at another place as well, in
    the same or another document; windows are judged on the input. From
    (doc_id, text) returns one row per row: `doc_id`, `n_words`, `n_removed`,
    and `kept_text`, the other words joined by one space. NULL and empty texts
    have no words. Repeated rows repeat each other's passages, so both lose
    them; doc_id may be NULL or repeat.
    """
    block = (window + 1) // 2
    docs = docs.select("doc_id", F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))
    size, n = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    chunks = (size or 0) // chunk_bytes + 1
    slices, fine = slicing(chunks, direct_slices)
    # Rows without an id are dealt by their text, so that many of them don't meet in one chunk.
    texts = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(chunks)))
    # A false hit of an anchor costs a comparison, no error, so 32 bits in a slice do; whole windows take 64.
    short = np.uint64(slices << 32)

    def anchor(hashes: np.ndarray) -> np.ndarray:
        return hashes % short

    def probes(key: tuple, group: pa.Table) -> pa.Table:
        prints, anchors = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for *_, words in _words(group):
            at, hashes = windows_of(words, block)
            prints.append(anchor(hashes))
            begin = np.repeat(words.first[:-1], words.counts)
            anchors.append(anchor(hashes[(at - begin[at]) % block == 0]))
        return _of_chunk(key[0].as_py(), _sliced(np.concatenate(prints), np.concatenate(anchors), slices, np.uint32))

    def extended(words: Words, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The whole windows whose own anchor, the first that begins inside them, was hit."""
        at, hashes = windows_of(words, block)
        hit = np.zeros(len(words.hashes) + 1, bool)
        hit[at] = _among(anchor(hashes), hits)
        at, hashes = windows_of(words, window)
        begin = np.repeat(words.first[:-1], words.counts)[at]
        own = begin + -(-(at - begin) // block) * block
        return at[hit[own]], hashes[hit[own]]

    def candidates(key: tuple, group: pa.Table, found: pa.Table) -> pa.Table:
        hits = _gathered(found, slices, np.uint32)
        prints = [np.zeros(0, np.uint64), *(extended(words, hits)[1] for *_, words in _words(group))] if len(hits) else [np.zeros(0, np.uint64)]
        return _of_chunk(key[0].as_py(), _sliced(np.concatenate(prints), None, slices, np.uint64))

    def cut(key: tuple, group: pa.Table, found: pa.Table) -> pa.Table:
        repeats = _gathered(found, slices, np.uint64)
        parts = []
        for first, last, data, offsets, words in _words(group):
            at, hashes = windows_of(words, window)
            gone = covered(len(words.hashes), at[_among(hashes, repeats)], window)
            # A space follows every word, as each text got one at its end.
            keep = covered(len(data), words.starts[~gone], (words.ends - words.starts + 1)[~gone])
            spaced = data.copy()
            spaced[words.ends] = 32
            ends = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
            kept = pa.StringArray.from_buffers(last - first, pa.py_buffer(ends.tobytes()), pa.py_buffer(spaced[keep].tobytes()))
            parts.append(pa.table({"doc_id": group["doc_id"].slice(first, last - first), "n_words": pa.array(words.counts, pa.int64()),
                                   "n_removed": pa.array(sums_by_text(gone, words.first), pa.int64()), "kept_text": kept}))
        return pa.concat_tables(parts)

    by_chunk = texts.groupBy("chunk")
    hits = _repeated_prints(by_chunk.applyInArrow(probes, _PRINTS), np.uint32, slices, fine)
    repeats = _repeated_prints(by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(candidates, _PRINTS), np.uint64, slices, fine)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (by_chunk.cogroup(repeats.groupBy("chunk"))
            .applyInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string")
            .withColumn("kept_text", F.rtrim("kept_text")))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of words and of removed words, with a digest of the text that is left."""
    cut = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
