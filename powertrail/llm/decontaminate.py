"""Benchmark decontamination with suffix arrays over the training texts.

Each task sorts the word suffixes of its share of the corpus once and looks up
every window of the benchmark by binary search. A found range of the suffix
array holds all occurrences, so the answer carries the places of every match,
not only the fact. Suffixes that begin with a word that no benchmark item has
cannot match and are left out of the array, and windows whose first words
nowhere follow each other are not looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.llm.words import PLAIN, annotated, covered, mixed, text_blocks, words_of

#: Benchmark text that goes to every executor at once; a larger benchmark is searched in several passes.
BENCHMARK_BLOCK_BYTES = 16 << 20
#: Size of the table that tells which beginnings of windows a block has: two to this power.
BEGINNING_BITS = 22

MATCH = "struct<item_id:string,start:bigint,n_words:bigint>"


class Tests(NamedTuple):
    """Benchmark windows as packed word codes, ready for binary search."""

    vocabulary: np.ndarray  # sorted word hashes; a word's code is its place here plus one
    bits: int  # a code's width
    levels: int  # packed keys that one window needs
    keys: np.ndarray  # by level and window
    masks: np.ndarray  # the bits of each key that count, less than all for short items
    widths: np.ndarray  # words in each window
    places: np.ndarray  # where the window begins in the benchmark's words
    owner: np.ndarray  # its item
    item_ids: list[str]


def _packed(codes: np.ndarray, bits: int, levels: int) -> np.ndarray:
    """For every place the next words' codes, most significant first, as `levels` sortable keys."""
    per = 64 // bits
    padded = np.concatenate([codes, np.zeros(per * levels, np.uint64)])
    key = np.zeros(len(codes) + per * (levels - 1), np.uint64)
    for i in range(per):
        key = (key << np.uint64(bits)) | padded[i:i + len(key)]
    return np.stack([key[per * k:per * k + len(codes)] for k in range(levels)])


def prepared(items: pa.Table, window: int) -> Tests:
    """Cut benchmark items (item_id, text) into windows; a shorter item is one window."""
    column = pa.concat_arrays(items.column("text").chunks) if items.num_rows else pa.array([], pa.string())
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, data, offsets in text_blocks(column):
        words = words_of(data, offsets, PLAIN)
        hashes.append(words.hashes)
        counts.append(words.counts)
    hashes, counts = np.concatenate(hashes), np.concatenate(counts)
    first = np.concatenate([[0], np.cumsum(counts)])
    vocabulary = np.unique(hashes)
    codes = (np.searchsorted(vocabulary, hashes) + 1).astype(np.uint64)
    bits = max(8, len(vocabulary).bit_length())
    per = 64 // bits
    levels = -(-window // per)
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(codes))
    widths = np.minimum(window, np.repeat(counts, counts))
    keep = at + widths <= np.repeat(first[1:], counts)
    at, widths, owner = at[keep], widths[keep], owner[keep]
    masks = np.zeros((levels, len(at)), np.uint64)
    for k in range(levels):
        for i in range(per):
            masks[k] |= np.where(per * k + i < widths, np.uint64(((1 << bits) - 1) << (bits * (per - 1 - i))), np.uint64(0))
    keys = _packed(codes, bits, levels)[:, at] & masks
    return Tests(vocabulary, bits, levels, keys, masks, widths, at, owner, items.column("item_id").to_pylist())


def _bound(array: np.ndarray, tests: Tests, after: bool) -> np.ndarray:
    """By binary search, the first suffix not below each window (or, `after`, the first above it)."""
    low = np.zeros(tests.keys.shape[1], np.int64)
    high = np.full_like(low, array.shape[1])
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, array.shape[1] - 1)
        less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for key, wanted, mask in zip(array, tests.keys, tests.masks, strict=True):
            found = key[middle] & mask
            less |= equal & (found < wanted)
            equal &= found == wanted
        up = less | equal if after else less
        low = np.where(open_ & up, middle + 1, low)
        high = np.where(open_ & ~up, middle, high)
    return low


def _possible(keys: np.ndarray, tests: Tests) -> Tests:
    """The windows whose first words may follow each other somewhere in a block; a hash of them tells."""
    place = lambda key: mixed(key) >> np.uint64(64 - BEGINNING_BITS)
    begun = np.zeros(1 << BEGINNING_BITS, bool)
    begun[place(keys[0])] = True
    # A window that doesn't fill its first key may go on with any word.
    open_ = begun[place(tests.keys[0])] | (tests.widths < 64 // tests.bits)
    return tests._replace(keys=tests.keys[:, open_], masks=tests.masks[:, open_], widths=tests.widths[open_],
                          places=tests.places[open_], owner=tests.owner[open_])


def _lists(values: pa.Array, rows: np.ndarray, n: int) -> pa.Array:
    """Values, ordered by row, as one list per row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), values)


def search(data: np.ndarray, offsets: np.ndarray, tests: Tests) -> list[pa.Array]:
    """For each text its words, the places of words inside matches, and the longest verbatim matches."""
    words, n = words_of(data, offsets, PLAIN), len(offsets) - 1
    rows = np.repeat(np.arange(n), words.counts)
    codes = np.zeros(len(words.hashes) + n, np.uint64)  # a 0 ends each text
    if len(tests.vocabulary):
        place = np.minimum(np.searchsorted(tests.vocabulary, words.hashes), len(tests.vocabulary) - 1)
        codes[np.arange(len(rows)) + rows] = np.where(tests.vocabulary[place] == words.hashes, place + 1, 0)
    suffixes = np.flatnonzero(codes)
    keys = _packed(codes, tests.bits, tests.levels)[:, suffixes]
    order = np.lexsort(keys[::-1])
    suffixes, keys = suffixes[order], keys[:, order]
    tests = _possible(keys, tests)
    low, high = (_bound(keys, tests, after) for after in (False, True)) if len(suffixes) else (np.zeros(len(tests.widths), np.int64),) * 2
    times = high - low
    test = np.repeat(np.arange(len(times)), times)
    at = suffixes[np.arange(len(test)) - np.repeat(np.cumsum(times) - times, times) + low[test]]

    begin = words.first + np.arange(n + 1)  # of each text in codes
    inside = np.flatnonzero(covered(len(codes), at, tests.widths[test]))
    inside_row = np.searchsorted(begin, inside, "right") - 1

    # Windows that follow each other in both the text and the item make up one longer match.
    shift = at - tests.places[test]
    order = np.lexsort((at, shift, tests.owner[test]))
    at, shift, test = at[order], shift[order], test[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(shift) != 0) | (np.diff(tests.owner[test]) != 0)
    heads = np.flatnonzero(new)
    length = np.diff(np.append(heads, len(at))) - 1 + tests.widths[test[heads]]
    row = np.searchsorted(begin, at[heads], "right") - 1
    order = np.lexsort((at[heads], row))
    heads, length, row = heads[order], length[order], row[order]
    matches = pa.StructArray.from_arrays(
        [pa.array([tests.item_ids[i] for i in tests.owner[test[heads]]], pa.string()),
         pa.array(at[heads] - begin[row], pa.int64()), pa.array(length, pa.int64())],
        ["item_id", "start", "n_words"])
    return [pa.array(words.counts, pa.int64()),
            _lists(pa.array((inside - begin[inside_row]).astype(np.int32)), inside_row, n), _lists(matches, row, n)]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                      block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """Mark in every document the words that also stand in the benchmark.

    Words are runs of letters, digits and non-ASCII characters, A-Z read as
    a-z. A window is `window` consecutive words of an item; an item with fewer
    words is one window; an item without words matches nothing. Adds `n_words`,
    `hits` (places of all words inside any occurrence of a window, from 0) and
    `matches` (the longest verbatim matches: item, first word, number of words).
    NULL and empty texts have no words. Each row is judged by itself, so
    repeated rows get equal answers. Columns of `docs` with these three names
    are replaced. Item ids are read as text; NULL counts as empty.
    """
    spark: SparkSession = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // block_bytes + 1
    found = docs
    for k in range(n):  # a stated set of queries, searched for in blocks of bounded size
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
        sent = spark.sparkContext.broadcast(prepared(block.toArrow(), window))
        own = f"n_words bigint, _hits{k} array<int>, _matches{k} array<{MATCH}>"
        found = annotated(found, text, own, lambda data, offsets, sent=sent: search(data, offsets, sent.value))
    hits = reduce(F.array_union, [F.col(f"_hits{k}") for k in range(n)])
    every = [c for c in found.columns if c not in {f"_{x}{k}" for x in ("hits", "matches") for k in range(n)}
             and c.lower() not in ("hits", "matches")]
    return found.select(*every, F.sort_array(hits).alias("hits"),
                        F.concat(*[f"_matches{k}" for k in range(n)]).alias("matches"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no window of the benchmark, with their own columns unchanged."""
    marked = benchmark_matches(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                                           F.col("text").alias("_text")), benchmark, window, "_text")
    return marked.where(F.size("hits") == 0).select("_row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    marked = benchmark_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return marked.select(
        "doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"))
