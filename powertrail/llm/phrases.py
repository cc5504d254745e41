"""Set phrases of each language: word sequences that occur more often than their parts suggest.

Phrases are counted level by level. A phrase can only be frequent if it is
frequent without its first and without its last word, so the frequent phrases
of one level are sent to all tasks as a double-array trie, numpy moves the
states of all places of a text through it at once, and only where two accepted
phrases overlap is a longer one counted. The counts of all blocks of text are
then added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powertrail.llm.words import Words, mixed, spans_hashed, text_blocks, words_of
from powertrail.operators.staging import stable

MIN_COUNT = 100
LONGEST = 5
BEST = 2000
#: A phrase is left out if a longer one that holds it has this share of its occurrences, in per cent.
INSIDE_PERCENT = 100
#: Phrases in one trie. More are counted with several tries, one after another.
TRIE_PHRASES = 1 << 19

UNKNOWN_LANGUAGE = "und"

#: Bytes that end a piece of text: no phrase crosses them.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_CODES[list(b" \t" + _ENDS)] = 0
_CODES = _CODES[_FOLDED]
_ENDING = np.isin(np.arange(256), list(_ENDS))


class Trie(NamedTuple):
    """Word sequences of one length as a double array.

    Words are numbered, and a step reads one base-256 digit of a number: from
    state s, digit d leads to state base[s] + d, if check has s there. `ids`
    has the phrase that each accepting state stands for.
    """

    words: np.ndarray
    digits: int
    base: np.ndarray
    check: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, sequences: np.ndarray, ids: np.ndarray) -> Trie:
        """From an array with a row of word hashes per phrase, and the phrases' ids, from 0."""
        words, number = np.unique(sequences, return_inverse=True)
        digits = max(1, (len(words).bit_length() + 7) // 8)
        number = number.reshape(sequences.shape)
        base, check = np.zeros(512, np.int64), np.full(512, -1)
        check[0] = 0
        state = np.zeros(len(sequences), np.int64)
        for word in number.T:
            for place in range(digits):
                steps, whose = np.unique(state << 8 | word >> 8 * place & 255, return_inverse=True)
                base, check, reached = _placed(base, check, steps >> 8, steps & 255)
                state = reached[whose]
        accepting = np.full(len(check), -1)
        accepting[state] = ids
        return cls(words, digits, base.astype(np.int32), check.astype(np.int32), accepting)

    def found(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The id of the phrase that begins at each place of a run of words, or -1; has a place more than there are words."""
        if not len(self.words):
            return np.full(len(hashes) + 1, -1)
        number = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[number] == hashes
        at, state = np.arange(max(len(hashes) - length + 1, 0)), np.zeros(max(len(hashes) - length + 1, 0), np.int32)
        for word in range(length):
            kept = known[at + word]
            at, state = at[kept], state[kept]
            for place in range(self.digits):
                after = self.base[state] + (number[at + word] >> 8 * place & 255).astype(np.int32)
                kept = self.check[after] == state
                at, state = at[kept], after[kept]
        out = np.full(len(hashes) + 1, -1)
        out[at] = self.ids[state]
        return out


def _placed(base: np.ndarray, check: np.ndarray, parents: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give each step from a parent a free place, all steps of one parent relative to one base."""
    first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]])) if len(parents) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(parents)))
    end = len(check)
    room = end + 256 * int((counts > 1).sum()) + len(parents) + 256
    base, check = np.concatenate([base, np.zeros(room - end, np.int64)]), np.concatenate([check, np.full(room - end, -1)])
    reached, used = np.zeros(len(parents), np.int64), end - 256
    for i in np.argsort(-counts, kind="stable")[:int((counts > 1).sum())]:
        own = digits[first[i]:first[i] + counts[i]]
        # The last few hundred places have gaps left; behind them all is free.
        starts = np.arange(max(used - 1024, 1), used + 1)
        for d in own:
            starts = starts[check[starts + d] < 0]
        at = starts[0] if len(starts) else used + 256
        base[parents[first[i]]] = at
        reached[first[i]:first[i] + counts[i]] = at + own
        check[at + own] = parents[first[i]]
        used = max(used, at)
    single = first[counts == 1]
    free = np.flatnonzero(check[256:] < 0)[:len(single)] + 256
    base[parents[single]] = free - digits[single]
    check[free] = parents[single]
    reached[single] = free
    last = int(np.flatnonzero(check >= 0)[-1]) + 512  # a step from any state stays inside
    return base[:last], check[:last], reached


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """Blocks of (text, language, its hash): languages, bytes, words, word hashes by language, and pieces."""
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column(0)):
            words = words_of(data, offsets, _CODES)
            text = np.repeat(np.arange(last - first), words.counts)
            language = batch.column(2).slice(first, last - first).to_numpy().view(np.uint64)
            ends = np.concatenate([[0], np.cumsum(_ENDING[data])])
            yield (batch.column(1).slice(first, last - first), data, words,
                   mixed(words.hashes + language[text]), text + ends[words.starts])


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at some spans, in lower case."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(_FOLDED[data[at]].tobytes()))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _word_counts(texts: DataFrame) -> DataFrame:
    """Each language's words: lang, word, f."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, data, words, hashes, _ in _blocks(batches):
            _, at, n = np.unique(hashes, return_index=True, return_counts=True)
            text = np.searchsorted(words.first, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [languages.take(pa.array(text)), _spelled(data, words.starts[at], words.ends[at]), pa.array(n)], ["lang", "word", "f"])

    return texts.mapInArrow(counted, "lang string, word string, f bigint").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def _hashed(words: DataFrame) -> DataFrame:
    """Add `symbol`, the hash that a word has in the texts of its language."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = np.concatenate([np.zeros(0, np.uint64), *(hashes for *_, hashes, _ in _blocks(iter([batch])))])
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("lang"), batch.column("f"), _signed(symbols)],
                                             ["word", "lang", "f", "symbol"])

    return words.select("word", "lang", F.xxhash64("lang").alias("lang_hash"), "f").mapInArrow(
        hashed, "word string, lang string, f bigint, symbol bigint")


def _longer_counts(texts: DataFrame, frequent: DataFrame, length: int, parts: int, min_count: int) -> DataFrame:
    """Phrases of `length` words, counted where they begin with a frequent phrase: tail (hash of the last word), head (id of the rest), f.

    `frequent` are the phrases with a word less, dealt to `parts` tries. With
    one trie, phrases whose end is not frequent are left out at once; otherwise
    those whose last word isn't can be told by it later. Only phrases with
    `min_count` occurrences are returned.
    """
    def trie_of(part: int) -> tuple[Trie, np.ndarray, np.ndarray]:
        """A trie of a part's phrases, numbered from 0; the id and the last word of each."""
        rows = frequent.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "symbols").toArrow()  # at most about TRIE_PHRASES
        sequences = rows["symbols"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, length - 1)
        return Trie.of(sequences, np.arange(len(sequences))), rows["id"].to_numpy(), sequences[:, -1].copy()

    def places(trie: Trie, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Of each block: word hashes, phrases found, where each longer phrase first begins, and how often it occurs."""
        for _, _, _, hashes, pieces in _blocks(batches):
            found = trie.found(hashes, length - 1)
            at = np.flatnonzero(found[:max(len(hashes) - length + 1, 0)] >= 0)
            at = at[pieces[at] == pieces[at + length - 1]]
            if parts == 1:
                at = at[found[at + 1] >= 0]
            _, one, n = np.unique(spans_hashed(hashes, at, at + length), return_index=True, return_counts=True)
            yield hashes, found, at[one], n

    context = texts.sparkSession.sparkContext
    frequent_only = lambda counts, *key: counts.groupBy(*key).agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)

    if parts == 1:
        trie, ids, last_words = trie_of(0)
        known, named, size = context.broadcast(tuple(trie)), context.broadcast((ids, last_words)), len(ids)

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Beginning and end are numbered phrases, so one small number tells the whole: less to move than an id and a hash.
            for _, found, at, n in places(Trie(*known.value), batches):
                yield pa.RecordBatch.from_arrays([pa.array(found[at] * size + found[at + 1]), pa.array(n)], ["phrase", "f"])

        def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, last_words = named.value
            for batch in batches:
                begin, end = np.divmod(batch.column("phrase").to_numpy(), size)
                yield pa.RecordBatch.from_arrays([_signed(last_words[end]), pa.array(ids[begin]), batch.column("f")], ["tail", "head", "f"])

        return frequent_only(texts.mapInArrow(counted, "phrase bigint, f bigint"), "phrase").mapInArrow(parted, "tail bigint, head bigint, f bigint")

    def part_counts(part: int) -> DataFrame:
        trie, ids, _ = trie_of(part)
        known = context.broadcast((*trie[:-1], np.where(trie.ids < 0, -1, ids[trie.ids])))

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for hashes, found, at, n in places(Trie(*known.value), batches):
                yield pa.RecordBatch.from_arrays([_signed(hashes[at + length - 1]), pa.array(found[at]), pa.array(n)], ["tail", "head", "f"])

        return texts.mapInArrow(counted, "tail bigint, head bigint, f bigint")

    return frequent_only(reduce(DataFrame.union, map(part_counts, range(parts))), "tail", "head")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST,
                     trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to `longest` words with at least `min_count` occurrences, and each language's number of words.

    Reads `text` and `lang`; NULL texts are empty, and a NULL language is
    'und'. A-Z count as a-z, words are parted by spaces and tabs, and phrases
    don't cross punctuation or line ends. Repeated rows count each time. Returns
    (lang, words, f) with the words as an array, and (lang, n).
    """
    language = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select("text", language.alias("lang"), F.xxhash64(language).alias("lang_hash"))
    counted = stable(_word_counts(texts))
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    numbered = lambda level: stable(level.withColumn("id", F.monotonically_increasing_id()))
    level = numbered(_hashed(counted.where(F.col("f") >= min_count)).select("lang", F.array("word").alias("words"), F.array("symbol").alias("symbols"), "f"))
    single = level.select(F.col("symbols")[0].alias("tail"), F.col("words").alias("_word"))
    levels = [level]
    for length in range(2, longest + 1):
        n = level.count()
        if not n:
            break
        found = _longer_counts(texts, level, length, n // trie_phrases + 1, min_count)
        heads = level.select(F.col("id").alias("head"), "lang", "words", "symbols")
        level = numbered(found.join(heads, "head").join(single, "tail").select(
            "lang", F.concat("words", "_word").alias("words"), F.concat("symbols", F.array("tail")).alias("symbols"), "f"))
        levels.append(level)
    return reduce(DataFrame.union, levels).select("lang", "words", "f"), totals


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, best: int = BEST,
                 inside_percent: int = INSIDE_PERCENT, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The `best` phrases of two or more words of each language, by how much more often they occur than by chance.

    With a occurrences among n words, and l and r of the two parts that a cut
    leaves, a phrase scores floor(1000 a n / (l r)) at its weakest cut (the
    first of equal ones). Phrases inside a longer one with as many occurrences
    (`inside_percent`) are left out. Ties in score go to the more frequent
    phrase, then to the first by its bytes. An empty table has no phrases. See
    `frequent_phrases` for what counts as a word. Returns lang, rank (from 1),
    phrase, a, l, r, n, score.
    """
    frequent, totals = frequent_phrases(docs, min_count, longest, trie_phrases)
    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    known = frequent.select("lang", F.array_join("words", " ").alias("part"), F.col("f").alias("times"))
    longer = frequent.where(F.size("words") > 1).withColumn("phrase", F.array_join("words", " "))

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", F.col("f").alias("a"), "cut", joined(F.lit(1), F.col("cut")).alias("left"),
        joined(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"))
    side = lambda name, times: known.select("lang", F.col("part").alias(name), F.col("times").alias(times))
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    scored = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.call_function("div", wide("a") * wide("n") * F.expr("1000BD"), wide("l") * wide("r"))))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))

    size = F.size("words")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: F.array_join(F.slice("words", i, k), " "))))
    holding = (longer.where(size > 2).select("lang", F.explode(spans).alias("phrase"), "f")
               .groupBy("lang", "phrase").agg(F.max("f").alias("held")))
    left = (weakest.join(holding, ["lang", "phrase"], "left")
            .where(F.col("held").isNull() | (F.col("held") * 100 < F.col("a") * inside_percent))
            .select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share first, as one language may have nearly all phrases.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    return (left.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= best)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
