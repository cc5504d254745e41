import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from powertrail.llm import phrases
from powertrail.llm.phrases import Trie, collocations, document_collocations

DOCS = "text string, lang string, rank string, f string"


def brute(docs, min_count, longest, best):
    """The same phrases from a counter of every word sequence."""
    f, n = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 2}
    held = defaultdict(int)
    for p, a in frequent.items():
        for q in {(p[0], *p[i:i + k]) for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)}:
            held[q] = max(held[q], a)
    by_lang = defaultdict(list)
    for (lang, *words), a in frequent.items():
        if held[lang, *words] >= a:
            continue
        score, _, left, right = min((1000 * a * n[lang] // (f[lang, *words[:k]] * f[lang, *words[k:]]), k, f[lang, *words[:k]], f[lang, *words[k:]])
                                    for k in range(1, len(words)))
        by_lang[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i, phrase.decode(), -a, left, right, n[lang], -score) for lang, found in by_lang.items()
            for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1)}


@pytest.mark.parametrize("trie_phrases", [1 << 19, 10])
def test_equals_brute_force(spark, trie_phrases):
    # Made-up words from a tiny vocabulary, so that phrases of every length and many ties arise.
    pick = random.Random(5)
    docs = [("".join(pick.choice(["a", "é", "B", "b", "xy", "İ"]) + pick.choice([" ", " ", " \t", " ", ". ", "\n", ",", " "])
                     for _ in range(pick.randrange(80))), pick.choice(["de", "und", None])) for _ in range(60)]
    docs += [(None, "de"), ("", "de"), (" . ", "fr"), ("one", "fr"), ("la " * 3000, "es"), ("w" * 70000 + " x", "de")] * 2
    got = collocations(spark.createDataFrame([(*d, "own", "own") for d in docs], DOCS), 5, 4, 30, trie_phrases=trie_phrases)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute(docs, 5, 4, 30)


def test_trie_accepts_its_phrases_only():
    pick = np.random.default_rng(1)
    sequences = np.unique(pick.integers(0, 700, (5000, 2)), axis=0).astype(np.uint64)
    trie = Trie.of(sequences, np.arange(len(sequences)))
    text = pick.integers(0, 800, 50000).astype(np.uint64)
    known = {tuple(s): i for i, s in enumerate(sequences.tolist())}
    expected = [known.get(p, -1) for p in zip(text[:-1].tolist(), text[1:].tolist())]
    assert trie.found(text, 2).tolist() == [*expected, -1, -1]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_whole_table(spark, sf001):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()]
    assert {tuple(r) for r in document_collocations(spark, sf001).collect()} == brute(docs, 100, 5, 2000)


def test_pairs_move_as_one_number(spark):
    # Made-up texts, some of them repeated, empty or missing.
    docs = spark.createDataFrame([("b a b c", "de")] * 3 + [("a b, a", None), ("", "de"), (None, "de")], "text string, lang string")
    texts = docs.select("text", "lang", F.xxhash64("lang").alias("lang_hash"))
    words = phrases._hashed(phrases._word_counts(texts).where("f >= 3")).select(F.col("symbol").alias("id"), F.array("symbol").alias("symbols"), "word")
    pairs = phrases._longer_counts(texts, words, 2, 1, 3)
    names = {r.id: r.word for r in words.collect()}
    assert {(names[r["head"]], names[r["tail"]], r.f) for r in pairs.collect()} == {("b", "a", 3), ("a", "b", 3), ("b", "c", 3)}
    assert "hashpartitioning(phrase" in pairs._jdf.queryExecution().executedPlan().toString()
