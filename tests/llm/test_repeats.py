import hashlib
import random
import re
from collections import Counter

import pytest

from powertrail.llm.repeats import repeated_passages_removed, slicing, without_repeats

DOCS = "doc_id bigint, text string, kept_text string"


def brute(docs, window):
    """What is left of each text, by counting every window of the corpus."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    times = Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    out = Counter()
    for (doc_id, _), w in zip(docs, texts, strict=True):
        gone = {i + k for i in range(len(w) - window + 1) if times[tuple(w[i:i + window])] > 1 for k in range(window)}
        out[doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    return out


@pytest.mark.parametrize("chunk_bytes, direct_slices", [(8 << 20, 2048), (500, 2048), (500, 1)])
@pytest.mark.parametrize("window", [5, 6])
def test_equals_brute_force(spark, window, chunk_bytes, direct_slices):
    # Made-up words from a tiny vocabulary, so that repeats of every length and place arise.
    pick = random.Random(window)
    docs = [(i, "".join(pick.choice(["a", "é", "B"]) + pick.choice([" ", "\n", " \t"]) for _ in range(pick.randrange(60)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, " \n "), (None, "x y z u v w"), (None, "x y z u v w"), (103, "la " * 40), (104, "w" * 70000)]
    got = without_repeats(spark.createDataFrame([(*d, "own") for d in docs], DOCS), window, chunk_bytes, direct_slices)
    assert Counter(tuple(r) for r in got.collect()) == brute(docs, window)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_of_a_chunk_stay_few_as_the_corpus_grows():
    for chunks in (1, 100, 4000, 5000, 10 ** 5, 10 ** 7):
        coarse, fine = slicing(chunks)
        assert coarse <= max(2048, chunks ** 0.5) and fine <= coarse and 2 * coarse * fine >= chunks


def test_whole_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert Counter(tuple(r) for r in repeated_passages_removed(spark, sf001).collect()) == Counter((*x[:3], digest(x[3])) for x in brute(docs, 35))
