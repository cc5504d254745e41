import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from powertrail.llm import language
from powertrail.llm.language import Languages, identified, learned, predicted_languages, proportions

# Made-up sentences in two languages.
EN = "the weather is fine and the children are playing with their friends in the garden "
DE = "das wetter ist schön und die kinder spielen mit ihren freunden draußen im garten "
DOCS = "doc_id bigint, text string, lang string, score string"


@pytest.fixture(scope="module")
def languages(spark):
    return learned(spark.createDataFrame([(EN * 3, "en"), (DE * 3, "de"), (None, "en"), (EN, None)], "text string, lang string"))


def test_main_language_and_mixture(spark, languages):
    docs = spark.createDataFrame([(1, EN, None, "own"), (2, DE.upper(), None, "own"), (3, EN * 6 + DE * 3, None, "own"), (4, EN * 2000, None, "own")], DOCS)
    got = {r.doc_id: r for r in identified(docs, languages).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "en", "en"]
    assert got[1].score == got[2].score == got[4].score == 1
    assert 0.55 < got[3].score < 0.8 and [x.lang for x in got[3].languages] == ["en", "de"]


def likeliest(words, names):
    """The best set of languages by penalised likelihood and their shares, trying every set; `words` has the likelihoods of each."""
    best = (-math.inf, {})
    for n in range(1, len(names) + 1):
        for some in combinations(range(len(names)), n):
            shares = {k: 1 / n for k in some}
            for _ in range(200):
                parts = [{k: shares[k] * w[k] / sum(shares[j] * w[j] for j in some) for k in some} for w in words]
                shares = {k: sum(p[k] for p in parts) / len(parts) for k in some}
            fit = sum(math.log(sum(shares[k] * w[k] for k in some)) for w in words)
            fit -= (n - 1) * (language.PENALTY + language.PENALTY_PER_LOG_WORD * math.log(len(words)))
            best = max(best, (fit, {names[k]: share for k, share in shares.items()}), key=lambda x: x[0])
    return best[1]


def test_mixtures_equal_brute_force():
    french = "le temps est beau et les enfants jouent avec leurs amis dans le jardin "  # made up, as the others
    sources = {"de": DE, "en": EN, "fr": french}
    grams = lambda text: language._trigrams(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
    counts = np.stack([np.bincount(grams(text), minlength=language.BUCKETS) + 0.01 for text in sources.values()])
    known = Languages(list(sources), np.log(counts / counts.sum(axis=1, keepdims=True)))
    pick = random.Random(6)
    texts = []
    for _ in range(25):
        some = pick.sample(sorted(sources), pick.choice([1, 2, 2, 3]))
        texts.append(" ".join(w for k in some for w in pick.choices(sources[k].split(), k=pick.choice([15, 30]))))
    data = [t.encode() for t in texts]
    got = proportions(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), known)
    for text, shares in zip(texts, got.T, strict=True):
        odds = [known.log_shares[:, grams(w)].sum(axis=1) for w in text.split()]
        want = likeliest([np.exp(np.maximum(x - x.max(), -50)) for x in odds], known.names)
        found = {name: share for name, share in zip(known.names, shares, strict=True) if share}
        assert found.keys() == want.keys()
        assert all(abs(found[k] - want[k]) < 0.03 for k in want)


def test_texts_without_letters(spark, languages):
    docs = spark.createDataFrame([(1, None, "en", ""), (2, "", "en", ""), (3, "12 +-!", "en", "")], DOCS)
    assert {(r.lang_pred, r.score) for r in identified(docs, languages).collect()} == {("und", 0.0)}
    nothing = learned(docs.where("false"))
    assert identified(spark.createDataFrame([(1, EN, None, "")], DOCS), nothing).first().lang_pred == "und"


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = predicted_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_a_large_batch_takes_little_memory(spark, languages, monkeypatch):
    """Texts are scored in small blocks, and their lower-case copies are not sent back."""
    frame, steps = type(spark.range(1)), []
    mapped = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda df, step, *rest: steps.append((df.columns, step)) or mapped(df, step, *rest))
    identified(spark.createDataFrame([(EN,)], "text string"), languages)
    (columns, step), = steps
    texts = pa.array([EN * 20] * 2500)
    assert texts.nbytes > 4e6
    batch = pa.record_batch([texts] * len(columns), columns)
    tracemalloc.start()
    try:
        assert {tuple(part.schema.names) for part in step(iter([batch]))} == {("text", "languages")}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50e6
