import random

import numpy as np
from pyspark.sql import functions as F

from powertrail.llm import quality
from powertrail.llm.quality import Neighbours, fitted, quality_scores, scored, votes

# Made-up texts: plain prose against shouting.
GOOD, BAD = "The children play in the garden, and the weather is fine. ", "BUY!!! NOW!!! $$$ CHEAP!!! "
DOCS = "doc_id bigint, text string, score string"


def test_neighbours_decide(spark):
    docs = spark.createDataFrame([(i, (GOOD if i % 2 else BAD) * (1 + i % 5), "own") for i in range(40)], DOCS)
    known = fitted(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("label")).where("doc_id < 30"), per_label=10)
    assert len(known.labels) == 20
    more = spark.createDataFrame([(50, GOOD * 3000, ""), (51, BAD, ""), (52, None, ""), (53, "", "")], DOCS)
    got = {r.doc_id: r.score for r in scored(docs.union(more), known).collect()}
    assert all(got[i] > 0.9 for i in (31, 39, 50)) and all(got[i] < 0.1 for i in (30, 38, 51, 52, 53))


def test_votes_equal_brute_force():
    pick, any_ = random.Random(4), np.random.default_rng(4)
    texts = ["".join(pick.choice("ab AB1.!\n") for _ in range(pick.randrange(1, 80))).encode() for _ in range(60)]
    axes = any_.normal(size=(quality.FEATURES, 5))
    vectors = any_.normal(size=(40, 5))
    vectors = np.concatenate([vectors, vectors, vectors]) / np.linalg.norm(np.concatenate([vectors] * 3), axis=1, keepdims=True)  # each is tied with two others
    labels = any_.integers(0, 2, len(vectors))
    known = Neighbours(np.ones(quality.FEATURES), np.zeros(quality.FEATURES), axes, vectors, labels)
    offsets = np.cumsum([0, *map(len, texts)])
    got = votes(np.frombuffer(b"".join(texts), np.uint8), offsets, known)
    for text, score in zip(texts, got, strict=True):
        counts = quality.features(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0].astype(float)
        own = np.sqrt(counts / counts.sum()) @ axes
        near = sorted(((float(own @ v) / np.linalg.norm(own), int(label)) for v, label in zip(vectors, labels, strict=True)), reverse=True)
        voting = [x for x in near if x[0] >= near[quality.VOTERS - 1][0] - quality.TIE]
        assert len(voting) % 3 == 0 and len(voting) >= quality.VOTERS
        assert abs(score - sum(c * label for c, label in voting) / sum(c for c, _ in voting)) < 1e-4


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([(1, GOOD, "own")], DOCS)
    known = fitted(docs, spark.createDataFrame([], "doc_id bigint, label int"))
    assert scored(docs, known).first().score == 0 and scored(docs.where("false"), known).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = quality_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert got.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
