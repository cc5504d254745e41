import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, bin string"
BODY = " ".join(f"mot{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a made-up benchmark of one item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def made_up(spark, *rows):
    return spark.createDataFrame([(i, t, "fr", "s", 0, "own") for i, t in rows], DOCS)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tables):
    docs = made_up(spark, (1, "plain words here"), (2, None), (3, ""), (4, "12 !"), (None, "more plain words"))
    assert ids(corpus_pipeline.known_language(spark, docs, tables)) == [1, None]

    docs = made_up(spark, (1, "a b"), (2, "a  b"), (3, "ab"), (4, "other"), (5, "twice"), (5, "twice"), (6, "own"), (6, "a b"))
    left = corpus_pipeline.no_exact_copies(spark, docs, tables)
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(2, "a  b"), (4, "other"), (5, "twice"), (6, "own")]
    assert left.columns == docs.columns

    docs = made_up(spark, (1, BODY), (2, BODY + " fin"), (3, "nothing alike"), (4, "nothing alike at all"), (4, BODY + " le fin"))
    left = corpus_pipeline.no_near_copies(spark, docs, tables)
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, BODY), (3, "nothing alike"), (4, "nothing alike at all")]

    docs = made_up(spark, (1, "see: One two, three four five six seven eight nine ten!"), (2, "one two three"), (3, None))
    assert ids(corpus_pipeline.no_benchmark_text(spark, docs, tables)) == [2, 3]


def test_texts_without_a_main_language_go(spark, tables):
    # Made-up languages, each with letters of its own.
    pick = random.Random(3)
    words = {lang: ["".join(pick.choices(letters, k=6)) for _ in range(40)] for lang, letters in (("x", "abcde"), ("y", "klmno"), ("z", "uvwst"))}
    rows = [(i, " ".join(own), lang) for i, (lang, own) in enumerate(words.items())]
    mix = lambda *counts: " ".join(w for own, n in zip(words.values(), counts, strict=True) for w in own[:n])
    rows += [(10, mix(30, 30, 30), None), (11, mix(12, 40, 12), None), (12, mix(9, 0, 0), None)]
    docs = spark.createDataFrame([(i, t, lang, "s", 0, "own") for i, t, lang in rows], DOCS)
    assert ids(corpus_pipeline.known_language(spark, docs, tables)) == [0, 1, 11, 12, 2]


def test_copies_without_an_id_or_under_one_id_go_too(spark, tables):
    docs = made_up(spark, (None, "a b"), (None, "ab"), (3, "a b"), (None, "other"), (None, "c"), (None, "c"))
    left = corpus_pipeline.no_exact_copies(spark, docs, tables).collect()
    assert sorted(r.text.replace(" ", "") for r in left) == ["ab", "c", "other"]

    other = " ".join(reversed(BODY.split()))
    docs = made_up(spark, (None, BODY), (7, BODY + " fin"), (7, BODY + " le fin"), (None, other), (None, other + " fin"), (None, "nothing alike"))
    left = corpus_pipeline.no_near_copies(spark, docs, tables).collect()
    assert len(left) == 3 and sum(r.doc_id == 7 for r in left) == 1


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_empty_table(spark, tables, stage):
    assert stage(spark, made_up(spark, (1, "a")).where("false"), tables).count() == 0


def test_whole_run_packs_every_byte_once(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", (F.octet_length("text") + 1).alias("n"))
    sizes = packed.groupBy("doc_id").agg(F.sum("n_tokens").alias("packed")).join(docs, "doc_id")
    assert sizes.where("packed <> n").isEmpty() and 500 < sizes.count() < docs.count()
