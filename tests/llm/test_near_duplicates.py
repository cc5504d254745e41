import random
import re
from collections import Counter

import pytest

from powertrail.llm.near_duplicates import near_duplicate_classes, near_duplicates

DOCS = "doc_id bigint, text string"


def brute(docs):
    """The smallest doc_id and the size of each document's class, by comparing all pairs."""
    def bag(text):
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))
    bags = {doc_id: bag(text) for doc_id, text in docs}
    label = {doc_id: doc_id for doc_id in bags}
    for a, one in bags.items():
        for b, two in bags.items():
            if a < b and one and (one & two).total() >= 0.8 * (one | two).total():
                old, new = label[b], label[a]
                label = {k: new if v == old else v for k, v in label.items()}
    members = {}
    for doc_id, k in label.items():
        members.setdefault(k, []).append(doc_id)
    return {doc_id: (min(group), len(group)) for group in members.values() for doc_id in group}


def made_up_docs():
    """Made-up texts: chains of small edits, exact copies, and texts of few or no words."""
    pick, docs = random.Random(5), []
    for _ in range(6):
        words = [f"w{pick.randrange(60)}" for _ in range(80)]
        for _ in range(12):
            docs.append(" ".join(words))
            words = list(words)
            words[pick.randrange(80)] = f"x{pick.randrange(9999)}"
    docs += ["a b", "A, b!", "a b c", "", None, " .. ", docs[0], "la " * 50, "la " * 52, "la " * 90]
    return list(enumerate(docs))


@pytest.mark.parametrize("piece", [1024, 4])
def test_equals_brute_force_for_any_piece(spark, piece):
    docs = made_up_docs()
    got = near_duplicates(spark.createDataFrame(docs, DOCS), piece).collect()
    assert {r.doc_id: (r.class_id, r.class_size) for r in got} == brute(docs)
    assert len(got) == len(docs) and all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, None), (1, None), (3, "a b c"), (3, "a b c"), (4, "a b c")], DOCS)
    got = sorted([tuple(r) for r in near_duplicates(docs).select("doc_id", "class_id", "class_size", "kept").collect()], key=str)
    assert got == sorted([(None, None, 1, True)] * 2 + [(1, 1, 1, True)] * 2 + [(3, 3, 3, True)] * 2 + [(4, 3, 3, False)], key=str)
    assert near_duplicates(docs.where("false")).count() == 0


def test_text_ids(spark):
    docs = spark.createDataFrame([("b", "one two"), ("a", "One, two"), ("c", "three"), ("", None)], "doc_id string, text string")
    got = {r.doc_id: (r.class_id, r.class_size, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {"a": ("a", 2, True), "b": ("a", 2, False), "c": ("c", 1, True), "": ("", 1, True)}


def test_whole_table_has_one_row_per_document(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = near_duplicate_classes(spark, sf001)
    assert got.count() == docs.count() == got.join(docs, "doc_id").count()


def test_texts_equal_but_for_white_space_share_a_name(spark):
    texts = ["one two", "on e\ttwo\r\n", "one twos", None, " \x0b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = near_duplicates(docs, spaceless=True).select("doc_id").collect()
    want = docs.selectExpr("xxhash64(regexp_replace(coalesce(text, ''), '[ \\\\x09-\\\\x0D]', '')) AS doc_id").collect()
    assert sorted(got) == sorted(want) and len(set(got)) == 3
