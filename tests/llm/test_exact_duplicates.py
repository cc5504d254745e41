import hashlib
import re
from collections import Counter, defaultdict

import pytest

from powertrail.llm.exact_duplicates import exact_duplicate_groups, exact_duplicates

DOCS = "doc_id bigint, text string, content string"


def brute(docs):
    """Every row's decision, by grouping whole texts in a dictionary."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return Counter((doc_id, min(group)[1], len(group), doc_id == min(group)[1]) for group in groups.values() for _, doc_id in group)


def decisions(df):
    return Counter(tuple(r) for r in df.select("doc_id", "keep_id", "group_size", "kept").collect())


def test_equals_brute_force_on_odd_texts(spark):
    long = "é x" * 50000
    texts = [None, "", " \t\n", "a b", "ab", "a  b", "a b", "A b", long, long + " ", long + "y", "y" + long, "ba", "same start " * 9, "same start " * 9 + "z"]
    docs = [(i, t) for i, t in enumerate(texts)] + [(90, "ab"), (90, "ab"), (91, "ba")]
    got = exact_duplicates(spark.createDataFrame([(*d, "own") for d in docs], DOCS))
    assert decisions(got) == brute(docs)
    assert decisions(exact_duplicates(spark.createDataFrame([], DOCS))) == Counter()


def test_rows_without_an_id(spark):
    got = exact_duplicates(spark.createDataFrame([(None, "a"), (2, "a"), (None, "b")], "doc_id bigint, text string"))
    assert decisions(got) == Counter({(None, None, 2, True): 1, (2, None, 2, False): 1, (None, None, 1, True): 1})


@pytest.mark.parametrize("all_digests", [False, True])
def test_digests_only_where_needed(spark, all_digests):
    docs = spark.createDataFrame([(1, "ab"), (2, "a b"), (3, "abc")], "doc_id int, text string")
    got = {r.doc_id: r.text_sha256 for r in exact_duplicates(docs, all_digests).collect()}
    assert got[1] == got[2] is not None and (got[3] is not None) == all_digests


def test_whole_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = exact_duplicate_groups(spark, sf001)
    assert decisions(got) == brute(docs)
    digests = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest() for i, t in docs}
    assert {r.doc_id: r.text_sha256 for r in got.collect()} == digests
