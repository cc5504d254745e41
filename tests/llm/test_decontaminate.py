import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from powertrail.llm.decontaminate import benchmark_leaks, benchmark_matches, decontaminated

DOCS = "doc_id bigint, text string, hits string"


def brute(text, items, window):
    """Places of hit words and the items found, by comparing every window with every place."""
    cut = lambda s: re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    words, hit, found = cut(text), set(), set()
    for item_id, item in items:
        item = cut(item)
        w = min(window, len(item))
        for j in range(len(item) - w + 1 if w else 0):
            for i in range(len(words) - w + 1):
                if words[i:i + w] == item[j:j + w]:
                    hit |= set(range(i, i + w))
                    found.add(item_id)
    return sorted(hit), found


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_equals_brute_force(spark, block_bytes):
    # Made-up words from a tiny vocabulary, so that matches of every length arise.
    pick = random.Random(3)
    prose = lambda n: " ".join(pick.choice(["a", "B", "c,", "dé", "7"]) for _ in range(n))
    docs = [(i, prose(pick.randrange(40)), "x") for i in range(60)] + [(90, None, None), (91, "", ""), (92, " ,. ", "")]
    items = [(str(i), prose(n)) for i, n in enumerate([0, 2, 3, 5, 9, 9, 14])] + [("8", None)]
    got = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string"),
                            window=4, block_bytes=block_bytes).collect()
    assert len(got) == len(docs)
    for row in got:
        hits, found = brute(row.text, items, 4)
        assert row.hits == hits
        assert {m.item_id for m in row.matches} == found


def test_longest_match_and_place(spark):
    item = "one two three four five six seven"
    docs = [(1, f"zero. {item.upper()}! eight"), (1, f"zero. {item.upper()}! eight"), (2, "two three four six")]
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id bigint, text string"),
                            spark.createDataFrame([(5, item)], "item_id int, text string"), window=4).orderBy("doc_id").collect()
    assert [(m.item_id, m.start, m.n_words) for m in got[0].matches] == [("5", 1, 7)]
    assert got[0] == got[1] and got[2].matches == []


def test_filter_keeps_clean_rows_unchanged(spark):
    docs = spark.createDataFrame([(1, "a b c d", "own"), (2, "x y", None), (None, None, None)], DOCS)
    tests = spark.createDataFrame([(1, "b c")], "item_id int, text string")
    assert sorted(decontaminated(docs, tests).collect(), key=str) == sorted(docs.where("doc_id is distinct from 1").collect(), key=str)
    assert decontaminated(docs, tests.where("false")).count() == 3
    assert decontaminated(docs.where("false"), tests).count() == 0


def test_whole_table(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = benchmark_leaks(spark, sf001).where(F.col("contaminated") | (F.col("doc_id") % 50 == 0)).collect()
    assert any(r.contaminated for r in got)
    for row in got[:60]:
        hits, found = brute(docs[row.doc_id], items, 10)
        assert (row.n_hit, row.n_items) == (len(hits), len(found))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
