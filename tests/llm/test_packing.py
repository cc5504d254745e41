import random
from collections import Counter, defaultdict

import pytest

from powertrail.llm.packing import best_fit, packed, packed_with_copies

DOCS = "doc_id bigint, n_tokens bigint, source string, cluster bigint, bin string"


@pytest.mark.parametrize("group_rows", [4096, 30])
def test_every_token_once_without_conflicts(spark, group_rows):
    pick = random.Random(2)
    docs = [(i, pick.randrange(0, 250), pick.choice(["hot", "hot", "a", "b", "c", None]), pick.choice([None, None, i, 7]), "own") for i in range(200)]
    docs += [(None, 30, "a", None, "own"), (900, None, "a", None, "own"), (901, 100, "b", 7, "own"), (901, 100, "b", 7, "own")]
    got = packed(spark.createDataFrame(docs, DOCS), capacity=100, group_rows=group_rows).collect()
    assert sum(r.n_tokens for r in got) == sum(d[1] or 0 for d in docs)
    known, bins = {d[0]: d for d in docs}, defaultdict(list)
    for r in got:
        bins[r.sequence_id].append(r)
    for rows in bins.values():
        assert sum(r.n_tokens for r in rows) <= 100
        assert sorted(r.place for r in rows) == list(range(len(rows)))
        for held in ([known[r.doc_id][k] for r in rows] for k in (2, 3)):
            held = [x for x in held if x is not None]
            assert len(held) == len(set(held))
    spans = defaultdict(list)
    for r in got:
        if r.doc_id not in (None, 901):
            spans[r.doc_id].append((r.start, r.start + r.n_tokens))
    for doc_id, parts in spans.items():
        parts.sort()
        assert [0] + [b for _, b in parts] == [a for a, _ in parts] + [known[doc_id][1]]


def test_tightest_compatible_bin():
    sizes, conflicts = [70, 60, 30, 30, 25], [1, 2, 1, 0, 0]
    # The first 30 conflicts with the fullest bin and moves on to the next; the other one fills the fullest.
    assert best_fit(sizes, conflicts, 100, [False] * 5) == [(0, 0), (1, 0), (1, 1), (0, 1), (2, 0)]


def test_a_crowded_source_shares_its_bins():
    sizes, conflicts = [60] * 10 + [40] * 10, [0] * 10 + [1] * 10
    assert len({own for own, _ in best_fit(sizes, conflicts, 100, [False] * 10 + [True] * 10)}) == 10


def test_near_copies_and_other_white_space_do_not_share_a_sequence(spark):
    # Made-up texts: near copies, one of them without an id, and copies that differ in white space.
    body = " ".join(f"word{i}" for i in range(90))
    docs = [(1, body, "a"), (2, body + " end", "b"), (None, body + " fin", "c"), (4, "one two", "d"), (5, "on e two", "e"), (6, "onetwo", "f"),
            (7, None, "g"), (8, " ", "h")]
    got = packed_with_copies(spark.createDataFrame(docs, "doc_id bigint, text string, source string")).collect()
    of = {r.doc_id: r.sequence_id for r in got}
    assert len(got) == len(of) == len(docs)
    assert all(len({of[i] for i in copies}) == len(copies) for copies in ((1, 2, None), (4, 5, 6), (7, 8)))
    assert len(set(of.values())) == 3


def test_rows_repeated_very_often_are_spread_over_groups(spark):
    docs = spark.createDataFrame([(5, 40, None, None, "own")] * 405 + [(i, 40, "a", None, "own") for i in range(10, 15)], DOCS)
    got = packed(docs, capacity=100, group_rows=10).collect()
    assert Counter(r.doc_id for r in got) == {5: 405, **{i: 1 for i in range(10, 15)}}
    groups = Counter(r.sequence_id >> 32 for r in got)
    assert len(groups) > 15 and max(groups.values()) <= 80


def test_empty_table(spark):
    assert packed(spark.createDataFrame([], DOCS)).count() == 0
    assert packed_with_copies(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
