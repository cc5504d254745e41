"""Brute-force checks of the custom operators on small generated inputs.

Keys, times and payloads are generated for the tests; they stand for nothing.
"""

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from powertrail.operators.groups import expand_copies, paged_groups
from powertrail.operators.nearest import nearest_match
from powertrail.operators.ordered import positions_within, runs_within, state_runs

BASE = datetime.datetime(2015, 12, 1)


def make_match_input(spark, seed):
    rnd = random.Random(seed)
    left, right = [], []
    for i in range(300):
        city = rnd.choice(["a", "b", "c", None])
        t = BASE + datetime.timedelta(minutes=rnd.randrange(0, 600, 5)) if rnd.random() > 0.05 else None
        left.append((i, city, "d1", t))
    for j in range(200):
        city = rnd.choice(["a", "b", "d"])
        t = BASE + datetime.timedelta(minutes=rnd.randrange(0, 600, 15), seconds=rnd.choice([0, 0, 30]))
        right.append((city, "d1", t, f"line{rnd.randrange(50):02d}"))
    ldf = spark.createDataFrame(left, "id long, city string, day string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "city string, day string, ot timestamp_ntz, line string")
    return left, right, ldf, rdf


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nearest_match_equals_brute_force(spark, seed):
    left, right, ldf, rdf = make_match_input(spark, seed)
    got = {r.id: (r.match.line if r.match else None, r.distance_s)
           for r in nearest_match(ldf, rdf, ["city", "day"], "t", "ot", "line", ["line"]).collect()}
    assert len(got) == len(left)
    for i, city, day, t in left:
        cands = [(abs((ot - t).total_seconds()), ot, line) for c, d, ot, line in right
                 if city is not None and t is not None and c == city and d == day]
        want = (min(cands)[2], int(min(cands)[0])) if cands else (None, None)
        assert got[i] == want, (i, city, t)


def test_nearest_match_does_not_depend_on_partitioning(spark):
    _, _, ldf, rdf = make_match_input(spark, 7)
    a = nearest_match(ldf.repartition(1), rdf.repartition(5), ["city", "day"], "t", "ot", "line", ["line"])
    b = nearest_match(ldf.repartition(7), rdf.repartition(2), ["city", "day"], "t", "ot", "line", ["line"])
    key = lambda r: (r.id, r.match.line if r.match else "")
    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))


def test_positions_within_matches_sorting(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["hot"] * 8 + ["k1", "k2", None]), rnd.randrange(1000), rnd.random() < 0.5)
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, o long, f boolean")
    got = positions_within(df, "k", [F.col("o")], {"n_f": F.col("f")}, n_ranges=6).collect()
    by_key = {}
    for k, o, f in rows:
        by_key.setdefault(k, []).append((o, f))
    for k in by_key:
        mine = sorted((r.pos, r.o, r.n_f) for r in got if r.k == k)
        assert [p for p, _, _ in mine] == list(range(1, len(by_key[k]) + 1))
        assert [o for _, o, _ in mine] == sorted(o for o, _ in by_key[k])
        assert mine[-1][2] == sum(1 for _, f in by_key[k] if f)


def sequential_runs(events):
    """Closed runs of consecutive on events in one key's ordered list."""
    runs, cur = [], []
    for i, on in events:
        if on:
            cur.append(i)
        else:
            if cur:
                runs.append(tuple(cur))
            cur = []
    return runs


def test_state_runs_match_sequential_model(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["u1", "u2", "hot", "hot", "hot"]), i, rnd.random() < 0.6) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, i long, on boolean")
    got = state_runs(df.select("k", "i"), "k", [F.col("i")],
                     F.col("i").isin([i for _, i, on in rows if on]), n_ranges=5).collect()
    got_runs = Counter((r.k, r.first.i, r.last.i, r.n_rows) for r in got)
    want = Counter()
    for k in {r[0] for r in rows}:
        seq = sorted((i, on) for kk, i, on in rows if kk == k)
        for run in sequential_runs(seq):
            want[(k, run[0], run[-1], len(run))] += 1
    assert got_runs == want


def test_runs_of_large_and_other_keys(spark):
    rnd = random.Random(12)
    rows = [(rnd.choice(["hot", None, *map(str, range(60))] if i % 3 else ["hot"]), i // 2, rnd.choice([True, True, False, None])) for i in range(3000)]
    rows += [("twice", 1, True)] * 2 + [("open", 1, True), ("off", 1, False)]
    rows = [(k, 2 * i + (not on), on) for k, i, on in rows]  # rows that tie are all on or all off
    df = spark.createDataFrame(rows, "k string, i long, on boolean")
    want = Counter()
    for k in {r[0] for r in rows}:
        seq = sorted((i, bool(on)) for kk, i, on in rows if kk == k)
        for run in sequential_runs([*seq, (None, False)]):
            want[k, run[0], run[-1], len(run), len(set(run)), seq[-1] != (run[-1], True)] += 1
    got = runs_within(df, "k", [F.col("i")], F.col("on"), 4, {"n_i": F.count_distinct("i")})
    assert Counter((r.k, r.first.i, r.last.i, r.n_rows, r.n_i, r.closed) for r in got.collect()) == want


def test_rows_of_small_keys_move_once(spark):
    rows = spark.range(4000).select((F.col("id") % 400).alias("k"), "id")
    runs = runs_within(rows, "k", [F.col("id")], F.col("id") % 3 > 0, 4, {"n": F.count_distinct("id")})
    assert runs._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_paged_groups_are_bounded_sorted_and_complete(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot"] * 6 + ["a", None]), rnd.choice([f"s{j:03d}" for j in range(40)] + [None]))
            for _ in range(800)]
    df = spark.createDataFrame(rows, "k string, s string")
    pages = paged_groups(df, "k", F.col("s"), page_size=25, n_ranges=4) \
        .select("k", "page", expand_copies(F.col("items")).alias("ids")).collect()
    for k in {r[0] for r in rows}:
        mine = sorted((p.page, p.ids) for p in pages if p.k == k)
        flat = [x for _, ids in mine for x in ids]
        assert all(len(ids) <= 25 for _, ids in mine)
        assert flat == sorted(s for kk, s in rows if kk == k and s is not None)
