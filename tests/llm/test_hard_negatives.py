import math
import random

import numpy as np
from pyspark.sql import functions as F

from powertrail.llm import hard_negatives as H

VECTORS = "vec_id bigint, embedding array<double>, label int, rank string, block string"


def brute(rows, is_anchor, positives, negatives, low, high):
    """The same search by scoring every pair."""
    known = {}
    for vec_id, embedding, label, *_ in rows:
        if vec_id is None or label is None or embedding is None or any(x is None or not math.isfinite(x) for x in embedding):
            continue
        vector = [math.floor(256 * x) for x in embedding]
        known[vec_id] = min(known.get(vec_id, (label, vector)), (label, vector))
    out = set()
    for a, (label, vector) in known.items():
        if is_anchor(a):
            ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, k) for i, (k, v) in known.items() if i != a)
            for p, positive, _ in [x for x in ranked if x[2] == label][:positives]:
                fits = [(-n, i) for n, i, k in ranked if k != label and low * -p <= 100 * -n <= high * -p]
                out |= {(a, positive, r, i, -p, n) for r, (n, i) in enumerate(fits[:negatives], 1)}
    return out


def check(spark, rows, monkeypatch=None):
    got = H.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, 3, 4, 30, 90)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == brute(rows, lambda i: i % 5 == 0, 3, 4, 30, 90)
    return found


def made_up(n, groups=6):
    pick = random.Random(n)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(groups)]
    return [(i, [x + pick.gauss(0, 0.3) for x in pick.choice(centres)], pick.randrange(3), "own", "own") for i in range(n)]


def test_equals_brute_force_with_odd_rows(spark):
    rows = made_up(300)
    rows += [(1000 + i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0], i % 2, "own", "own") for i in range(100)]  # many ties
    rows += [rows[5], rows[5], (10, [0.1] * 6, 0, "x", "y"), (2000, None, 1, "", ""), (2005, [1.0, None], 1, "", ""), (2010, [float("nan")] * 6, 1, "", ""),
             (2015, [float("inf")] * 6, 1, "", ""), (2020, [1.0] * 6, None, "", ""), (2025, [], 1, "", ""), (2030, [2.0, 1.0], 0, "", "")]
    assert check(spark, rows)


def test_blocks_that_cannot_matter_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(H, "COLUMN_BLOCKS", 4)
    real = H.packed
    monkeypatch.setattr(H, "packed", lambda *a: real(*a, 20))
    assert check(spark, made_up(400))


def test_no_rows(spark):
    assert not check(spark, [])
    assert not check(spark, [(5, [1.0], 1, "", "")])


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    key = H.hilbert_key(cells, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()


def test_large_numbers_are_exact():
    a = np.array([[1 << 20, 3], [-(1 << 20), 5]], np.int32)
    assert H.product(a * 1, a).tolist() == [[(1 << 40) + 9, -(1 << 40) + 15], [-(1 << 40) + 15, (1 << 40) + 25]]
