import base64
from collections import Counter

import numpy as np
import pyarrow as pa

from powertrail.llm.fingerprints import CELLS, compared, differences, digests_of

ROWS = "doc_id bigint, old string, new string, FINGERPRINT string"


def paragraphs(column):
    """Each text's paragraph digests as a set."""
    found = digests_of(pa.array(column, pa.string()))
    return [set(found.value[found.text == i].tolist()) for i in range(len(column))]


def made_up(seed, n):
    pick = np.random.default_rng(seed)
    return [" ".join(f"w{x}" for x in pick.integers(0, 500, 8)) for _ in range(n)]


def test_finds_exactly_the_paragraphs_that_differ(spark):
    lines = made_up(1, 3000)
    pairs = [("\n".join(lines), "\n".join(lines[:1500] + ["new"] + lines[1500:])),  # one line more in a long text
             ("\n".join(lines), "\n".join(made_up(2, 3000))),  # hardly a piece in common: needs far more cells
             ("a\nb\na\na", "a\nb"), ("same", "same"), ("", None), (None, "x"), (" ", ""), ("\n\n", "\n")]
    rows = [(i, *p, "own") for i, p in enumerate(pairs)] + [(3, "same", "same", "own")]
    got = compared(spark.createDataFrame(rows, ROWS), "old", ["new"]).collect()
    assert got[0].asDict().keys() == {"doc_id", "fingerprint", "new_fingerprint", "new_likeness", "new_removed", "new_added"}
    old, new = paragraphs([r[1] for r in rows]), paragraphs([r[2] for r in rows])
    for r, a, b in zip(sorted(got, key=lambda r: (r.doc_id, r.fingerprint)), [*old[:4], old[8], *old[4:8]], [*new[:4], new[8], *new[4:8]], strict=True):
        unsigned = lambda x: Counter(v % 2**64 for v in x)
        assert unsigned(r.new_removed) == Counter(a - b) and unsigned(r.new_added) == Counter(b - a)
        assert r.new_likeness == (1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)
    by_id = {r.doc_id: r for r in got}
    assert by_id[0].new_likeness > 0.99 and by_id[1].new_likeness < 0.1 and by_id[3].new_likeness == by_id[4].new_likeness == 1


def test_equal_texts_have_equal_fingerprints_wherever_they_stand(spark):
    rows = [(i, t, "é" * i, "own") for i, t in enumerate(["one two\nthree", "x", "one two\nthree", "one two\n three"])]
    one, _, again, spaced = (r.fingerprint for r in compared(spark.createDataFrame(rows, ROWS), "old", ["new"]).orderBy("doc_id").collect())
    assert one == again != spaced
    assert len(base64.b64decode(one)) == 3 * 8 * CELLS


def test_an_edit_leaves_the_other_paragraphs_alone():
    words = " ".join(made_up(3, 100))
    a, b = (digests_of(pa.array([t])) for t in (words, words[:2000] + "X" + words[2000:]))
    assert len(differences(a, b, 1)[0].value) <= 6


def test_empty_table(spark):
    assert compared(spark.createDataFrame([], ROWS), "old", ["new"]).count() == 0
