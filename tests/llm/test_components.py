import numpy as np
import pyarrow as pa

from powertrail.llm import components as C
from powertrail.llm.near_duplicates import _linked


def test_a_group_linked_to_its_smallest_node_is_joined_in_one_round(spark, monkeypatch):
    stored, stable = [], C.stable
    monkeypatch.setattr(C, "stable", lambda df: stored.append(df.columns) or stable(df))
    links = spark.createDataFrame([(k, k + i) for k in (0, 1000) for i in range(1, 300)], "a bigint, b bigint")
    found = {r.node: r.label for r in C.components(links).collect()}
    assert found == {k + i: k for k in (0, 1000) for i in range(300)}
    # The links, one round's labels and links, and the result.
    assert stored == [["a", "b"], ["node", "label"], ["a", "b"], ["node", "label"]]


def test_a_long_path_is_one_component(spark):
    found = C.components(spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a bigint, b bigint")).collect()
    labels = {r.node: r.label for r in found}
    assert len(labels) == 203 and len({labels[i] for i in range(201)}) == 1 and labels[500] == labels[501] != labels[0]


def test_links_of_a_bucket_lead_from_the_smallest_text():
    """A chain of similar sets: the first and the last have less than the least similarity."""
    sets = {7: range(0, 100), 3: range(10, 110), 5: range(20, 120), 1: range(500, 600)}
    bucket = pa.table({"representative": pa.array(list(sets), pa.int64()),
                       "elements": pa.array([np.array(x, np.uint32).tobytes() for x in sets.values()], pa.binary())})
    assert sorted(zip(*_linked(bucket).to_pydict().values(), strict=True)) == [(3, 5), (3, 7)]
