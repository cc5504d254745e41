import zlib

import pytest
from pyspark.sql import functions as F

from powertrail.llm.shards import document_shards, sharded, splitters

ROWS = "key binary, size bigint, shard string"


def rows(spark, sizes, key=lambda i: i):
    return spark.createDataFrame([(bytearray(key(i).to_bytes(16, "big")), n, "own") for i, n in enumerate(sizes)], ROWS)


@pytest.mark.parametrize("key", [lambda i: i, lambda i: i << 64, lambda i: (i * 0x9E3779B97F4A7C15F39CC0605CEDC835) % (1 << 128), lambda i: i // 50])
def test_shards_are_ordered_gapless_and_near_equal(spark, key):
    sizes = [1 + i * 7 % 40 for i in range(1000)]
    got = sharded(rows(spark, sizes, key), 7).collect()
    assert len(got) == 1000
    by_shard = {k: sorted((r.slot, bytes(r.key), r.size) for r in got if r.shard == k) for k in range(7)}
    assert all([s for s, *_ in part] == list(range(len(part))) for part in by_shard.values())
    keys = [k for part in by_shard.values() for _, k, _ in part]
    assert keys == sorted(keys)
    largest = max(sum(n for i, n in enumerate(sizes) if key(i) == k) for k in {key(i) for i in range(1000)})
    for part in by_shard.values():
        assert abs(sum(n for *_, n in part) - sum(sizes) / 7) <= largest + 0.004 * sum(sizes) / 7


def test_few_equal_and_no_rows(spark):
    assert len({r.shard for r in sharded(rows(spark, [5] * 20, lambda i: 3), 4).collect()}) == 1
    assert sorted(r.slot for r in sharded(rows(spark, [1, 1]), 4).collect()) == [0, 0]
    assert sharded(rows(spark, [1]).where("false"), 4).count() == 0
    assert len(splitters(rows(spark, [1]), 4)) == 3


def test_missing_keys_and_sizes(spark):
    odd = spark.createDataFrame([(None, 5, "own"), (None, None, None), (bytearray(b"k" * 16), None, "own"), (bytearray(b"m" * 16), 5, "own")], ROWS)
    got = sorted(tuple(r) for r in sharded(odd, 2).select("shard", "slot", "size", F.col("key").cast("string")).collect())
    assert [x[:2] for x in got if x[3].startswith("\0")] == [(0, 0), (0, 1)]
    assert [x[0] for x in got if x[3].startswith("m")] == [1] and len(got) == 4 and sum(x[2] for x in got) == 10


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = document_shards(spark, sf001)
    total, largest = docs.select(F.octet_length("text") + 16).agg(F.sum("(octet_length(text) + 16)"), F.max("(octet_length(text) + 16)")).first()
    sums = {r.doc_id: (r.size, r.text_crc32) for r in got.collect()}
    assert sums == {r.doc_id: (len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs.collect()}
    sizes = [r[1] for r in got.groupBy("shard").agg(F.sum("size")).collect()]
    assert sum(sizes) == total and len(sizes) == 40 and max(abs(s - total / 40) for s in sizes) <= 1.01 * largest
