"""Shards of near-equal size by histogram sort.

Rows are ordered by a 16-byte key. To find the keys that part the shards, each
round counts the exact bytes below many candidate keys over all partitions and
narrows each splitter's range to the rows around its target. When every
splitter meets the tolerance, the rows are exchanged once, straight to their
place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from powertrail.operators.ordered import positions_within
from powertrail.operators.staging import stable

#: Candidate keys for each open splitter and round.
PROBES = 64
#: How far a splitter may be off, as a part of a shard's bytes.
TOLERANCE = 0.002
_END = 1 << 128


def _keys(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), "S16")


def _bytes(probes: list[int]) -> np.ndarray:
    return np.array([p.to_bytes(16, "big") for p in probes], "S16")


def _histogram(rows: DataFrame, probes: list[int]) -> list[tuple[int, int, int, int, int]]:
    """For each gap between probes that has rows: its number, bytes, rows, smallest and largest key."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = _bytes(probes)
        for batch in batches:
            cells = np.searchsorted(edges, _keys(batch.column(0)), "right")
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), batch.column(0), batch.column(1)], ["cell", "key", "size"])

    cells = rows.mapInArrow(counted, "cell int, key binary, size bigint").groupBy("cell").agg(
        F.sum("size"), F.count("*"), F.min("key"), F.max("key")).collect()  # a row per probe at most
    return sorted((c, size, n, int.from_bytes(low, "big"), int.from_bytes(high, "big")) for c, size, n, low, high in cells)


def splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that part (key, size) into `shards` ranges of near-equal total size.

    A splitter is as near to its target as the tolerance asks, or as whole rows
    allow: rows with one key are never parted.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets = [total * k / shards for k in range(1, shards)]
    # For each splitter: the range of keys still in question, the bytes below it, and the bytes in it.
    spans = [(0, _END, 0, total)] * len(targets)
    found: list[int | None] = [None] * len(targets)
    while None in found:
        probes: set[int] = set()
        for at, (low, high, _, _) in zip(found, spans, strict=True):
            if at is None:
                step = max((high - low) // PROBES, 1)
                # While a range spans many first halves, probes stand between them and part no equal first halves.
                whole = (lambda x: x >> 64 << 64) if step >> 64 else (lambda x: x)
                probes |= {whole(x) for x in range(low + step, high, step)} | {low, high}
        edges = sorted(p for p in probes if 0 < p < _END)
        below, cells = 0, []
        for cell, size, n, least, most in _histogram(rows, edges):
            cells.append((below, below + size, n, least, most))
            below += size
        for i, target in enumerate(targets):
            if found[i] is not None:
                continue
            before, after, n, least, most = next((c for c in cells if c[1] >= target), (0, 0, 0, 0, 0))
            nearest = min((abs(before - target), least), (abs(after - target), most + 1))
            if nearest[0] <= tolerance * total / shards or n <= 1 or least == most:
                found[i] = nearest[1]
            else:
                spans[i] = (least, most + 1, before, after - before)
    return found


def sharded(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """Deal rows with a `key` (16 bytes) and a `size` into shards of near-equal total size.

    Adds `shard`, from 0, and `slot`, the row's place in its shard by key,
    gapless from 0. Rows with equal keys stay in one shard, in any order. With
    fewer rows than shards some shards are empty. Only the given columns are
    exchanged. A NULL key becomes 16 zero bytes and a NULL size 0. Columns of
    `rows` named `shard` or `slot` are replaced, and one named `pos` is dropped.
    """
    rows = stable(rows.drop("shard", "slot", "pos").withColumns({
        "key": F.coalesce("key", F.lit(bytes(16))), "size": F.coalesce("size", F.lit(0).cast("bigint"))}))
    edges = _bytes(splitters(rows.select("key", "size"), shards, tolerance))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.searchsorted(edges, _keys(batch.column("key")), "right")
            yield batch.append_column("shard", pa.array(shard, pa.int32()))

    dealt = rows.mapInArrow(numbered, StructType([*rows.schema, StructField("shard", IntegerType())]))
    return positions_within(dealt, "shard", [F.col("key")]).withColumn("slot", F.col("pos") - 1).drop("pos")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Put every document into one of 40 shards of near-equal bytes, equal texts side by side.

    A document's size is its UTF-8 bytes plus 16. Documents are ordered by a
    hash of the text, then of the doc_id, so a group of equal texts is parted
    only where it would unbalance the shards.
    """
    text = F.coalesce("text", F.lit(""))
    number = lambda c: F.unhex(F.lpad(F.hex(c), 16, "0"))
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.concat(number(F.xxhash64(text)), number(F.xxhash64("doc_id"))).alias("key"))
    return sharded(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
