"""Hard negatives for contrastive training: rows of other labels that are nearly as similar as a positive.

Vectors are ordered along a Hilbert curve and written as Parquet rows of about
a thousand vectors each, with the smallest and largest value of every dimension
beside them. These zone maps, which can be read without the vectors, bound the
score that any vector of a block can reach with an anchor. Only blocks whose
bounds meet an anchor's window of scores are sent to it, and scored by a matrix
product. Scores are exact integers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powertrail.operators.staging import stable
from powertrail.session import checkpoint_dir

POSITIVES, NEGATIVES = 5, 10
#: A negative's score is between these shares of the positive's, in per cent.
FROM_PERCENT, TO_PERCENT = 30, 90

BLOCK_ROWS = 1024
#: Blocks that one task goes through for a group of anchors, on average.
COLUMN_BLOCKS = 32
#: The Hilbert curve runs through the most varied dimensions, each in 2**BITS steps.
CURVE_DIMENSIONS, CURVE_BITS = 8, 4
SCALE = 256
#: Components are cut to this size, so that scores fit 64 bits.
LARGEST = 1 << 20

_MOST = np.iinfo(np.int64).max
_LEAST = -_MOST
_PACKED = "block bigint, vectors binary, least array<int>, most array<int>, kinds array<bigint>, counts array<bigint>"


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of `cells`, whose columns have values below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    tops = [1 << b for b in range(bits - 1, 0, -1)]
    for top in tops:  # undo the turns and mirrorings of each level's cube
        for axis in x:
            mirrored = (axis & top) != 0
            swap = np.where(mirrored, 0, (x[0] ^ axis) & (top - 1))
            x[0] ^= np.where(mirrored, top - 1, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x)
    x ^= np.bitwise_xor.reduce([np.where(x[-1] & top, top - 1, 0) for top in tops] or [np.zeros_like(x[0])])
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    size = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if size < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def bounds(vectors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and block: the smallest and largest score that a vector within the block's limits can have."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return product(up, least) + product(down, most), product(up, most) + product(down, least)


def _matrix(packed: list[bytes] | pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed if isinstance(packed, list) else packed.to_pylist()), np.int32).reshape(-1, width)


def _integers(vectors: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, label, vector) with the vector as packed 32-bit integers, a row per vec_id, and their width."""
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")) \
        .where("vec_id is not null and label is not null and embedding is not null").where(sound)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            out = np.zeros((len(lists), width), np.int32)
            out[np.arange(width) < sizes[:, None]] = np.clip(np.floor(lists.flatten().to_numpy() * SCALE), -LARGEST, LARGEST)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([row.tobytes() for row in out], pa.binary())],
                                             ["vec_id", "label", "vector"])

    numbers = rows.mapInArrow(scaled, "vec_id bigint, label bigint, vector binary")
    one = numbers.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return stable(one.select("vec_id", "row.label", "row.vector")), width


def _curve(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most varied dimensions of all vectors, with their means and deviations."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), width).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(np.full(width, float(len(x)))),
                                              pa.array(x.sum(0)), pa.array((x * x).sum(0))], ["dimension", "n", "one", "two"])

    found = rows.select("vector").mapInArrow(sums, "dimension int, n double, one double, two double") \
        .groupBy("dimension").agg(F.sum("n"), F.sum("one"), F.sum("two")).orderBy("dimension").collect()  # a row per dimension
    _, n, one, two = np.array(found, float).reshape(-1, 4).T
    deviation = np.sqrt(np.maximum(two / n - (one / n) ** 2, 0))
    used = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
    return used, (one / n)[used], np.maximum(deviation[used], 1e-9)


def packed(rows: DataFrame, width: int, curve: tuple[np.ndarray, np.ndarray, np.ndarray], size: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of up to `size` rows that are near each other, written as Parquet.

    From (vec_id, label, vector, ...) gives a row per block: the other columns,
    all integers, as lists; the vectors; each dimension's limits (`least`,
    `most`); and how many rows each label has (`kinds`, `counts`).
    """
    used, mean, deviation = curve
    lists = [c for c in rows.columns if c != "vector"]
    steps = 1 << CURVE_BITS

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip(steps / 2 + np.floor((_matrix(batch.column("vector"), width)[:, used] - mean) / deviation * (steps / 8)), 0, steps - 1)
            yield batch.append_column("curve", pa.array(hilbert_key(cells, CURVE_BITS)))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 33, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            while waiting.num_rows >= size:
                yield block(waiting.slice(0, size).combine_chunks(), number)
                waiting, number = waiting.slice(size), number + 1
        if waiting is not None and waiting.num_rows:
            yield block(waiting.combine_chunks(), number)

    def block(table: pa.Table, number: int) -> pa.RecordBatch:
        x = _matrix(table["vector"].to_pylist(), width)
        kinds, counts = np.unique(table["label"].to_numpy(), return_counts=True)
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([x.tobytes()], pa.binary()), one(x.min(0), pa.int32()), one(x.max(0), pa.int32()),
             one(kinds, pa.int64()), one(counts, pa.int64()), *(one(table[c].to_numpy(), pa.int64()) for c in lists)],
            ["block", "vectors", "least", "most", "kinds", "counts", *lists])

    ordered = (rows.mapInArrow(keyed, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", curve bigint")
               .repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id").drop("curve"))
    out = ordered.mapInArrow(blocks, ", ".join([_PACKED, *(f"{c} array<bigint>" for c in lists)]))
    shared = checkpoint_dir(rows.sparkSession)
    if not shared:
        return stable(out)
    path = f"{shared}/vectors-{uuid.uuid4().hex}"
    out.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _fitting(labels: np.ndarray, kinds: list[np.ndarray], counts: list[np.ndarray], same: bool) -> np.ndarray:
    """For each anchor and block: rows of the same label, or of the others."""
    out = np.zeros((len(labels), len(kinds)), np.int64)
    for column, own, n in zip(out.T, kinds, counts, strict=True):
        at = np.minimum(np.searchsorted(own, labels), len(own) - 1)
        column[:] = np.where(own[at] == labels, n[at], 0)
        if not same:
            column[:] = n.sum() - column
    return out


def best_in_window(anchors: DataFrame, blocks: DataFrame, width: int, best: int, same: bool) -> DataFrame:
    """Each anchor's `best` rows of the same label, or of other ones, by score within its window.

    `anchors` is packed with the columns vec_id, label, tag, low and high; a
    vec_id may be there with several tags. Returns vec_id, tag, found_id,
    score, rank (from 1); ties go to the smaller found_id.
    """
    columns = blocks.count() // COLUMN_BLOCKS + 1
    placed = blocks.withColumn("column", F.pmod(F.xxhash64("block"), F.lit(columns)))
    zones = placed.groupBy("column").agg(F.collect_list(F.struct("block", "least", "most", "kinds", "counts")).alias("zones"))
    spread = anchors.select(F.col("block").alias("group"), "vectors", "vec_id", "label", "tag", "low", "high",
                            F.explode(F.expr(f"sequence(0L, {columns - 1}L)")).alias("column"))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                low, high, labels = (np.array(row[c], np.int64)[:, None] for c in ("low", "high", "label"))
                least, most, kinds, counts = ([np.array(z[c]) for z in row["zones"]] for c in ("least", "most", "kinds", "counts"))
                below, above = bounds(_matrix([row["vectors"]], width), np.array(least), np.array(most))
                fitting = _fitting(labels[:, 0], kinds, counts, same)
                # A block that lies within the window and has enough rows sets a score that others must reach.
                sure = (below >= low) & (above <= high) & (fitting > best)
                reach = np.where(sure, below, _LEAST).max(axis=1, keepdims=True)
                read = ((fitting > 0) & (above >= np.maximum(low, reach)) & (below <= high)).any(axis=0)
                chosen = [z["block"] for z, x in zip(row["zones"], read, strict=True) if x]
                yield pa.RecordBatch.from_arrays([pa.array([row[c]] * len(chosen), pa.int64()) for c in ("group", "column")]
                                                 + [pa.array(chosen, pa.int64())], ["group", "column", "block"])

    def scored(key: tuple, group: pa.Table, read: pa.Table) -> pa.Table:
        own = {c: group[c].combine_chunks().flatten().to_numpy() for c in ("vec_id", "label", "tag", "low", "high")} if group.num_rows else {}
        x = _matrix(group["vectors"].to_pylist(), width)
        ids, scores = np.full((len(x), best), _MOST), np.full((len(x), best), _LEAST)
        parts = read.to_pylist() if len(x) else []
        if parts:
            below, above = bounds(x, np.array([p["least"] for p in parts]), np.array([p["most"] for p in parts]))
        for i in sorted(range(len(parts)), key=lambda i: -above[:, i].max()):
            part = parts[i]
            some = np.flatnonzero((above[:, i] >= np.maximum(own["low"], scores[:, -1])) & (below[:, i] <= own["high"]))
            found, labels = np.array(part["vec_id"], np.int64), np.array(part["label"], np.int64)
            s = product(x[some], _matrix([part["vectors"]], width))
            at = lambda c: own[c][some][:, None]
            worst = scores[some, -1:]
            hit = ((s > worst) | ((s == worst) & (found < ids[some, -1:]))) & (s >= at("low")) & (s <= at("high"))
            hit &= ((labels == at("label")) == same) & (found != at("vec_id"))
            row, column = np.nonzero(hit)
            touched, row = np.unique(row, return_inverse=True)
            some = some[touched]
            rows = np.concatenate([row, np.repeat(np.arange(len(some)), best)])
            all_scores = np.concatenate([s[hit], scores[some].ravel()])
            all_ids = np.concatenate([found[column], ids[some].ravel()])
            order = np.lexsort((all_ids, -all_scores, rows))
            first = np.searchsorted(rows[order], np.arange(len(some)))
            kept = order[first[:, None] + np.arange(best)]
            scores[some], ids[some] = all_scores[kept], all_ids[kept]
        row, column = np.nonzero(ids != _MOST)
        return pa.table({**{c: pa.array(own[c][row] if own else [], pa.int64()) for c in ("vec_id", "tag")},
                         "found_id": pa.array(ids[row, column]), "score": pa.array(scores[row, column])})

    chosen = spread.join(zones, "column").mapInArrow(needed, "group bigint, column bigint, block bigint")
    read = chosen.join(placed.select("block", "vec_id", "label", "vectors", "least", "most"), "block")
    found = spread.groupBy("group", "column").cogroup(read.groupBy("group", "column")).applyInArrow(
        scored, "vec_id bigint, tag bigint, found_id bigint, score bigint")
    order = Window.partitionBy("vec_id", "tag").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   from_percent: int = FROM_PERCENT, to_percent: int = TO_PERCENT) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window of scores.

    Reads vec_id, embedding and label (both ids and labels are integers);
    `anchor` tells which rows are anchors. A component x counts as
    floor(256 x), and a score is the integer inner product. An anchor's
    positives are the other rows of its label with the highest scores; a
    negative scores from `from_percent` to `to_percent` of a positive's score.
    Ties go to the smaller vec_id.

    Rows with a NULL id, label or vector, or with a NULL or infinite component,
    take no part. Rows that share a vec_id count once, as the one with the
    smallest label. Shorter vectors are filled up with zeros, and components
    are cut at 4,096. Returns anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.
    """
    rows, width = _integers(vectors)
    curve = _curve(rows, width)
    blocks = packed(rows, width, curve)
    anchors = rows.where(anchor)
    any_score = anchors.select("vec_id", "label", "vector", F.lit(0).cast("bigint").alias("tag"), F.lit(_LEAST).alias("low"), F.lit(_MOST).alias("high"))
    nearest = stable(best_in_window(packed(any_score, width, curve), blocks, width, positives, same=True))

    share = lambda percent, up: F.expr(f"(score * {percent} + pmod({'-' if up else ''}score * {percent}, 100) * {1 if up else -1}) div 100")
    windows = anchors.join(nearest.drop("tag"), "vec_id").select(
        "vec_id", "label", "vector", F.col("found_id").alias("tag"), share(from_percent, True).alias("low"), share(to_percent, False).alias("high"))
    found = best_in_window(packed(windows.where("low <= high"), width, curve), blocks, width, negatives, same=False)
    known = nearest.select("vec_id", F.col("found_id").alias("tag"), F.col("score").alias("positive_score"))
    return found.join(known, ["vec_id", "tag"]).select(
        F.col("vec_id").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
