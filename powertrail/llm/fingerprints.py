"""Fingerprints of texts that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is
added to three cells, and a cell holds a count, the sum of its digests and the
sum of their checks. Of two tables, one subtracted from the other, only the
paragraphs that differ are left. A cell with a single one of them shows its
digest, which is then taken out of its other cells, and so on until the tables
are empty. If that gets stuck, there were too many differences for the number
of cells, and both tables are built again with more.

All texts of an Arrow batch are handled together by numpy.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from powertrail.llm.words import SPACED, mixed, spans_hashed, text_blocks, words_of

#: Cells of the fingerprint itself; comparisons that need more take GROWTH times as many each time.
CELLS = 12
GROWTH = 4
HASHES = 3
#: Words after which a long paragraph is cut, on average.
PIECE_WORDS = 8
#: Cells that are compared at once.
_CELLS_AT_ONCE = 1 << 21

_SEED = np.uint64(0x9E3779B97F4A7C15)
#: A value for every byte, white space included.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _SEED) | np.uint64(1)


class Digests(NamedTuple):
    """Paragraph digests of a batch of texts: the text each belongs to, and its value."""

    text: np.ndarray
    value: np.ndarray

    def of(self, texts: np.ndarray, n: int) -> Digests:
        """Those of some of the n texts, which are numbered anew."""
        place = np.full(n, -1)
        place[texts] = np.arange(len(texts))
        at = place[self.text]
        return Digests(at[at >= 0], self.value[at >= 0])


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each paragraph, white space included.

    A paragraph is a line. In a long one, the words themselves decide where it
    is cut, so that an edit changes only the pieces that it touches.
    """
    words = words_of(data, offsets, SPACED)
    before = np.concatenate([[np.uint64(0)], words.hashes[:-1]]) if len(words.hashes) else words.hashes
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last = mixed(words.hashes + before * np.uint64(3)) % np.uint64(PIECE_WORDS) == 0
    last[:-1] |= lines[words.ends[:-1]] != lines[words.starts[1:]]
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts = np.unique(np.concatenate([filled, words.starts[1:][last[:-1]]]).astype(np.int64))
    ends = np.append(starts[1:], len(data))[:len(starts)]
    return np.searchsorted(offsets, starts, "right") - 1, spans_hashed(_BYTES[data], starts, ends)


def digests_of(column: pa.Array) -> Digests:
    """The paragraph digests of a column of texts; each further copy of a paragraph in a text has a digest of its own."""
    texts, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, _, data, offsets in text_blocks(column):
        text, value = _pieces(data, offsets)
        texts.append(text + first)
        values.append(value)
    text, value = np.concatenate(texts), np.concatenate(values)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    at = np.arange(len(text))
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    copy = at - np.maximum.accumulate(np.where(new, at, 0))
    return Digests(text, mixed(value + copy.astype(np.uint64) * _SEED))


def _check(values: np.ndarray) -> np.ndarray:
    return mixed(values ^ _SEED)


def _places(digests: Digests, cells: int) -> np.ndarray:
    """The cells of each digest, one in each third of its text's table."""
    part = cells // HASHES
    return np.concatenate([digests.text * cells + k * part + (mixed(digests.value + np.uint64(k)) % np.uint64(part)).astype(np.int64)
                           for k in range(HASHES)])


def tables(digests: Digests, texts: int, cells: int) -> np.ndarray:
    """The tables of a batch: for each text and cell the count, sum of digests and sum of checks, modulo 2**64."""
    out = np.zeros((3, texts * cells), np.uint64)
    at = _places(digests, cells)
    for row, values in zip(out, (np.ones(len(digests.value), np.uint64), digests.value, _check(digests.value)), strict=True):
        np.add.at(row, at, np.tile(values, HASHES))
    return out


def peeled(left: np.ndarray, texts: int, cells: int) -> tuple[Digests, np.ndarray, np.ndarray]:
    """Empty subtracted tables as far as possible.

    Returns the digests found, whether each was on the first side, and which
    texts' tables could not be emptied. `left` is changed.
    """
    count, keys, checks = left
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    one, minus = np.uint64(1), np.uint64(2**64 - 1)
    cell = np.flatnonzero(count | keys | checks)
    while len(cell):
        cell = cell[(count[cell] == one) | (count[cell] == minus)]
        first = count[cell] == one
        value = np.where(first, keys[cell], -keys[cell])
        pure = np.where(first, checks[cell], -checks[cell]) == _check(value)
        rows = np.stack([cell[pure] // cells, value[pure].view(np.int64), first[pure]])
        text, value, first = np.unique(rows, axis=1) if rows.size else rows
        value, first = value.view(np.uint64), first.astype(bool)
        found.append((text, value, first))
        at = _places(Digests(text, value), cells)
        sign = np.tile(np.where(first, minus, one), HASHES)
        np.add.at(count, at, sign)
        np.add.at(keys, at, sign * np.tile(value, HASHES))
        np.add.at(checks, at, sign * np.tile(_check(value), HASHES))
        cell = np.unique(at)
    stuck = (count | keys | checks).reshape(texts, cells).any(axis=1)
    text, value, first = (np.concatenate(x) for x in zip(*found, strict=True))
    return Digests(text, value), first, stuck


def differences(one: Digests, other: Digests, texts: int) -> tuple[Digests, np.ndarray]:
    """The digests that only one side of each pair of texts has, and whether it is the first side."""
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    open_, cells = np.arange(texts), CELLS
    while len(open_):
        again = []
        step = max(_CELLS_AT_ONCE // cells, 1)
        for at in range(0, len(open_), step):
            some = open_[at:at + step]
            n = len(some)
            left = tables(one.of(some, texts), n, cells) - tables(other.of(some, texts), n, cells)
            digests, first, stuck = peeled(left, n, cells)
            done = ~stuck[digests.text]
            parts.append((some[digests.text[done]], digests.value[done], first[done]))
            again.append(some[stuck])
        open_, cells = np.concatenate(again), cells * GROWTH
    text, value, first = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(text, kind="stable")
    return Digests(text[order], value[order]), first[order]


def _encoded(digests: Digests, texts: int) -> pa.Array:
    """Each text's table as base64 text."""
    table = tables(digests, texts, CELLS).reshape(3, texts, CELLS).transpose(1, 0, 2)
    return pa.array([base64.b64encode(row.tobytes()).decode() for row in np.ascontiguousarray(table)], pa.string())


def _lists(digests: Digests, texts: int) -> pa.Array:
    offsets = np.searchsorted(digests.text, np.arange(texts + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(digests.value.view(np.int64)))


def compared(docs: DataFrame, text: str, versions: list[str]) -> DataFrame:
    """Fingerprint each row's text and other versions of it, and compare them.

    Adds `fingerprint`, and for each column V of `versions`: `V_fingerprint`,
    `V_likeness` (from 0, no paragraph in common, to 1, all), and the digests of
    the paragraphs that only one side has: `V_removed` (of `text`) and
    `V_added`. The texts themselves are left out. Equal texts have equal
    fingerprints; NULL counts as empty, and two empty texts are alike. Texts of
    any length, repeated rows and repeated paragraphs are compared in full.
    Columns of `docs` with the name of an added one, in any case, are replaced.
    """
    added = ["fingerprint string"] + [
        f"{v}_fingerprint string, {v}_likeness double, {v}_removed array<bigint>, {v}_added array<bigint>" for v in versions]
    fields = StructType.fromDDL(", ".join(added))
    taken = {f.name.lower() for f in fields} | {text, *versions}
    kept = [i for i, c in enumerate(docs.columns) if c.lower() not in taken and c not in taken]
    at, others = docs.columns.index(text), [docs.columns.index(v) for v in versions]
    names = [*(docs.columns[i] for i in kept), *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            own = digests_of(batch.column(at))
            size = np.bincount(own.text, minlength=n)
            out = [_encoded(own, n)]
            for i in others:
                other = digests_of(batch.column(i))
                found, first = differences(own, other, n)
                both = size + np.bincount(other.text, minlength=n)
                alike = 1 - np.bincount(found.text, minlength=n) / np.maximum(both, 1)
                out += [_encoded(other, n), pa.array(alike),
                        *(_lists(Digests(found.text[side], found.value[side]), n) for side in (first, ~first))]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *out], names)

    return docs.mapInArrow(run, StructType([*(docs.schema.fields[i] for i in kept), *fields]))
