"""Words and fingerprints of whole Arrow batches of text, computed with numpy.

A batch's texts lie end to end in one UTF-8 buffer. Word borders and hashes
come from a handful of array operations over that buffer, so no Python code
runs per word. Hashes are polynomials over the bytes modulo 2**64, taken from
prefix sums: the hash of any word, and of any window of words, is one
subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Most texts in a block, so that a text's place in it fits 16 bits.
BLOCK_ROWS = 1 << 16

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(separators: bytes, fold_case: bool) -> np.ndarray:
    """A random odd value per byte; 0 for bytes that part words."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
    codes[list(separators)] = 0
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


#: Words as runs of anything but ASCII white space, unchanged.
SPACED = _byte_codes(b" \t\n\x0b\x0c\r", fold_case=False)
#: Words as runs of ASCII letters (A-Z read as a-z), digits and all non-ASCII characters.
PLAIN = _byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def letters() -> np.ndarray:
    """Codes for words as runs of lower-case ASCII letters and all non-ASCII characters."""
    return _byte_codes(bytes(b for b in range(128) if not chr(b).islower()), fold_case=False)


class Words(NamedTuple):
    """The words of a block of texts: byte spans, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the polynomial's base, and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, _STEP_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_blocks(column: pa.Array, block_bytes: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of a text column: first row, row after the last, bytes, offsets. NULL is empty."""
    block_bytes = block_bytes or BLOCK_BYTES
    if not len(column):
        return
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(column), first + BLOCK_ROWS)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> Words:
    """Split a block of texts into words; a word never crosses from one text to the next."""
    values = codes[data]
    inside = values != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = inside[filled]
    stops[filled[1:] - 1] = inside[filled[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, spans_hashed(values, starts, ends), np.searchsorted(starts, offsets))


def spans_hashed(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span, equal for equal spans anywhere."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def windows_of(words: Words, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `width` words inside one text; `short`: a text with fewer is one run."""
    at = np.arange(len(words.hashes))
    widths = np.minimum(width, np.repeat(words.counts, words.counts)) if short else width
    fits = at + widths <= np.repeat(words.first[1:], words.counts)
    at, widths = at[fits], widths[fits] if short else width
    return at, spans_hashed(words.hashes, at, at + widths)


def covered(n: int, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
    """Which of n places lie in any of the spans."""
    edges = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(starts + widths, minlength=n + 1)[:n + 1]
    return np.cumsum(edges)[:n] > 0


def sums_by_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of a value per word for each text."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[first[1:]] - total[first[:-1]]


def annotated(docs: DataFrame, text: str, columns: str,
              compute: Callable[[np.ndarray, np.ndarray], list[pa.Array]],
              block_bytes: int | None = None, keep_text: bool = True) -> DataFrame:
    """Add to each row the columns that `compute(bytes, offsets)` gives for its block of texts.

    `columns` names and types them as in a table definition. Columns of `docs`
    that have the name of an added column (in any case) are replaced. Without
    `keep_text`, the text itself is not among the result's columns.
    """
    fields = StructType.fromDDL(columns)
    added = [f.name.lower() for f in fields]
    at = docs.columns.index(text)
    kept = [i for i, c in enumerate(docs.columns) if c.lower() not in added and (keep_text or i != at)]
    names = [*(docs.columns[i] for i in kept), *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(at), block_bytes):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in kept), *compute(data, offsets)], names)

    return docs.mapInArrow(run, StructType([*(docs.schema.fields[i] for i in kept), *fields]))
