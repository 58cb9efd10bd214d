"""Words of whole Arrow text columns as 64-bit codes, found with numpy instead of a loop over strings.

A word is a run of bytes other than space and 0x09-0x0D. Its code is a polynomial over its bytes modulo 2**64
with a random value per byte, so equal words have equal codes and different words practically never do.
Text is taken in blocks cut between words, which bounds memory for columns and texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.Generator(np.random.PCG64(20240229))
_BASE = int(_random.integers(1 << 62, 1 << 63, dtype=np.uint64)) | 5  # odd, so it has an inverse modulo 2**64
_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[_SPACE] = 0
_LOWER_VALUE = _VALUE.copy()
_LOWER_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
_MARK = np.ones(256, bool)
_MARK[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64, at least n of them."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all bits (the finaliser of splitmix64)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


@dataclass
class Words:
    """Consecutive words of a column: the row each is in, its code, and its last two bytes as one number."""

    row: np.ndarray
    code: np.ndarray
    ending: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the rows (one more than rows) and the bytes of a string column; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def word_blocks(column: pa.Array, lower: bool = True, marks: bool = False, block: int = BLOCK_BYTES) -> Iterator[Words]:
    """Yield the words of a string column in order, a block of text at a time.

    lower: A-Z count as a-z. marks: runs of ASCII punctuation are words of their own.
    """
    offsets, data = text_buffers(column)
    begin, stop = int(offsets[0]), int(offsets[-1])
    values = _LOWER_VALUE if lower else _VALUE
    inverse = pow(_BASE, -1, 1 << 64)
    while begin < stop:
        end = _cut(offsets, data, begin, stop, block)
        text = data[begin:end]
        value = values[text]
        inside = value != 0
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        if marks:
            change = np.flatnonzero(np.diff(_MARK[text]) & inside[1:] & inside[:-1])
            starts[change + 1] = True
        first = int(np.searchsorted(offsets, begin, "left"))
        heads = offsets[first : int(np.searchsorted(offsets, end, "left"))] - begin
        starts[heads] = inside[heads]
        start = np.flatnonzero(starts)
        if len(start):
            value *= _power_table(_BASE, len(text))[: len(text)]
            code = np.add.reduceat(value, start) * _power_table(inverse, len(text))[start]
            ends = inside.copy()
            ends[:-1] &= ~inside[1:]
            if marks:
                ends[change] = True
            ends[heads[heads > 0] - 1] = inside[heads[heads > 0] - 1]
            last = np.flatnonzero(ends)
            case = _LOWER if lower else _SAME
            ending = case[text[last]].astype(np.int32)
            ending |= np.where(last > start, case[text[last - 1]], 0).astype(np.int32) << 8
            row = np.repeat(
                np.arange(first - 1, first + len(heads)), np.diff(np.searchsorted(start, heads), prepend=0, append=len(start))
            )
            yield Words(row, mix(code), ending)
        begin = end


def _cut(offsets: np.ndarray, data: np.ndarray, begin: int, stop: int, block: int) -> int:
    """Where a block from begin may end without splitting a word: after a space or where a row ends."""
    end = begin + block
    if end >= stop:
        return stop
    row_start = int(offsets[np.searchsorted(offsets, end, "right") - 1])
    spaces = np.flatnonzero(_SPACE[data[max(begin, end - 4096) : end]])
    cut = max(row_start, max(begin, end - 4096) + int(spaces[-1]) + 1 if len(spaces) else 0)
    if cut > begin:
        return cut
    row_end = int(offsets[np.searchsorted(offsets, end, "right")])
    while end < row_end:  # a word longer than the block
        spaces = np.flatnonzero(_SPACE[data[end : min(end + block, row_end)]])
        if len(spaces):
            return end + int(spaces[0]) + 1
        end += block
    return row_end


def all_words(column: pa.Array, lower: bool = True) -> Words:
    """The words of a whole column at once. For columns of a known size, such as those of small_batches."""
    parts = list(word_blocks(column, lower=lower))
    if not parts:
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))
    return Words(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("row", "code", "ending")))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A code for each window of so many consecutive codes, equal for equal windows."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes))[: len(codes)], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(codes))
    return mix((sums[width:] - sums[:-width]) * inverse[: len(codes) - width + 1])


def small_batches[T: (pa.RecordBatch, pa.Array)](rows: T, texts: pa.Array, size: int) -> Iterator[T]:
    """Cut rows after about so many bytes of their texts. Rows stay whole, however long their texts are."""
    offsets, _ = text_buffers(texts)
    cuts = np.flatnonzero(np.diff((offsets[:-1] - offsets[0]) // size)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        if end > start:
            yield rows.slice(start, end - start)


def join_words(column: pa.Array, row: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space. row and keep have one value for each word of the column."""
    ends = np.cumsum(np.bincount(row, minlength=len(column)))
    offsets, data = text_buffers(column)
    start, joined = 0, []
    for own, end in enumerate(ends.tolist()):
        words = data[offsets[own] : offsets[own + 1]].tobytes().split()  # splits at the same bytes as word_blocks
        mask = keep[start:end]
        joined.append(b" ".join(words if mask.all() else compress(words, mask.tolist())))
        start = end
    return pa.array(joined, pa.binary()).cast(pa.string())


def spans(row: np.ndarray, rows: int, columns: dict[str, np.ndarray]) -> pa.Array:
    """A list of structs for each of so many rows, from values that are sorted by row."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]).astype(np.int32)
    items = pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets), items)
