"""Texts of an Arrow column as flat byte arrays, and hashes of parts of them.

The operators on whole texts work on slices of a column: the UTF-8 bytes of
several texts one after another, with the offset of each text. A slice holds a
megabyte, or one text if that is longer, so memory stays bounded.
Hashes of byte ranges come from prefix sums of a polynomial over 64-bit
integers, so each range costs the same whatever its length.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

SLICE_BYTES = 1 << 20
#: Texts of a slice, so that their numbers fit in 16 bits.
SLICE_ROWS = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers so that every output bit depends on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, SLICE_BYTES + 1024)
        for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


@dataclass
class TextSlice:
    """Rows first .. first+len(offsets)-2 of a column; ``data`` holds their bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_bytes(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and each row's offset; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset :][: len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, np.uint8)
    return data, offsets


_kept: dict[str, tuple[int, Any]] = {}


def _stage() -> int:
    task = TaskContext.get()
    return -1 if task is None else task.stageId()


def kept_for_stage(name: str, make: Callable[[str], Any]) -> Any:
    """``make(name)``, kept by each Python worker until it works for a stage that does not ask for it."""
    value = _kept[name][1] if name in _kept else make(name)
    _kept[name] = (_stage(), value)
    return value


def release_memory() -> None:
    """Drop what was kept for other stages and give freed memory back to the system.

    Python workers outlive their tasks, and without this an idle one would
    keep the memory of the largest batch it has seen.
    """
    stage = _stage()
    for name in [name for name, (used_by, _) in _kept.items() if used_by != stage]:
        del _kept[name]
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a column into slices of at most ``max_bytes``, or of one text."""
    if not len(column):
        return
    data, offsets = flat_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, rows)
        start = offsets[first]
        yield TextSlice(first, data[start : offsets[last]], offsets[first : last + 1] - start)
        first = last
    release_memory()


class PrefixHash:
    """Hashes of byte ranges of one array."""

    def __init__(self, data: np.ndarray):
        powers, self._inverses = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        terms = _BYTE_VALUES[data]
        terms *= powers[: len(data)]
        np.cumsum(terms, out=self._sums[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal ranges have equal values wherever they stand; not scattered."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends) + (ends - starts).astype(np.uint64))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def words(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the position of each row's first word.

    A word is a longest run without a space or one of the five control
    characters from tab to carriage return; words never cross texts.
    """
    inside = ~_SPACE[part.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = part.offsets[:-1][part.offsets[:-1] < len(inside)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, part.offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_LETTER = _ASCII_LETTER | (np.arange(256) >= 0x80)


def lower_latin(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals from U+00C0 to U+00DE in lower case."""
    low = _LOWER[data]
    after = np.zeros(len(data), dtype=bool)
    after[1:] = data[:-1] == 0xC3
    capital = after & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    low[capital] += 0x20
    return low


def letter_runs(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of letters; every byte outside ASCII counts as one."""
    inside = np.zeros(len(part.data) + 2, dtype=bool)
    inside[1:-1] = _LETTER[part.data]
    changes = inside[1:] != inside[:-1]
    starts = np.flatnonzero(changes & inside[1:])
    ends = np.flatnonzero(changes & ~inside[1:])
    # A run that goes on into the next text is cut there.
    cuts = part.offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(part.data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    return np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
