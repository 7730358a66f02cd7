"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases, phrases into longer phrases, and so on. Where to
cut follows from the neighbouring symbols alone: deterministic coin tossing
gives every symbol a small label that differs from its neighbour's, and a
phrase starts where a label is larger than both neighbours'. Equal passages
therefore have equal phrases inside, wherever they stand. A phrase is named by
the hash of its bytes. The fingerprint keeps a sample of the names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergwire.llm.text_arrays import PrefixHash, TextSlice, mix, text_slices

#: Levels of phrases; each is about three times as long as the one below.
LEVELS = 4
#: Parts of a fingerprint, four hexadecimal digits each.
PARTS = 64

_LOWEST = np.array([8] + [(k & -k).bit_length() - 1 for k in range(1, 256)], dtype=np.uint8)


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels from the lowest bit in which a symbol differs from the one before it.

    Neighbours with different symbols get different labels.
    """
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = ~symbols[first]
    differ = symbols ^ before
    if symbols.dtype == np.uint8:
        bit = _LOWEST[differ]
    else:
        lowest = differ & (~differ + np.uint64(1))
        bit = np.log2(lowest.astype(np.float64)).astype(np.uint64)
    one = symbols.dtype.type(1)
    return ((bit << one) | ((symbols >> bit) & one)).astype(np.uint8)


def _longer_phrases(symbols: np.ndarray, starts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Starts of the next level's phrases; ``texts`` holds the start of each text."""
    first = np.zeros(len(symbols), dtype=bool)
    first[np.searchsorted(starts, texts)] = True
    fresh = first.copy()
    fresh[1:] |= symbols[1:] != symbols[:-1]  # a run of equal symbols counts as one
    symbols, starts, first = symbols[fresh], starts[fresh], np.flatnonzero(first[fresh])
    labels = symbols
    for _ in range(3 if symbols.dtype == np.uint8 else 4):
        labels = _toss(labels, first)
    cut = np.zeros(len(labels), dtype=bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # A cut beside the border of two texts would depend on the other text.
    cut[first[first > 0] - 1] = False
    cut[first] = True
    return starts[cut]


def phrase_names(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Start and name of each phrase of the highest level in a slice of texts."""
    texts = np.unique(part.offsets[:-1][np.diff(part.offsets) > 0])
    if not len(texts):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = PrefixHash(part.data)
    starts, symbols = np.arange(len(part.data)), part.data
    for _ in range(LEVELS):
        starts = _longer_phrases(symbols, starts, texts)
        symbols = hashes.ranges(starts, np.append(starts[1:], len(part.data)))
    return starts, symbols


def fingerprints(part: TextSlice) -> list[str]:
    """The fingerprint of each text: per part the digest of its smallest name, or 0000."""
    starts, names = phrase_names(part)
    out = np.zeros(len(part) * PARTS, dtype=">u2")
    rows = np.searchsorted(part.offsets, starts, side="right") - 1
    where = rows * PARTS + (names >> np.uint64(58)).astype(np.int64)
    order = np.lexsort((names, where))
    where, names = where[order], names[order]
    smallest = np.ones(len(where), dtype=bool)
    smallest[1:] = where[1:] != where[:-1]
    out[where[smallest]] = mix(names[smallest]) % np.uint64(65_535) + np.uint64(1)
    return [row.tobytes().hex() for row in out.reshape(-1, PARTS)]


def with_fingerprints(frame: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """Replace text columns by fingerprint columns; ``columns`` maps text to new name.

    Null and empty texts have the fingerprint of zeros alone. Equal texts have
    equal fingerprints.
    """
    texts = list(columns)
    names = [*keep, *columns.values()]
    schema = frame.select(*keep, *[F.lit("").alias(name) for name in columns.values()]).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                pa.array([one for part in text_slices(batch.column(len(keep) + k)) for one in fingerprints(part)], pa.string())
                for k in range(len(texts))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *found], names=names)

    return frame.select(*keep, *texts).mapInArrow(apply, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """How much two fingerprints agree, from 0 to 1; two empty texts agree fully."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    parts = F.sequence(F.lit(0), F.lit(PARTS - 1))

    def at(column: Column, k: Column) -> Column:
        return F.substr(column, k * 4 + 1, F.lit(4))

    equal = F.size(F.filter(parts, lambda k: (at(a, k) == at(b, k)) & (at(a, k) != "0000")))
    used = F.size(F.filter(parts, lambda k: (at(a, k) != "0000") | (at(b, k) != "0000")))
    return F.when(a == b, 1.0).otherwise(equal / used)
