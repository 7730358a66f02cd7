"""Compress vectors to one byte for each of a few parts.

Every vector is cut into equal parts, and each part is replaced by the number
of the nearest entry of a codebook, which some rounds of averaging fit to the
data. All arithmetic is on integers, so results do not depend on how the rows
are dealt to tasks.

Most distances are never computed. The distances from every part to a few fixed
pivots are stored once. In each round, the distances from the pivots to the
entries give, by the triangle inequality, a lower bound for every pair of part
and entry. Entries are tried in the order of their bounds until no bound is
below the nearest distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ergwire.llm.exchange import small_batches
from ergwire.llm.integer_vectors import as_matrix, integer_vectors
from ergwire.llm.numbering import stored

#: Fixed points of each part position whose distances to all parts are stored.
PIVOTS = 6
#: Parts whose bounds are held at once.
_ROWS = 8_192
#: Roots of squared distances are rounded; bounds are lowered by this share and a bit.
_ROUNDING = 1e-12


def _lengths(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...k,...k->...", differences, differences)


def far_apart(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different entries, each the farthest from those before it."""
    chosen = [0]
    nearest = _lengths(entries - entries[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _lengths(entries - entries[chosen[-1]]))
    return entries[chosen]


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_lengths(parts - pivot) for pivot in pivots], axis=1).astype(np.float64))


def nearest_entries(
    parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each part, and its squared distance; the lower number at a tie."""
    between = pivot_distances(entries, pivots)
    code, best = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for first in range(0, len(parts), _ROWS):
        part = slice(first, first + _ROWS)
        code[part], best[part] = _search(parts[part], to_pivots[part], entries, between)
    return code, best


def _search(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bound = np.zeros((len(entries), len(parts)))
    for pivot in range(between.shape[1]):
        np.maximum(bound, np.abs(between[:, pivot, None] - to_pivots[:, pivot]), out=bound)
    code = bound.argmin(axis=0)
    best = _lengths(parts - entries[code])
    bound[code, np.arange(len(parts))] = np.inf
    reach = np.sqrt(best) * (1 + _ROUNDING) + _ROUNDING
    # Entries with low bounds come first, so that the reach shrinks early and rules out the others.
    for entry in np.argsort(bound.min(axis=1), kind="stable").tolist():
        some = np.flatnonzero(bound[entry] <= reach)
        distance = _lengths(parts[some] - entries[entry])
        nearer = (distance < best[some]) | ((distance == best[some]) & (entry < code[some]))
        some, distance = some[nearer], distance[nearer]
        code[some], best[some] = entry, distance
        reach[some] = np.sqrt(distance) * (1 + _ROUNDING) + _ROUNDING
    return code, best


@dataclass
class Codebooks:
    """For each part position, the entries of its codebook and its pivots."""

    entries: list[np.ndarray]
    pivots: list[np.ndarray]

    def sha256(self) -> str:
        """Of the decimal components of all entries by part, entry and position, joined by commas."""
        numbers = [str(x) for entries in self.entries for x in entries.reshape(-1).tolist()]
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def _positions(size: int, parts: int) -> list[slice]:
    width = -(-size // parts)
    return [slice(k * width, min((k + 1) * width, size)) for k in range(parts) if k * width < size]


def _with_pivot_distances(rows: DataFrame, books: Codebooks, cuts: list[slice], size: int) -> DataFrame:
    """Store the integers of each row with the distances from its parts to the pivots of their positions."""
    schema = rows.select("*").schema.add("to_pivots", ArrayType(DoubleType()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch.column("vector"), size)
            away = np.hstack([pivot_distances(values[:, cut], p) for cut, p in zip(cuts, books.pivots, strict=True)])
            lists = pa.ListArray.from_arrays(np.arange(0, away.size + 1, away.shape[1], dtype=np.int32), away.reshape(-1))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=schema.names)

    return stored(rows.mapInArrow(measure, schema), "pivot-distances")


def _assigned(batch: pa.RecordBatch, books: Codebooks, cuts: list[slice], size: int):
    """Part values, codes and squared distances of a batch, for each part position."""
    if not batch.num_rows:
        return
    values = as_matrix(batch.column("vector"), size)
    away = as_matrix(batch.column("to_pivots"), sum(len(p) for p in books.pivots))
    first = 0
    for cut, entries, pivots in zip(cuts, books.entries, books.pivots, strict=True):
        code, error = nearest_entries(values[:, cut], away[:, first : first + len(pivots)], entries, pivots)
        first += len(pivots)
        yield values[:, cut], code, error


def _averaged(rows: DataFrame, books: Codebooks, cuts: list[slice], size: int) -> Codebooks:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused ones stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(entries), entries.shape[1] + 1), np.int64) for entries in books.entries]
        for batch in batches:
            for total, (values, code, _) in zip(sums, _assigned(batch, books, cuts, size), strict=False):
                order = np.argsort(code, kind="stable")
                used, first = np.unique(code[order], return_index=True)
                total[used, 1:] += np.add.reduceat(values[order], first, axis=0)
                total[:, 0] += np.bincount(code, minlength=len(total))
        for part, total in enumerate(sums):
            entry, at = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), part, np.int32)), pa.array(entry.astype(np.int32)), pa.array(at.astype(np.int32)),
                 pa.array(total[entry, at])], names=["part", "entry", "at", "value"],
            )

    sums = rows.mapInArrow(add_up, "part int, entry int, at int, value long")
    totals = [[[0] * (entries.shape[1] + 1) for _ in entries] for entries in books.entries]
    # One number for each component of the codebooks, whatever the size of the table.
    for row in sums.groupBy("part", "entry", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        totals[row["part"]][row["entry"]][row["at"]] = int(row["value"])
    fresh = [
        np.array([[x // total[0] for x in total[1:]] if total[0] else entry.tolist()
                  for total, entry in zip(part, entries, strict=True)], np.int64)
        for part, entries in zip(totals, books.entries, strict=True)
    ]
    return Codebooks(fresh, books.pivots)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors, and the codebooks that explain them.

    ``vectors`` has vec_id and embedding. Components count as floor(1024 * x);
    see :func:`integer_vectors` for the rows that are left out. The codebooks
    start as the parts of the vectors with the smallest vec_ids, null ids last
    and equal ids by their components. Each of ``rounds`` rounds replaces every
    entry by the mean of the parts nearest to it, rounded down. The last part is
    shorter where the length is no multiple of ``parts``. There can be up to 256
    entries, and fewer if there are fewer vectors.

    Other columns stay, except code and error, which are replaced: ``code`` has
    two hexadecimal digits for each part, ``error`` is the sum of the squared
    distances (long). An empty table gives no rows and empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of one byte can tell 1 to 256 entries apart")
    small_batches(vectors.sparkSession)
    others = [name for name in vectors.columns if name not in ("vec_id", "embedding", "code", "error")]
    rows, size = integer_vectors(vectors)
    rows = rows.select(F.struct("vec_id", *others).alias("row"), F.col("embedding").alias("vector"))
    kept = rows.select("row.*").schema
    if not size:
        return rows.select("row.*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0), Codebooks([], [])
    cuts = _positions(size, parts)
    first = rows.orderBy(F.col("row.vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([row["vector"] for row in first], np.int64)
    begin = [np.ascontiguousarray(start[:, cut]) for cut in cuts]
    books = Codebooks(begin, [far_apart(part, PIVOTS) for part in begin])
    measured = _with_pivot_distances(rows, books, cuts, size)
    for _ in range(rounds):
        books = _averaged(measured, books, cuts, size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_assigned(batch, books, cuts, size))
            if found:
                codes = np.stack([code for _, code, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array([code.tobytes().hex() for code in codes]),
                     pa.array(sum(error for _, _, error in found))], names=["row", "code", "error"],
                )

    schema = measured.select("row").schema.add("code", "string").add("error", "long")
    coded = measured.mapInArrow(encode, schema)
    return coded.select(*[F.col("row")[name].alias(name) for name in kept.names], "code", "error"), books
