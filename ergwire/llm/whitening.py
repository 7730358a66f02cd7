"""Turn embeddings so that their components are uncorrelated and equally spread.

The covariance comes from exact integer cross-products. Components are shifted
to start at zero and packed by binary digit: one bit for each row, 64 rows to a
word. The cross-product of two components is then a weighted sum of the number
of rows in which one digit of the first and one of the second are both set.
Sums are centred as integers, and only the covariance itself is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ergwire.llm.exchange import small_batches
from ergwire.llm.integer_vectors import as_matrix, integer_vectors
from ergwire.llm.numbering import stored

#: Rows whose digits are packed together, a multiple of 64.
BLOCK_ROWS = 1 << 14
#: Directions whose variance is a smaller share of the largest one carry only rounding errors.
LEAST_VARIANCE = 1e-12


def digit_planes(values: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Binary digits of each column, lowest first, with 64 rows to a word.

    ``values`` holds integers from zero up to 2 ** digits of their column.
    """
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    padded[: len(values)] = values
    column = np.repeat(np.arange(len(digits)), digits)
    digit = np.arange(len(column)) - np.repeat(np.cumsum(digits) - digits, digits)
    planes = np.empty((len(column), len(padded) // 64), np.uint64)
    for at, (which, shift) in enumerate(zip(column.tolist(), digit.tolist(), strict=True)):
        planes[at] = np.packbits((padded[:, which] >> shift & 1).astype(np.uint8)).view(np.uint64)
    return planes


def shared_bits(planes: np.ndarray) -> np.ndarray:
    """How many rows have both bits set, for each pair of planes."""
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for at, plane in enumerate(planes):
        counts[at, at:] = np.bitwise_count(planes[at:] & plane).sum(axis=1, dtype=np.int64)
    return np.maximum(counts, counts.T)


def weighted(counts: np.ndarray, digits: np.ndarray) -> list[list[int]]:
    """Cross-products of the columns from the shared bits of their digits."""
    ends = np.cumsum(digits).tolist()
    spans = [slice(end - size, end) for end, size in zip(ends, digits.tolist(), strict=True)]
    weights = [np.array([1 << k for k in range(size)], object) for size in digits.tolist()]
    return [
        [int(weights[a] @ counts[spans[a], spans[b]].astype(object) @ weights[b]) if digits[a] and digits[b] else 0
         for b in range(a + 1)]
        for a in range(len(digits))
    ]


@dataclass
class Whitening:
    """Sums over all vectors, and the directions of greatest variance with their variances."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Share of the variance of all components that each direction holds."""
        return (self.variances / self.total_variance).tolist()


def _totals(rows: DataFrame, size: int) -> tuple[int, list[int], np.ndarray, np.ndarray]:
    """Number of rows, and the sum, least and greatest value of each component."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = as_matrix(batch.column("x"), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(size)), pa.array(np.full(size, len(values))), pa.array(values.sum(axis=0)),
                     pa.array(values.min(axis=0)), pa.array(values.max(axis=0))],
                    names=["at", "n", "total", "least", "greatest"],
                )

    found = rows.mapInArrow(add_up, "at long, n long, total long, least long, greatest long").groupBy("at").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ).orderBy("at").collect()
    return (
        found[0]["n"], [int(row["total"]) for row in found],
        np.array([row["least"] for row in found]), np.array([row["greatest"] for row in found]),
    )


def _cross_products(rows: DataFrame, least: np.ndarray, digits: np.ndarray) -> list[list[int]]:
    """Exact sums of products of each pair of components, counted from ``least``; the lower triangle."""
    size = len(least)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        waiting, held = [], 0
        for batch in batches:
            values = as_matrix(batch.column("x"), size) - least
            waiting, held = [*waiting, values], held + len(values)
            if held >= BLOCK_ROWS:
                joined = np.concatenate(waiting)
                whole = held // BLOCK_ROWS * BLOCK_ROWS
                yield from np.split(joined[:whole], whole // BLOCK_ROWS)
                waiting, held = [joined[whole:]], held - whole
        if held:
            yield np.concatenate(waiting)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((int(digits.sum()),) * 2, np.int64)
        for block in blocks(batches):
            counts += shared_bits(digit_planes(block, digits))
        if counts.any():
            products = weighted(counts, digits)
            a, b = np.tril_indices(size)
            exact = [Decimal(x) for line in products for x in line]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(exact, pa.decimal128(38, 0))],
                names=["a", "b", "product"],
            )

    products = [[0] * (a + 1) for a in range(size)]
    # One number for each pair of components, whatever the size of the table.
    found = rows.mapInArrow(add_up, "a int, b int, product decimal(38,0)").groupBy("a", "b").agg(F.sum("product").alias("product"))
    for row in found.collect():
        products[row["a"]][row["b"]] = int(row["product"])
    return products


def fit(rows: DataFrame, size: int, keep: int) -> Whitening:
    """Learn from all rows of ``x``, integer vectors of ``size`` components."""
    n, sums, least, greatest = _totals(rows, size)
    digits = np.array([int(x).bit_length() for x in greatest - least])
    products = _cross_products(rows, least, digits)
    above = [total - n * int(low) for total, low in zip(sums, least, strict=True)]
    covariance = np.zeros((size, size))
    for a in range(size):
        for b in range(a + 1):
            covariance[a, b] = covariance[b, a] = (n * products[a][b] - above[a] * above[b]) / (n * n)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:keep]
    order = order[variances[order] > max(variances[-1], 0) * LEAST_VARIANCE]
    directions = directions[:, order]
    # The sign is free; the largest entry of each direction is positive.
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(order))])
    return Whitening(n, sums, directions, variances[order], float(np.trace(covariance)))


def _apply(rows: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and the whitened components (array) of each row."""
    size = len(model.sums)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch.column("x"), size)
            reach = max(int(np.abs(values).max(initial=0)) * model.n, *map(abs, model.sums)) * 2
            kind = np.int64 if reach * reach * size < 2**63 else object
            away = values.astype(kind) * model.n - np.array(model.sums, kind)
            deviation = [Decimal(int(x)) for x in (away * away).sum(axis=1)]
            white = (away / model.n).astype(np.float64) @ model.directions / np.sqrt(model.variances)
            width = white.shape[1]
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * width, pa.array(white.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)), lists],
                names=["vec_id", "deviation", "white"],
            )

    schema = rows.select("vec_id").schema.add("deviation", "decimal(38,0)").add("white", ArrayType(DoubleType()))
    return rows.mapInArrow(turn, schema)


def _identity_error(white: DataFrame, count: int) -> float:
    """Largest difference between the covariance of the whitened components and the identity."""
    at = [F.element_at("white", k + 1) for k in range(count)]
    pairs = [(a, b) for a in range(count) for b in range(a + 1)]
    means = [F.avg(x).alias(f"m{k}") for k, x in enumerate(at)]
    found = white.agg(*means, *[F.avg(at[a] * at[b]).alias(f"p{a}_{b}") for a, b in pairs]).first()
    return max((abs(found[f"p{a}_{b}"] - found[f"m{a}"] * found[f"m{b}"] - (a == b)) for a, b in pairs), default=0.0)


def whiten(vectors: DataFrame, keep: int = 8, shift: int = 100_000) -> DataFrame:
    """The first ``keep`` whitened components of every usable vector, one row each.

    ``vectors`` has vec_id and embedding. Components count as
    floor(1024 * c) + ``shift``; see :func:`integer_vectors` for the rows that
    are left out. All others take part in the fit, repeated ones and those
    without vec_id too. Returns vec_id, component (from 1, by falling variance),
    n (vectors in the fit), deviation (sum over the dimensions of
    (n * x - sum) squared, decimal), whitened, explained (share of the total
    variance) and identity_error, which is measured on the result. Directions
    without variance are left out, so equal vectors or a single one give no rows.
    """
    small_batches(vectors.sparkSession)
    rows, size = integer_vectors(vectors)
    schema = rows.select("vec_id").schema
    for name, kind in (("component", "integer"), ("n", "long"), ("deviation", "decimal(38,0)"), ("whitened", "double"),
                       ("explained", "double"), ("identity_error", "double")):
        schema = schema.add(name, kind)
    empty = vectors.sparkSession.createDataFrame([], schema)
    if not size:
        return empty
    rows = stored(rows.select("vec_id", F.transform("embedding", lambda x: x + shift).alias("x")), "integer-vectors")
    model = fit(rows, size, keep)
    count = len(model.variances)
    if not count:
        return empty
    white = stored(_apply(rows, model), "whitened")
    error = _identity_error(white, count)
    explained = F.array(*[F.lit(x) for x in model.explained])
    return white.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
