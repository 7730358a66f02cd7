"""Nearest neighbours with randomly rotated one-bit codes.

Every vector, taken from the centre of the data, scaled to length one and
rotated at random, is stored as the signs of its components and two numbers:
its distance from the centre and how well the signs point its way. From these
follow an estimate of the distance to a query and a bound on its error. Only
vectors that may still be among the nearest within that bound are measured
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ergwire.llm.exchange import packed, small_batches, unpacked
from ergwire.llm.numbering import stored

#: Queries that a task compares with its vectors at once.
QUERY_BLOCK = 4_096
#: Rows whose distances to a block of queries are estimated together.
_ROWS = 2_048
#: Width of the error bound in standard deviations.
CERTAINTY = 4.0


def _rotation(size: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the rows that can be compared.

    Leaves out vectors that are null, empty or zero, or that hold a null or a
    value that is not finite.
    """
    fine = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(fine)


def _arrays(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column("embedding")
    values = column.flatten().to_numpy(zero_copy_only=False)
    return batch.column("vec_id").to_numpy(), values.reshape(-1, size)


def encode(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance from the centre, and product of code and direction."""
    away = vectors - centre
    length = np.sqrt((away**2).sum(axis=1))
    turned = away @ rotation.T / np.maximum(length, 1e-300)[:, None]
    fit = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, fit


def _nearest(distance: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k nearest rows of each query, smaller ids first at a tie."""
    order = np.lexsort((ids, distance, query))
    groups = query[order]
    rank = np.arange(len(order)) - np.searchsorted(groups, groups)
    return order[rank < k]


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, seed: int = 11) -> DataFrame:
    """The k nearest other vectors of each query by Euclidean distance.

    Both frames have vec_id and embedding. Vectors of another length than most
    are left out. Returns query_id, rank from 1, vec_id and score, the distance in double precision. A vector is never its
    own neighbour; copies of it under other ids are. Ties go to the smaller
    vec_id. With fewer than k candidates, all of them are returned.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if common is None:
        return empty
    size = common["size"]
    rows = rows.where(F.size("embedding") == size)
    # The centre only has to be near the data: a bounded sample will do.
    sample = np.array([r["embedding"] for r in rows.orderBy(F.xxhash64("vec_id")).limit(2_000).collect()])
    centre, rotation = sample.mean(axis=0), _rotation(size, seed)
    asked = usable(queries).where(F.size("embedding") == size)
    small_batches(spark)
    # Each task reads one part of the vectors and one part of the blocks, so neither passes through the driver.
    pairs = rows.mapInArrow(_packer(size), "vectors binary").hint("shuffle_replicate_nl").crossJoin(_blocks(asked, size))
    shared = spark.sparkContext.broadcast((centre, rotation))
    every = pairs.mapInArrow(_searcher(shared, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _packer(size: int):
    """A function that makes one row of each batch of vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = _arrays(batch, size)
            yield pa.RecordBatch.from_arrays([pa.array([packed(ids, vectors)], pa.binary())], names=["vectors"])

    return pack


def _blocks(queries: DataFrame, size: int) -> DataFrame:
    """Blocks of about ``QUERY_BLOCK`` queries, one row each, in the shared work folder."""

    def pack(table: pa.Table) -> pa.Table:
        body = packed(*_arrays(table.combine_chunks().to_batches()[0], size))
        return pa.table([table["block"].slice(0, 1), pa.array([body], pa.binary())], names=["block", "queries"])

    number = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("long"))
    return stored(dealt.groupBy("block").applyInArrow(pack, "block long, queries binary"), "query-blocks")


class _Nearest:
    """The nearest rows seen so far for each query of a block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, rotation: np.ndarray, k: int):
        self.query_ids, self.queries, self.centre, self.rotation, self.k = query_ids, queries, centre, rotation, k
        away = queries - centre
        self.query_length = np.sqrt((away**2).sum(axis=1))
        self.turned = (away @ rotation.T / np.maximum(self.query_length, 1e-300)[:, None]).astype(np.float32)
        self.best_q, self.best_id, self.best_d = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.limit = np.full(len(queries), np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        size, k, query_length = vectors.shape[1], self.k, self.query_length
        codes, length, fit = encode(vectors, self.centre, self.rotation)
        signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(size)
        fit = np.maximum(fit, 1e-9)
        cosine = (self.turned @ signs.T) / fit
        doubt = CERTAINTY * np.sqrt(np.maximum(1 - fit**2, 0) / fit**2 / max(size - 1, 1))
        scale = 2 * query_length[:, None] * length
        middle = query_length[:, None] ** 2 + length**2 - scale * cosine
        low = middle - scale * doubt - 1e-6 * (scale + 1)
        other = ids != self.query_ids[:, None]
        if len(ids) > k:
            high = np.where(other, middle + scale * doubt, np.inf)
            self.limit = np.minimum(self.limit, np.partition(high, k - 1, axis=1)[:, k - 1] + 1e-6)
        query, row = np.nonzero(other & (low <= self.limit[:, None]))
        exact = np.empty(len(query))
        for at in range(0, len(query), 100_000):
            part = slice(at, at + 100_000)
            exact[part] = np.sqrt(((vectors[row[part]] - self.queries[query[part]]) ** 2).sum(axis=1))
        best_q, best_id = np.append(self.best_q, query), np.append(self.best_id, ids[row])
        best_d = np.append(self.best_d, exact)
        keep = _nearest(best_d, best_id, best_q, k)
        self.best_q, self.best_id, self.best_d = best_q[keep], best_id[keep], best_d[keep]
        full = np.flatnonzero(np.bincount(self.best_q, minlength=len(self.queries)) == k)
        worst = np.full(len(self.queries), -np.inf)
        np.maximum.at(worst, self.best_q, self.best_d)
        self.limit[full] = np.minimum(self.limit[full], worst[full] ** 2 * (1 + 1e-9))


def _searcher(shared, k: int):
    """A function that finds the k nearest rows of its partition for each query of its blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, rotation = shared.value
        found: dict[int, _Nearest] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                body, block, queries = [column[row].as_py() for column in batch.columns]
                if block not in found:
                    query_ids, values = unpacked(queries, np.int64, np.float64)
                    found[block] = _Nearest(query_ids, values.reshape(-1, len(centre)), centre, rotation, k)
                ids, vectors = unpacked(body, np.int64, np.float64)
                vectors = vectors.reshape(-1, len(centre))
                for first in range(0, len(ids), _ROWS):
                    found[block].add(ids[first : first + _ROWS], vectors[first : first + _ROWS])
        for near in found.values():
            yield pa.RecordBatch.from_arrays(
                [pa.array(near.query_ids[near.best_q]), pa.array(near.best_id), pa.array(near.best_d)],
                names=["query_id", "vec_id", "score"],
            )

    return run
