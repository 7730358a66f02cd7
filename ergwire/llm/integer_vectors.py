"""Embeddings as vectors of integers, so that sums over any number of rows are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components become multiples of this fraction.
STEPS = 1024
#: Components must be smaller than this, or the squares of their integers could overflow.
LARGEST = 2**15


def integer_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The usable rows with ``column`` as floor(1024 * x), and how many components they have.

    Leaves out rows whose vector is null or empty, holds a null or a value that
    is not finite, or is not as long as most vectors. A component of 32768 or
    more, or of -32768 or less, ends the job with an error.
    """
    value = F.col(column)
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & (F.size(value) > 0)
    rows = vectors.where(F.coalesce(fine, F.lit(False)))
    common = rows.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return rows.withColumn(column, F.lit(None).cast("array<long>")), 0
    too_large = F.raise_error(F.lit(f"a component of {column} is {LARGEST} or larger")).cast("long")
    whole = F.transform(
        value, lambda x: F.when(F.abs(x) >= LARGEST, too_large).otherwise(F.floor(x.cast("double") * STEPS))
    )
    return rows.where(F.size(value) == common["size"]).withColumn(column, whole), common["size"]


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of equally long arrays without nulls as a matrix, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
