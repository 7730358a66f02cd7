"""Global ranks without funnelling a table through one task.

``row_number()`` over a window with no partition moves every row into a
single partition. For outputs that need a rank over the whole table,
:func:`global_rank` sorts with range partitioning, materializes the sort
once (so both passes below see the same partition boundaries), counts
rows per partition, and adds each partition's offset to the position of
the row inside its partition. Only one small row per partition reaches
the offset step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergwire.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id: partition id in the upper bits


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order`` (which must break all ties)."""
    spark = df.sparkSession
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _PARTITION_SHIFT))
    )
    # Reliable checkpoint: range boundaries are sampled, so the sort must be
    # materialized once before the counts and the ranks are derived from it.
    checkpoint_root(spark)
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col,
        (
            F.col("_offset")
            + (F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT))
            + F.lit(1)
        ).cast("int"),
    )
    return ranked.drop("_mid", "_pid", "_offset")
