"""Positions of rows in a total order, and work tables in the shared folder.

Spark's window functions without a partition move a whole table into one
task. Here the rows are sorted by range, written once, and only one small row
per partition meets in the step that adds up what came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergwire.session import new_work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Later steps then start from files that survive the loss of an executor.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def numbered(frame: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add each row's 0-based position (long) in the given order."""
    shift = 33  # monotonically_increasing_id keeps the partition above this bit
    rows = stored(
        frame.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered"
    ).withColumn("_part", F.shiftright("_at", shift))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    return rows.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_before") + F.col("_at") - F.shiftleft("_part", shift)
    ).drop("_at", "_part", "_before")
