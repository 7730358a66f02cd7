"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergwire.llm.numbering import stored


def components(links: DataFrame) -> DataFrame:
    """One row per linked node: node and root, the smallest node it can reach.

    ``links`` has two columns of integers. In turn, every node connects its
    larger neighbours and then its smaller ones with the smallest node it
    knows. Paths shrink fast that way, and rounds go on until nothing changes.
    """
    a, b = links.columns
    tree = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct(), "links"
    )
    mark = None
    while True:
        both = tree.unionAll(tree.select(F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        # Larger neighbours of each node move to the smallest node it knows.
        larger = tree.select(F.col("root").alias("node"), F.col("node").alias("other")).join(least, "node").select(
            F.col("other").alias("node"), F.col("least").alias("root")
        ).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node")
        tree = stored(
            smaller.select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionAll(smallest.select("node", F.col("least").alias("root")))
            .where("node != root").distinct(),
            "links",
        )
        now = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return tree.unionAll(tree.select("root", "root").distinct())
