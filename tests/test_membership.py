"""New urls are told apart from stored ones exactly, and mostly without a shuffle."""

from pyspark.sql import functions as F

from ergwire.operators import membership


def test_unknown_equals_an_anti_join(spark):
    known = spark.range(0, 40_000, 2).select(F.concat(F.lit("u"), "id").alias("url")).union(
        spark.createDataFrame([("",), (None,), ("u2",)], "url string")
    )
    rows = spark.range(30_000).select(F.concat(F.lit("u"), "id").alias("url"), F.col("id").alias("_page")).union(
        spark.createDataFrame([("", 1), (None, 2), (None, 2), ("new", 3), ("new", 3)], "url string, p long")
    )
    found = membership.unknown(rows, known)
    assert found.columns == ["url", "_page"]
    assert found.exceptAll(rows.join(known, "url", "left_anti")).isEmpty()
    assert found.count() == rows.join(known, "url", "left_anti").count() == 15_000 + 4
    marked = membership._marked(rows, known, "url").where("marked").select("row.url")
    assert marked.join(known, "url", "left_anti").count() < 0.2 * 15_000


def test_nothing_known(spark):
    rows = spark.createDataFrame([("a",), (None,)], "url string")
    assert membership.unknown(rows, rows.limit(0)).count() == 2
