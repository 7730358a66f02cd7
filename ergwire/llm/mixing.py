"""Mix sources to target weights by systematic sampling.

Each source gets a share of the words by its weight, at most ``max_repeat``
times what it has; what a source cannot take is shared again by weight among
the others. Within a source every document has the same expected number of
copies. Laid end to end these expectations form a line; after one random
offset per source, a document is emitted once for each whole number that its
stretch of the line crosses. Documents lie on the line in the order of their
size, so the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergwire.llm.numbering import numbered

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeat: float) -> DataFrame:
    """One row per source: its words, rows and target words.

    Sources in code point order, null last, take the weights in turn. The
    sources that reach their limit are the first ones by limit per weight,
    so one pass over the sorted sources finds them.
    """
    order = F.col("source").asc_nulls_last()
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), order)
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(Window.orderBy(order)) - 1) % len(weights)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    left_words = F.col("_all") - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    left_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)
    full_words = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything), F.lit(0.0))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(listed, turn.cast("int") + 1))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("_all", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_full", F.col("_limit") * left_weight <= left_words * F.col("_weight"))
        .withColumn(
            "target",
            F.when(F.col("_full"), F.col("_limit"))
            .otherwise((F.col("_all") - full_words) * F.col("_weight") / open_weight),
        )
        .select("source", "source_size", "target")
    )


def copies_to_take(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: float = 3, seed: int = 7
) -> DataFrame:
    """How often to take each document of ``sizes`` (doc_id, source, size).

    Returns one row per distinct document with source_size, target and
    copies. Rows that agree in all three columns count as one document that
    stands there several times: each of them is taken equally often. A source
    without words has the target 0 and is not taken. An empty table gives an
    empty result.
    """
    distinct = sizes.select("doc_id", "source", "size").distinct()
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    line = numbered(distinct, order)
    first = line.groupBy("source").agg(F.min("position").alias("_first"))
    per_source = (
        source_targets(sizes, weights, max_repeat).alias("t")
        .join(first.alias("f"), F.col("t.source").eqNullSafe(F.col("f.source")))
        .select("t.*", "_first")
    )
    span = 1 << 52
    offset = F.pmod(F.xxhash64("t.source", F.lit(seed)), F.lit(span)) / F.lit(float(span))
    expected = F.when(
        F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeat)))
    ).otherwise(0.0)
    place = F.col("position") - F.col("_first")
    return (
        line.alias("d")
        .join(per_source.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .withColumn("copies", F.floor((place + 1) * expected + offset) - F.floor(place * expected + offset))
        .select("d.doc_id", "d.source", "d.size", "source_size", "target", "copies")
    )


def _size() -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _with_copies(rows: DataFrame, settings: dict) -> DataFrame:
    """Join each row with the number of its copies; rows have doc_id, source and _size."""
    copies = copies_to_take(rows.select("doc_id", "source", F.col("_size").alias("size")), **settings)
    same = (
        F.col("r.doc_id").eqNullSafe(F.col("c.doc_id"))
        & F.col("r.source").eqNullSafe(F.col("c.source"))
        & (F.col("r._size") == F.col("c.size"))
    )
    return rows.alias("r").join(copies.alias("c"), same)


def mix_report(documents: DataFrame, **settings) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken."""
    sizes = documents.select("doc_id", "source", _size().alias("_size"))
    return _with_copies(sizes, settings).select(
        "c.doc_id", "c.size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "c.source", "copies",
    )


def mix(documents: DataFrame, **settings) -> DataFrame:
    """The mixed documents: each row of ``documents`` as often as it is taken."""
    rows = _with_copies(documents.withColumn("_size", _size()), settings)
    taken = rows.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*[F.col(f"r.`{name}`") for name in documents.columns])
