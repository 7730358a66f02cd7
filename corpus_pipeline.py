"""From raw documents to packed training sequences.

Each stage gets all documents that the stage before it kept and returns them
in the same columns; the last one returns the places of their tokens.
``python -m corpus_pipeline DATA_FOLDER`` prints the number of sequences.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergwire.llm import mixing, ngram_join, packing, suffix_dedup, toxicity
from ergwire.llm.exchange import among, without
from ergwire.llm.numbering import stored
from ergwire.llm.tokenization import default_file
from ergwire.session import use_utc
from ergwire.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = toxicity.train(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return toxicity.score(docs, model, docs.columns).where("score < 0.5").select(*docs.columns)


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number of each row, and keep one of the rows with equal doc_id and text.

    It is the doc_id, or a number above all of them for rows without a doc_id
    and for further texts under the same doc_id.
    """
    docs = docs.withColumn("_row", F.col("doc_id").cast("long"))
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    above = (docs.agg(F.max("_row")).first()[0] or 0) + 1
    others = among(docs, repeated).unionByName(docs.where("doc_id IS NULL")).dropDuplicates(["doc_id", "text"])
    others = stored(others.withColumn("_row", F.monotonically_increasing_id() + above), "repeated-rows")
    first = others.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("_row").alias("_row"))
    others = others.join(first.select("_row", F.lit(True).alias("_first")), "_row", "left").withColumn(
        "_row", F.when(F.col("_first"), F.col("doc_id").cast("long")).otherwise(F.col("_row"))
    ).drop("_first")
    return without(docs, repeated).where("doc_id IS NOT NULL").unionByName(others)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    rows = _with_row_ids(docs)
    groups = ngram_join.link_similar(rows.select(F.col("_row").alias("doc_id"), "text"), size=5, similarity=0.8)
    copies = stored(groups.where("component_id != doc_id").select(F.col("doc_id").alias("_row")), "near-copies")
    return without(rows, copies, "_row").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere out of the texts."""
    rest = suffix_dedup.remove_repeats(docs, length=200)
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast("long"))
    return rest.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packing.pack(docs, default_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written once."""
    use_utc(spark)
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    print(run(session, sys.argv[1]).select("sequence_id").distinct().count())
