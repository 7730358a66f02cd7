"""Jobs over the tables of a data folder, one function of (spark, base_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ergwire.llm import (
    language_id, mixing, ngram_join, packing, phrase_dedup, suffix_dedup, token_files, toxicity, vector_codes, vectors,
    whitening,
)
from ergwire.llm.numbering import stored
from ergwire.llm.tokenization import default_file
from ergwire.session import new_work_dir, use_utc
from ergwire.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def _fold(folds: int) -> Column:
    """The fold of a document, which stays the same when documents are added."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def link_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word sequences."""
    return ngram_join.link_similar(_table(spark, base_dir, "documents"), size=4, similarity=0.85)


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without its strings of 200 bytes that occur elsewhere."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(documents, length=200, with_text=False)


def encode_to_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and describe each document in them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(
        _table(spark, base_dir, "documents"), path, default_file("word_bpe_49k.json"), end_id=2
    )
    return token_files.read_token_files(spark, path)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for toxicity; every fifth one is held out of training."""
    documents = _table(spark, base_dir, "documents")
    model = toxicity.train(documents, _table(spark, base_dir, "labels"), _fold(5) != 0)
    return toxicity.score(documents, model, ["doc_id"]).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_report(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all documents; every fourth one is held out of training."""
    documents = _table(spark, base_dir, "documents")
    model = language_id.train(documents, _fold(4) != 2)
    return language_id.identify(documents, model, ["doc_id"]).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "languages"
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    rows = _table(spark, base_dir, "embeddings")
    return vectors.search(rows, rows.where("vec_id % 100 = 0"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return packing.pack(_table(spark, base_dir, "documents"), default_file("byte_bpe_50k.json"))


def vector_codebook_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with their errors added up by label."""
    codes, books = vector_codes.compress(_table(spark, base_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first eight whitened components of all vectors.

    ``deviation`` is null where it does not fit in a long; ``exact_deviation`` always holds it.
    """
    white = whitening.whiten(_table(spark, base_dir, "embeddings"))
    return white.withColumn("exact_deviation", F.col("deviation")).withColumn(
        "deviation", F.col("deviation").try_cast("long")
    )


def remove_repeated_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one holds too."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    return phrase_dedup.remove_repeated_passages(documents, length=13, with_text=False)
