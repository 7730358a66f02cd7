"""Readers for the landed and stored tables, each with a declared schema.

Landing areas may hold a row twice (a poll or a page fetch landed again
after a retry). Those copies are identical, so each reader that needs
"counted once" semantics drops them on the landing id; callers that can
first shrink the rows (for example by parsing feed bodies) do so before
the de-duplication to keep the shuffle small.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ergwire import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feeds")


def read_feed_polls(spark: SparkSession, base_dir: str, with_body: bool = True) -> DataFrame:
    """Landed polls, raw: copies of a poll are still present.

    Parse bodies first and de-duplicate the (much smaller) parsed rows;
    use :func:`distinct_polls` when the poll rows themselves are needed.
    """
    polls = read_table(spark, base_dir, "feed_polls")
    return polls if with_body else polls.drop("body")


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll_id (landed copies are identical)."""
    return polls.dropDuplicates(["poll_id"])


def read_article_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "article_pages")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per fetch_id (landed copies are identical)."""
    return pages.dropDuplicates(["fetch_id"])


def read_articles_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored article table at ``path`` as text columns, or None if absent.

    Only a missing path counts as an absent table; any other failure
    (corrupt footer, permission error) propagates.
    """
    try:
        return spark.read.schema(schemas.ARTICLES_STORED).parquet(path)
    except AnalysisException as exc:
        if (exc.getCondition() or "") == "PATH_NOT_FOUND":
            return None
        raise


def read_reference(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A fixed-size reference list: lexicon, gazetteer, topic_keywords, relevance_terms."""
    return read_table(spark, base_dir, name)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer tasks than cores.

    A table stored as one small file with one row group scans in a single
    task, which would run row-heavy parsing and enrichment serially. Large
    tables already scan in many splits and are returned unchanged, so no
    shuffle is added where the input is big.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
