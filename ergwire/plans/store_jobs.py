"""Jobs that change a stored article table: appends, in-place updates, exports.

The given data folder is read-only, so each job first copies its
article table into a new store under the shared checkpoint folder and
applies the change there. In production the same library calls run
against the live store path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergwire import schemas
from ergwire.functions import text as tx
from ergwire.operators import articles as ao
from ergwire.operators import enrich
from ergwire.operators import feeds as fo
from ergwire.plans import ingest, maintenance
from ergwire.session import new_work_dir, use_utc
from ergwire.sources import pages as pg
from ergwire.sources import sinks, tables
from ergwire.sources.store import ArticleStore

AS_OF = dt.datetime(2024, 3, 31)


def working_store(spark: SparkSession, base_dir: str) -> ArticleStore:
    """A writable copy of the folder's article table."""
    use_utc(spark)
    stored = tables.read_articles_stored(spark, tables.table_path(base_dir, "articles"))
    if stored is None:
        stored = spark.createDataFrame([], schemas.ARTICLES_STORED)
    return ArticleStore.create_from(spark, new_work_dir(spark, "article-store"), stored)


def references(spark: SparkSession, base_dir: str) -> ingest.References:
    return ingest.References(
        relevance_terms=tables.read_reference(spark, base_dir, "relevance_terms"),
        lexicon=tables.read_reference(spark, base_dir, "lexicon"),
        gazetteer=tables.read_reference(spark, base_dir, "gazetteer"),
    )


def append_articles(spark, base_dir):
    store = working_store(spark, base_dir)
    polls = tables.read_feed_polls(spark, base_dir)
    pages = tables.read_article_pages(spark, base_dir)
    candidates = fo.recent_candidates(polls, AS_OF)
    attached = fo.attach_bodies(candidates, pg.body_fallback(pages))
    conformed = ingest.conform_articles(attached, AS_OF, store.max_id())
    result = ingest.append_articles(store, conformed)
    return result.rows.select("url", "source", "title", "published_at")


def _ingest(spark, base_dir, profile):
    store = working_store(spark, base_dir)
    result = ingest.ingest_articles(
        store,
        tables.spread(tables.read_feed_polls(spark, base_dir)),
        tables.spread(tables.read_article_pages(spark, base_dir)),
        references(spark, base_dir),
        AS_OF,
        profile,
    )
    return result.rows


def ingest_articles(spark, base_dir):
    return _ingest(spark, base_dir, "topics")


def ingest_articles_broad(spark, base_dir):
    return _ingest(spark, base_dir, "broad")


def add_content_column(spark, base_dir):
    store = working_store(spark, base_dir)
    store.add_content_column()
    return store.read().select("id", "content")


def rescore_sentiment_backfill(spark, base_dir):
    """Fill NULL or NaN sentiment with the lexicon polarity of the body, in place."""
    store = working_store(spark, base_dir)
    scored = enrich.with_sentiment(store.read(), tx.article_body(), tables.read_reference(spark, base_dir, "lexicon"))
    missing = ao.clean_score(F.col("sentiment")).isNull()
    updated = scored.withColumn("_missing", missing).withColumn(
        "sentiment", F.when(F.col("_missing"), F.col("polarity")).otherwise(F.col("sentiment"))
    ).withColumn("rescored", F.col("_missing") & F.col("sentiment").isNotNull())
    fixed = store.rewrite(updated)
    return fixed.select("id", "sentiment", "rescored")


def backfill_topic_tags(spark, base_dir):
    """Store each row's dictionary topics as a JSON array in ``topics``, in place."""
    store = working_store(spark, base_dir)
    keywords = tables.read_reference(spark, base_dir, "topic_keywords")
    tagged = enrich.with_topics(store.read(), tx.article_body(), keywords, "found")
    store.rewrite(tagged.withColumn("topics", F.to_json("found")).drop("found"))
    return store.read().select("id", "topics")


def backfill_article_bodies(spark, base_dir):
    """Give stored articles without a body the text of their landed page, in place."""
    refs = references(spark, base_dir)
    return maintenance.backfill_bodies(
        working_store(spark, base_dir), tables.read_article_pages(spark, base_dir), refs.lexicon, refs.gazetteer
    )


def rebuild_article_store(spark, base_dir):
    """Publish a clean article table with one row per url beside its surplus copies."""
    use_utc(spark)
    stored = tables.read_articles_stored(spark, tables.table_path(base_dir, "articles"))
    return maintenance.rebuild_articles(spark, stored, new_work_dir(spark, "article-releases"))


CSV_READ_SCHEMA = (
    "id bigint, source string, title string, url string, authors string, published_at string, "
    "text string, sentiment string, entities string, topics string, created_at string, content string"
)


def export_articles_csv(spark, base_dir):
    use_utc(spark)
    stored = tables.read_articles_stored(spark, tables.table_path(base_dir, "articles"))
    folder = sinks.write_csv(stored.select(*schemas.ARTICLE_COLUMNS), new_work_dir(spark, "articles-csv"))
    back = sinks.read_csv(spark, folder, CSV_READ_SCHEMA)
    return back.select("id", "title", "url", "text", "content")
