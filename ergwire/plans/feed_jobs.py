"""Jobs over the landed feed polls, article pages and feed catalog.

Each job takes ``(spark, base_dir)`` and returns a lazy DataFrame. The
run time of the documented ingest, 2024-03-31 00:00 UTC, is the default
``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergwire.operators import feeds as fo
from ergwire.operators import membership
from ergwire.plans import ingest, maintenance, reports
from ergwire.session import checkpoint_root, new_work_dir, use_utc
from ergwire.sources import feeds as fd
from ergwire.sources import fetch
from ergwire.sources import pages as pg
from ergwire.sources import tables

AS_OF = dt.datetime(2024, 3, 31)
HEALTH_GROUP = "Major Wires"


def polls(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.spread(tables.read_feed_polls(spark, base_dir))


def page_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.spread(tables.read_article_pages(spark, base_dir))


def feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_feeds(spark, base_dir)


# ---------------------------------------------------------------- catalog and entries


def feed_catalog(spark, base_dir, group: str = fo.ALL_GROUPS):
    return fo.feed_catalog(feeds(spark, base_dir), group)


def feed_catalog_group(spark, base_dir):
    return fo.feed_catalog(feeds(spark, base_dir), HEALTH_GROUP)


def feed_entries(spark, base_dir):
    return fd.feed_entries(polls(spark, base_dir))


def source_name(spark, base_dir):
    return fd.poll_sources(polls(spark, base_dir))


def per_feed_limit(spark, base_dir):
    return fo.per_feed_limit(polls(spark, base_dir)).select("poll_id", "entry_pos", "url")


def entry_timestamp(spark, base_dir):
    entries = fd.feed_entries(polls(spark, base_dir))
    return fd.entry_timestamp(entries, fo.ts_literal(AS_OF)).select(
        "poll_id", "entry_pos", "published_at", "time_from"
    )


def drop_null_keys(spark, base_dir):
    return fo.drop_null_keys(fo.per_feed_limit(polls(spark, base_dir))).select(
        "poll_id", "entry_pos", "url", "source"
    )


def _deduped(spark, base_dir):
    return fo.dedupe_urls(fo.drop_null_keys(fo.per_feed_limit(polls(spark, base_dir))))


def dedupe_urls(spark, base_dir):
    return _deduped(spark, base_dir).select(
        "url", "poll_id", "entry_pos", "feed_id", "fetched_at", "source", "title"
    )


def dedupe_stats(spark, base_dir):
    return fo.dedupe_stats(fo.per_feed_limit(polls(spark, base_dir)))


def source_counts(spark, base_dir):
    return fo.source_counts(_deduped(spark, base_dir))


def recency_filter(spark, base_dir):
    return fo.recent_candidates(polls(spark, base_dir), AS_OF).select("url", "published_at")


def attach_bodies(spark, base_dir):
    candidates = fo.recent_candidates(polls(spark, base_dir), AS_OF)
    bodies = pg.body_fallback(page_rows(spark, base_dir))
    return fo.attach_bodies(candidates, bodies).select("url", "source", "title", "published_at", "body")


def syndicated_urls(spark, base_dir):
    return fo.syndicated_urls(fo.per_feed_limit(polls(spark, base_dir)))


def approx_distinct_urls(spark, base_dir):
    return fo.approx_distinct_urls(fo.per_feed_limit(polls(spark, base_dir)))


def first_seen_entries(spark, base_dir):
    return fo.first_seen_entries(fo.per_feed_limit(polls(spark, base_dir)))


# ---------------------------------------------------------------- health


def feed_health(spark, base_dir):
    return fo.feed_health(feeds(spark, base_dir), polls(spark, base_dir)).select(
        "feed_id", "feed_url", "status_code", "ok", "latency_ms", "entries", "last_title",
        "last_published_utc", "parse_ok", "error",
    )


def feed_health_order(spark, base_dir):
    health = fo.feed_health(feeds(spark, base_dir), polls(spark, base_dir))
    return fo.feed_health_order(health).select("feed_id", "rank", "ok", "latency_ms")


def feed_health_summary(spark, base_dir):
    return fo.feed_health_summary(fo.feed_health(feeds(spark, base_dir), polls(spark, base_dir)))


def top_feeds(spark, base_dir):
    return fo.top_feeds(fo.feed_health(feeds(spark, base_dir), polls(spark, base_dir)))


def feed_health_report(spark, base_dir, group: str = fo.ALL_GROUPS):
    page = reports.feed_health_page(
        feeds(spark, base_dir), polls(spark, base_dir), group, export_dir=new_work_dir(spark, "feed-health-csv")
    )
    return page.rows


def feed_health_report_group(spark, base_dir):
    return feed_health_report(spark, base_dir, HEALTH_GROUP)


def feed_uptime_daily(spark, base_dir):
    return fo.feed_uptime_daily(polls(spark, base_dir))


def feed_freshness(spark, base_dir):
    return fo.feed_freshness(polls(spark, base_dir), AS_OF)


def approx_latency_quantiles(spark, base_dir):
    return fo.approx_latency_quantiles(polls(spark, base_dir))


# ---------------------------------------------------------------- pages


def article_text(spark, base_dir):
    return pg.article_text(page_rows(spark, base_dir))


def body_fallback(spark, base_dir):
    return pg.body_fallback(page_rows(spark, base_dir)).select("url", "body", "body_origin")


def body_origin_counts(spark, base_dir):
    return pg.body_origin_counts(pg.body_fallback(page_rows(spark, base_dir)))


def page_fetch_outcomes(spark, base_dir):
    return fo.page_fetch_outcomes(page_rows(spark, base_dir))


def new_urls(spark, base_dir):
    checkpoint_root(spark)
    candidates = _deduped(spark, base_dir).select("url").checkpoint()
    stored = tables.read_articles_stored(spark, tables.table_path(base_dir, "articles"))
    if stored is None:
        return candidates
    return membership.unknown(candidates, stored)


def page_fetch_queue(spark, base_dir):
    """Pages to fetch next: recent, not stored, without a readable text and tried less than three times."""
    candidates = fo.recent_candidates(polls(spark, base_dir), AS_OF).select("url", "published_at")
    stored = tables.read_table(spark, base_dir, "articles")
    return maintenance.page_fetch_queue(candidates, page_rows(spark, base_dir), stored)


def feed_yield(spark, base_dir):
    """Where the urls that each feed lists drop out on their way to the store."""
    stored = tables.read_table(spark, base_dir, "articles")
    return maintenance.feed_yield(polls(spark, base_dir), page_rows(spark, base_dir), stored)


def conform_articles(spark, base_dir):
    candidates = fo.recent_candidates(polls(spark, base_dir), AS_OF)
    attached = fo.attach_bodies(candidates, pg.body_fallback(page_rows(spark, base_dir)))
    return ingest.conform_articles(attached, AS_OF)


def fetch_urls(spark, base_dir):
    """Fetch every catalog feed URL once; failures are rows with a 'request: ' error.

    The responses are written and read back, so using the result does not fetch again.
    """
    catalog = feeds(spark, base_dir).select(F.col("feed_url").alias("url"))
    landed = new_work_dir(spark, "responses")
    fetch.fetch_urls(catalog).write.parquet(landed)
    return spark.read.parquet(landed)
