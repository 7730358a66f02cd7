"""Composite reports: the dashboard, the entity page and the feed-health page.

Each report is one filtered DataFrame feeding several derived frames.
The derived frames stay lazy except where the page itself needs a value
(default sources and dates, the empty-series check) or writes a file
(the CSV export).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergwire.operators import articles as ao
from ergwire.operators import entities as eo
from ergwire.operators import feeds as fo
from ergwire.sources import sinks


@dataclass
class Dashboard:
    rows: DataFrame
    kpis: DataFrame
    latest: DataFrame
    daily_sentiment: DataFrame
    daily_volume: DataFrame
    title_terms: DataFrame
    csv_path: str | None = None
    sources: list[str] = field(default_factory=list)
    start: dt.date | None = None
    end: dt.date | None = None


def default_source_list(articles: DataFrame) -> list[str]:
    """The first five sources in code-point order (five short strings)."""
    return [r.source for r in ao.default_sources(articles).collect()]


def sentiment_series(filtered: DataFrame) -> DataFrame:
    """Daily sentiment; if no date has a score but rows exist, each date with a NULL mean."""
    daily = ao.daily_sentiment(filtered)
    if daily.isEmpty():
        return ao.daily_volume(filtered).select("date", F.lit(None).cast("double").alias("sentiment"))
    return daily


def dashboard(
    articles: DataFrame,
    sources: list[str] | None = None,
    topics: list[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    export_dir: str | None = None,
) -> Dashboard:
    """Filter typed articles by source, title topic and UTC date, then derive the page.

    ``sources=None`` means the five default sources and ``[]`` all of
    them; ``topics`` empty or None keeps every title; missing dates
    default to the table's date bounds. ``start`` after ``end`` raises.
    The CSV holds the columns of ``articles``, or the fields of its struct
    column ``stored`` where it has one, so that values leave as they are stored.
    """
    if start is not None and end is not None and start > end:
        raise ValueError(f"start {start} is after end {end}")
    if sources is None:
        sources = default_source_list(articles)
    if start is None or end is None:
        bounds = ao.date_bounds(articles).first()
        start = start or bounds.min_date
        end = end or bounds.max_date
    filtered = ao.source_filter(articles, sources)
    filtered = ao.topic_filter(filtered, topics)
    if start is None or end is None:
        filtered = filtered.where(F.lit(False))
    else:
        filtered = ao.date_range_filter(filtered, start, end)
    rows = filtered.select(
        "id", F.col("published_at").alias("published_utc"), "source", "title", "url", "sentiment"
    )
    csv_path = None
    if export_dir is not None:
        csv_path = sinks.write_csv(filtered.select("stored.*") if "stored" in filtered.columns else filtered, export_dir)
    return Dashboard(
        rows=rows,
        kpis=ao.kpis(filtered),
        latest=ao.latest_articles(filtered),
        daily_sentiment=sentiment_series(filtered),
        daily_volume=ao.daily_volume(filtered),
        title_terms=ao.title_terms(filtered),
        csv_path=csv_path,
        sources=sources,
        start=start,
        end=end,
    )


@dataclass
class EntityPage:
    top: DataFrame
    search: DataFrame


def entity_page(stored: DataFrame, query: str = "") -> EntityPage:
    return EntityPage(top=eo.top_entities(stored), search=eo.entity_search(stored, query))


@dataclass
class FeedHealthPage:
    rows: DataFrame
    summary: DataFrame
    top: DataFrame
    csv_path: str | None


def feed_health_page(
    feeds: DataFrame,
    polls: DataFrame,
    group: str = fo.ALL_GROUPS,
    limit: int = fo.HEALTH_LIMIT,
    export_dir: str | None = None,
) -> FeedHealthPage:
    chosen = fo.feed_catalog(feeds, group).select("feed_id", "feed_group", "feed_url")
    health = fo.feed_health(chosen, polls, limit)
    ranked = fo.feed_health_order(health).select(
        "feed_id", "rank", "feed_url", "status_code", "ok", "latency_ms", "entries", "last_title",
        "last_published_utc", "error",
    )
    csv_path = sinks.write_csv(ranked.orderBy("rank"), export_dir) if export_dir is not None else None
    return FeedHealthPage(
        rows=ranked, summary=fo.feed_health_summary(health), top=fo.top_feeds(health), csv_path=csv_path
    )
