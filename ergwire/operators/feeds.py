"""Feed entries to candidate articles, and feed-health reports.

"First copy wins" choices (first listing of a URL, latest poll of a feed)
are written as ``min``/``max`` over a struct whose leading fields are the
ordering keys. Spark aggregates those map-side before the shuffle, so a
URL or feed that holds a third of all rows costs one row per map task,
not one giant sort inside a single window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergwire.functions import times
from ergwire.functions.text import strip_plain
from ergwire.operators.ranking import global_rank
from ergwire.sources import feeds as fd

DEFAULT_PER_FEED = 30
DEFAULT_DAYS = 30
HEALTH_LIMIT = 20
HEALTH_LIMIT_RANGE = (5, 50)
TOP_FEEDS = 20
STALE_AFTER_DAYS = 7
ALL_GROUPS = "All"
PARSE_ERROR = "parse: body is not a well-formed RSS or Atom document"


def ts_literal(value: dt.datetime) -> Column:
    """A UTC timestamp literal (session zone is UTC)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


# ---------------------------------------------------------------- catalog


def feed_catalog(feeds: DataFrame, group: str = ALL_GROUPS) -> DataFrame:
    """Feeds of one group (exact name) or all groups, with 0-based catalog order."""
    chosen = feeds if group == ALL_GROUPS else feeds.where(F.col("feed_group") == group)
    ranked = global_rank(chosen, [F.col("feed_id").asc()], "catalog_pos")
    return ranked.select(
        "feed_id", "feed_group", "feed_url", (F.col("catalog_pos") - 1).cast("int").alias("catalog_pos")
    )


# ---------------------------------------------------------------- entries


def per_feed_limit(polls: DataFrame, n: int = DEFAULT_PER_FEED) -> DataFrame:
    """The first n entries of every parseable poll body, in document order."""
    return fd.feed_entries(polls, limit=n)


def drop_null_keys(entries: DataFrame) -> DataFrame:
    """Entries with both url and source present; '' is a value, not a missing key."""
    return entries.where(F.col("url").isNotNull() & F.col("source").isNotNull())


_FIRST_KEYS = ["fetched_at", "feed_id", "poll_id", "entry_pos"]


def dedupe_urls(entries: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One entry per exact url: the first by fetched_at, feed_id, poll_id, entry_pos."""
    payload = payload or ["source", "title"]
    first = entries.groupBy("url").agg(F.min(F.struct(*_FIRST_KEYS, *payload)).alias("f"))
    return first.select("url", *[F.col(f"f.{c}").alias(c) for c in _FIRST_KEYS + payload])


def dedupe_stats(limited: DataFrame) -> DataFrame:
    """Entries before and after the null drop and URL dedupe."""
    kept = F.when(F.col("url").isNotNull() & F.col("source").isNotNull(), F.col("url"))
    stats = limited.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_distinct(kept).alias("rows_after")
    )
    return stats.select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("removed")
    )


def source_counts(deduped: DataFrame) -> DataFrame:
    return deduped.groupBy("source").agg(F.count(F.lit(1)).alias("entries"))


def recency_filter(deduped: DataFrame, as_of: dt.datetime, days: int = DEFAULT_DAYS) -> DataFrame:
    """Keep entries published at or after as_of minus days; no upper bound."""
    cutoff = ts_literal(as_of - dt.timedelta(days=days))
    return deduped.where(F.col("published_at") >= cutoff)


def timed_entries(polls: DataFrame, as_of: dt.datetime, per_feed: int = DEFAULT_PER_FEED) -> DataFrame:
    """per_feed_limit entries with their UTC publication time (as_of when undated)."""
    return fd.entry_timestamp(per_feed_limit(polls, per_feed), ts_literal(as_of))


def recent_candidates(
    polls: DataFrame, as_of: dt.datetime, days: int = DEFAULT_DAYS, per_feed: int = DEFAULT_PER_FEED
) -> DataFrame:
    """The ingest candidates: capped, null-dropped, deduplicated, then recent.

    The order matters: an old first copy of a URL hides a fresh later copy.
    """
    entries = drop_null_keys(timed_entries(polls, as_of, per_feed))
    deduped = dedupe_urls(entries, ["source", "title", "published_at"])
    return recency_filter(deduped, as_of, days)


def run_candidates(
    polls: DataFrame, days: int = DEFAULT_DAYS, per_feed: int = DEFAULT_PER_FEED
) -> DataFrame:
    """Ingest candidates of several runs at once; ``polls`` carries each run's ``run_as_of``.

    Within a run the rules of :func:`recent_candidates` apply: cap, drop
    NULL keys, keep the first copy of each url, then keep recent entries
    (undated entries take the run's time). Runs are independent here.
    """
    entries = fd.feed_entries(polls, limit=per_feed, keep=("run_as_of",))
    timed = fd.entry_timestamp(entries, F.col("run_as_of"))
    kept = drop_null_keys(timed)
    first = kept.groupBy("run_as_of", "url").agg(
        F.min(F.struct(*_FIRST_KEYS, "source", "title", "published_at")).alias("f")
    )
    flat = first.select(
        "run_as_of", "url", *[F.col(f"f.{c}").alias(c) for c in _FIRST_KEYS + ["source", "title", "published_at"]]
    )
    return flat.where(F.col("published_at") >= F.col("run_as_of") - F.make_dt_interval(F.lit(days)))


def attach_bodies(candidates: DataFrame, bodies: DataFrame) -> DataFrame:
    """Each candidate with the body of its url's page; '' when there is no page."""
    return candidates.join(bodies.select("url", "body"), "url", "left").withColumn(
        "body", F.coalesce(F.col("body"), F.lit(""))
    )


def syndicated_urls(limited: DataFrame) -> DataFrame:
    """URLs (other than '') listed under two or more feeds."""
    per_poll = (
        limited.where(F.col("url") != "")
        .groupBy("url", "feed_id", "poll_id")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    per_feed = per_poll.groupBy("url", "feed_id").agg(
        F.count(F.lit(1)).alias("polls"), F.min("fetched_at").alias("first_seen")
    )
    return (
        per_feed.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("feeds"),
            F.sum("polls").alias("polls"),
            F.min("first_seen").alias("first_seen"),
        )
        .where(F.col("feeds") >= 2)
        .select("url", "feeds", F.col("polls").cast("bigint").alias("polls"), "first_seen")
    )


def approx_distinct_urls(limited: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct urls per feed (HyperLogLog++, relative std. error ``rsd``)."""
    return limited.groupBy("feed_id").agg(
        F.approx_count_distinct("url", rsd).cast("double").alias("urls_estimate")
    )


def first_seen_entries(limited: DataFrame) -> DataFrame:
    """Per url: first fetched_at listing it, that poll's feed, and distinct polls listing it."""
    per_poll = limited.groupBy("url", "poll_id").agg(
        F.min(F.struct("fetched_at", "feed_id")).alias("f")
    )
    return per_poll.groupBy("url").agg(
        F.min(F.struct(F.col("f.fetched_at"), F.col("f.feed_id"), F.col("poll_id"))).alias("first"),
        F.count(F.lit(1)).alias("sightings"),
    ).select(
        "url",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("first.feed_id").alias("first_feed_id"),
        "sightings",
    )


# ---------------------------------------------------------------- poll health


def _good_status(status: Column) -> Column:
    return (status >= 200) & (status <= 399)


def poll_summaries(polls: DataFrame, limit: int = HEALTH_LIMIT) -> DataFrame:
    """One narrow row per landed poll row: status, latency, parse outcome, first entry.

    Bodies are parsed and dropped here, before anything shuffles.
    """
    first = F.try_element_at(F.col("_doc.entries"), F.lit(1))
    first_time = F.coalesce(
        times.feed_time_to_utc(strip_plain(first["published_raw"])),
        times.feed_time_to_utc(strip_plain(first["updated_raw"])),
    )
    parse_ok = F.when(F.col("_body_null"), F.lit(None).cast("boolean")).otherwise(F.col("_doc.kind").isNotNull())
    return (
        polls.select("*", F.col("body").isNull().alias("_body_null"))
        .transform(fd.parsed_polls)
        .select(
            "poll_id", "feed_id", "feed_url", "fetched_at", "landed_at", "status_code", "latency_ms", "error",
            parse_ok.alias("parse_ok"),
            F.least(F.coalesce(F.size(F.col("_doc.entries")), F.lit(0)), F.lit(limit)).cast("int").alias("entries"),
            F.coalesce(F.size(F.col("_doc.entries")), F.lit(0)).alias("all_entries"),
            F.coalesce(strip_plain(first["title"]), F.lit("")).alias("last_title"),
            F.when(first_time.isNotNull(), times.iso_utc_text(first_time)).alias("last_published_utc"),
        )
    )


def feed_health(feeds: DataFrame, polls: DataFrame, limit: int = HEALTH_LIMIT) -> DataFrame:
    """Per catalog feed with a poll of its URL: the latest poll's health."""
    lo, hi = HEALTH_LIMIT_RANGE
    if not lo <= limit <= hi:
        raise ValueError(f"limit must be between {lo} and {hi}")
    summaries = poll_summaries(polls, limit)
    latest = summaries.groupBy("feed_url").agg(
        F.max(
            F.struct(
                "fetched_at", "poll_id", "status_code", "latency_ms", "error", "parse_ok", "entries",
                "last_title", "last_published_utc",
            )
        ).alias("p")
    )
    joined = feeds.join(latest, "feed_url")
    error = F.coalesce(F.col("p.error"), F.lit(""))
    parse_failed = F.col("p.parse_ok") == F.lit(False)
    return joined.select(
        "feed_id",
        "feed_url",
        F.col("p.status_code").alias("status_code"),
        (F.col("p.status_code").isNotNull() & (F.col("p.status_code") < 400)).alias("ok"),
        F.col("p.latency_ms").alias("latency_ms"),
        F.col("p.entries").alias("entries"),
        F.col("p.last_title").alias("last_title"),
        F.col("p.last_published_utc").alias("last_published_utc"),
        F.col("p.parse_ok").alias("parse_ok"),
        F.when(parse_failed & (error == ""), F.lit(PARSE_ERROR))
        .when(parse_failed, F.concat(error, F.lit(" | "), F.lit(PARSE_ERROR)))
        .otherwise(error)
        .alias("error"),
    )


def feed_health_order(health: DataFrame) -> DataFrame:
    """Failed feeds first, then fastest first, then feed_url and feed_id."""
    return global_rank(
        health,
        [F.col("ok").asc(), F.col("latency_ms").asc(), F.col("feed_url").asc(), F.col("feed_id").asc()],
    )


def feed_health_summary(health: DataFrame) -> DataFrame:
    return health.agg(
        F.count_if(F.col("ok")).alias("feeds_ok"),
        F.coalesce(F.avg("latency_ms").cast("bigint"), F.lit(0).cast("bigint")).alias("mean_latency_ms"),
        F.coalesce(F.sum("entries"), F.lit(0)).cast("bigint").alias("entries"),
    )


def top_feeds(health: DataFrame, n: int = TOP_FEEDS) -> DataFrame:
    top = health.orderBy(F.col("entries").desc(), F.col("feed_url").asc(), F.col("feed_id").asc()).limit(n)
    order = Window.orderBy(F.col("entries").desc(), F.col("feed_url").asc(), F.col("feed_id").asc())
    return top.select("feed_id", "feed_url", "entries", F.row_number().over(order).cast("int").alias("rank"))


def distinct_poll_rows(polls: DataFrame) -> DataFrame:
    """Poll metadata without bodies, one row per poll_id."""
    return polls.drop("body").dropDuplicates(["poll_id"])


def feed_uptime_daily(polls: DataFrame) -> DataFrame:
    p = distinct_poll_rows(polls)
    status = F.col("status_code")
    return p.groupBy("feed_id", times.utc_date(F.col("fetched_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(status.isNotNull() & (status < 400)).alias("ok_polls"),
        F.count_if(status.isNull()).alias("failed_requests"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def approx_latency_quantiles(polls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    p = distinct_poll_rows(polls)
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return p.groupBy("feed_id").agg(F.count(F.lit(1)).alias("polls"), q.alias("q")).select(
        "feed_id", "polls", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )


def feed_freshness(polls: DataFrame, as_of: dt.datetime, stale_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per feed: polls, last good poll, newest dated entry and a staleness flag."""
    parsed = fd.parsed_polls(polls)
    dated = F.filter(
        F.transform(
            F.coalesce(F.col("_doc.entries"), F.array().cast(fd.ENTRY_TYPE)),
            lambda e: F.coalesce(
                times.feed_time_to_utc(strip_plain(e["published_raw"])),
                times.feed_time_to_utc(strip_plain(e["updated_raw"])),
            ),
        ),
        lambda t: t.isNotNull(),
    )
    per_poll = parsed.select(
        "poll_id",
        "feed_id",
        F.when(_good_status(F.col("status_code")) & F.col("_doc.kind").isNotNull(), F.col("fetched_at")).alias("ok_at"),
        F.array_max(dated).alias("newest"),
    ).dropDuplicates(["poll_id"])
    cutoff = ts_literal(as_of - dt.timedelta(days=stale_days))
    return per_poll.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.max("ok_at").alias("last_ok_at"),
        F.max("newest").alias("newest_entry_at"),
    ).withColumn("stale", F.col("newest_entry_at").isNull() | (F.col("newest_entry_at") < cutoff))


# ---------------------------------------------------------------- page fetches


def page_host(url: Column) -> Column:
    authority = F.try_parse_url(url, F.lit("AUTHORITY"))
    host = F.lower(F.regexp_replace(authority, r"^.*@", ""))
    return F.regexp_replace(host, r"^www\.", "")


def page_fetch_outcomes(pages: DataFrame) -> DataFrame:
    distinct = pages.drop("html").dropDuplicates(["fetch_id"])
    s = F.col("status_code")
    per_url = distinct.groupBy(page_host(F.col("url")).alias("host"), "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_good_status(s)).alias("ok"),
        F.count_if((s >= 400) & (s <= 499)).alias("client_errors"),
        F.count_if(s >= 500).alias("server_errors"),
        F.count_if(s.isNull()).alias("failed"),
    )
    return per_url.groupBy("host").agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum("n").alias("fetches"),
        F.sum("ok").alias("ok"),
        F.sum("client_errors").alias("client_errors"),
        F.sum("server_errors").alias("server_errors"),
        F.sum("failed").alias("failed"),
        F.count_if(F.col("n") > 1).alias("retried_urls"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

FEED_UPTIME_DAILY_SQL = """
SELECT feed_id, CAST(timezone('UTC', fetched_at) AS DATE) AS date, count(*) AS polls,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code < 400) AS ok_polls,
       count(*) FILTER (WHERE status_code IS NULL) AS failed_requests,
       avg(latency_ms) AS mean_latency_ms
FROM (SELECT DISTINCT ON (poll_id) * FROM feed_polls) GROUP BY 1, 2
"""

PAGE_FETCH_OUTCOMES_SQL = r"""
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM article_pages),
h AS (SELECT regexp_replace(lower(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1),
                                                  '^.*@', '')), '^www\.', '') AS host, url, status_code FROM f),
u AS (SELECT host, url, count(*) AS n,
             count(*) FILTER (WHERE status_code BETWEEN 200 AND 399) AS ok,
             count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
             count(*) FILTER (WHERE status_code >= 500) AS server_errors,
             count(*) FILTER (WHERE status_code IS NULL) AS failed
      FROM h GROUP BY 1, 2)
SELECT host, count(*) AS urls, sum(n) AS fetches, sum(ok) AS ok, sum(client_errors) AS client_errors,
       sum(server_errors) AS server_errors, sum(failed) AS failed, count(*) FILTER (WHERE n > 1) AS retried_urls
FROM u GROUP BY host
"""

FEED_CATALOG_SQL = """
SELECT feed_id, feed_group, feed_url, CAST(row_number() OVER (ORDER BY feed_id) - 1 AS INT) AS catalog_pos
FROM feeds
"""

FEED_CATALOG_GROUP_SQL = """
SELECT feed_id, feed_group, feed_url, CAST(row_number() OVER (ORDER BY feed_id) - 1 AS INT) AS catalog_pos
FROM feeds WHERE feed_group = 'Major Wires'
"""
