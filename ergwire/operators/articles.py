"""Reports over the stored article table.

Each function takes the typed article frame (see :func:`typed_articles`)
and returns a DataFrame. Aggregations are plain ``groupBy`` with partial
(map-side) aggregation, so a source or a date holding a large share of
the rows is reduced inside each map task before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergwire.functions import text as tx
from ergwire.functions import times
from ergwire.operators.ranking import global_rank

# Words left out of the title term ranking.
TITLE_STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "for", "on", "with", "as", "by", "at",
    "from", "that", "is", "was", "are", "were", "will", "has", "have", "its", "their",
]
TITLE_TERM_LIMIT = 200
DEFAULT_SOURCE_COUNT = 5
POSITIVE_ABOVE = 0.1
NEGATIVE_BELOW = -0.1


def clean_score(c: Column) -> Column:
    """NaN sentiment counts as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def typed_articles(stored: DataFrame) -> DataFrame:
    """Stored rows with publication time parsed to UTC and NaN sentiment as NULL."""
    return stored.withColumn("published_at", times.stored_time_to_utc(F.col("published_at"))).withColumn(
        "sentiment", clean_score(F.col("sentiment"))
    )


def to_utc(stored: DataFrame) -> DataFrame:
    return stored.select("id", times.stored_time_to_utc(F.col("published_at")).alias("published_utc"))


def eastern_display(articles: DataFrame) -> DataFrame:
    return articles.select("id", times.eastern_display(F.col("published_at")).alias("published_et"))


def sentiment_label_expr(score: Column) -> Column:
    s = F.coalesce(clean_score(score), F.lit(0.0))
    return (
        F.when(s > POSITIVE_ABOVE, F.lit("Positive"))
        .when(s < NEGATIVE_BELOW, F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


def sentiment_label(articles: DataFrame) -> DataFrame:
    return articles.select("id", sentiment_label_expr(F.col("sentiment")).alias("label"))


def sentiment_label_mix(articles: DataFrame) -> DataFrame:
    label = sentiment_label_expr(F.col("sentiment"))
    return articles.groupBy("source").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(label == "Positive").alias("positive"),
        F.count_if(label == "Neutral").alias("neutral"),
        F.count_if(label == "Negative").alias("negative"),
    )


def clean_bodies(stored: DataFrame) -> DataFrame:
    return stored.select("id", tx.clean_text(tx.article_body()).alias("clean"))


def kpis(articles: DataFrame) -> DataFrame:
    """Headline figures: rows, mean of scored sentiment, distinct non-NULL sources."""
    return articles.agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg(clean_score(F.col("sentiment"))).alias("mean_sentiment"),
        F.count_distinct(F.col("source")).alias("sources"),
    )


def daily_sentiment(articles: DataFrame) -> DataFrame:
    """Mean sentiment per UTC publication date over scored rows; no gap filling."""
    scored = articles.where(
        F.col("published_at").isNotNull() & clean_score(F.col("sentiment")).isNotNull()
    )
    return scored.groupBy(times.utc_date(F.col("published_at")).alias("date")).agg(
        F.avg(clean_score(F.col("sentiment"))).alias("sentiment")
    )


def daily_sentiment_counted(articles: DataFrame) -> DataFrame:
    """daily_sentiment plus the number of scored rows per date."""
    s = clean_score(F.col("sentiment"))
    scored = articles.where(F.col("published_at").isNotNull() & s.isNotNull())
    return scored.groupBy(times.utc_date(F.col("published_at")).alias("date")).agg(
        F.avg(s).alias("sentiment"), F.count(F.lit(1)).alias("scored")
    )


def daily_volume(articles: DataFrame) -> DataFrame:
    dated = articles.where(F.col("published_at").isNotNull())
    return dated.groupBy(times.utc_date(F.col("published_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("articles")
    )


def source_daily_volume(articles: DataFrame) -> DataFrame:
    dated = articles.where(F.col("published_at").isNotNull())
    return dated.groupBy("source", times.utc_date(F.col("published_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("articles")
    )


def date_bounds(articles: DataFrame) -> DataFrame:
    d = times.utc_date(F.col("published_at"))
    return articles.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"))


def source_options(articles: DataFrame) -> DataFrame:
    """Distinct non-NULL sources in code-point order; the first five are the default."""
    sources = articles.where(F.col("source").isNotNull()).select("source").distinct()
    ranked = global_rank(sources, [F.col("source").asc()])
    return ranked.select("source", "rank", (F.col("rank") <= DEFAULT_SOURCE_COUNT).alias("is_default"))


def default_sources(articles: DataFrame) -> DataFrame:
    """The five first sources in code-point order, as a small frame."""
    return (
        articles.where(F.col("source").isNotNull()).select("source").distinct()
        .orderBy("source").limit(DEFAULT_SOURCE_COUNT)
    )


def source_filter(articles: DataFrame, sources: list[str] | None) -> DataFrame:
    """Keep rows whose source is listed exactly; an empty list keeps all rows."""
    if not sources:
        return articles
    return articles.where(F.col("source").isin(*sources))


def title_contains_any(title: Column, topics: list[str]) -> Column:
    """Case-insensitive substring match of any topic in the title; NULL title is no match."""
    lowered = [t.lower() for t in topics]
    return F.exists(
        F.array(F.lower(title)),
        lambda t: F.exists(F.array(*[F.lit(x) for x in lowered]), lambda k: F.contains(t, k)),
    )


def topic_filter(articles: DataFrame, topics: list[str] | None) -> DataFrame:
    if not topics:
        return articles
    return articles.where(F.coalesce(title_contains_any(F.col("title"), topics), F.lit(False)))


def date_range_filter(articles: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose UTC publication date lies in [start, end]; NULL times dropped."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    ts = F.col("published_at")
    # Text literals are read in the session zone, which is UTC.
    return articles.where(
        (ts >= F.lit(lo.isoformat(sep=" ")).cast("timestamp"))
        & (ts < F.lit(hi.isoformat(sep=" ")).cast("timestamp"))
    )


def possibly_published(stored: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Stored rows whose time text may lie in [start, end]; one more day passes on either side.

    Stored times begin with their calendar date and are less than a day off
    UTC, so they can be compared as text. That lets a scan skip files and row
    groups, which the store writes in this order; :func:`date_range_filter`
    then decides.
    """
    first, last = (start - dt.timedelta(days=1)).isoformat(), (end + dt.timedelta(days=2)).isoformat()
    return stored.where((F.col("published_at") >= first) & (F.col("published_at") < last))


def read_link(url: Column) -> Column:
    return F.concat(F.lit('<a href="'), url, F.lit('" target="_blank">Read</a>'))


def latest_articles(articles: DataFrame) -> DataFrame:
    """The reader table, newest instant first (NULL times last), ties by url then id."""
    shown = articles.select(
        "id",
        "url",
        F.col("published_at").alias("_ts"),
        times.eastern_display(F.col("published_at")).alias("published"),
        "source",
        "title",
        sentiment_label_expr(F.col("sentiment")).alias("sentiment"),
        read_link(F.col("url")).alias("link"),
    )
    ranked = global_rank(shown, [F.col("_ts").desc_nulls_last(), F.col("url").asc(), F.col("id").asc()])
    return ranked.select("id", "rank", "published", "source", "title", "sentiment", "link")


def title_terms(articles: DataFrame, limit: int = TITLE_TERM_LIMIT) -> DataFrame:
    """Top title words by count (ties by word), weighted by the largest count."""
    counts = title_word_counts(articles)
    top = counts.orderBy(F.col("count").desc(), F.col("term").asc()).limit(limit)
    return top.withColumn("weight", F.col("count") / F.max("count").over(Window.partitionBy()))


def title_words(articles: DataFrame) -> DataFrame:
    """One row per kept word occurrence in non-NULL titles."""
    words = articles.where(F.col("title").isNotNull()).select(
        F.explode(tx.tokens(F.col("title"))).alias("term")
    )
    return words.where(
        (F.length("term") >= 2)
        & ~F.col("term").rlike(r"^\p{Nd}+$")
        & ~F.col("term").isin(*TITLE_STOP_WORDS)
    )


def title_word_counts(articles: DataFrame) -> DataFrame:
    return title_words(articles).groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def preview_articles(stored: DataFrame) -> DataFrame:
    return stored.orderBy("id").limit(5).select("id", "source", "title", "url", "published_at")


def duplicate_url_audit(stored: DataFrame) -> DataFrame:
    return (
        stored.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .where(F.col("copies") >= 2)
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states a report's result over the raw tables, registered as
# views under their own names; tests compare the DataFrame result with it.

# UTC instant of the stored publication text, as a DuckDB expression.
UTC_FROM_TEXT_SQL = r"""
(CASE WHEN regexp_full_match(published_at,
        '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      AND (length(published_at) < 20 OR right(published_at, 6) NOT SIMILAR TO '[+-].*'
           OR (CAST(substr(right(published_at, 6), 2, 2) AS INT) < 24
               AND CAST(substr(right(published_at, 6), 5, 2) AS INT) < 60))
      AND CAST(substr(published_at, 18, 2) AS INT) < 60
 THEN try_strptime(substr(published_at, 1, 10) || ' ' || substr(published_at, 12, 8) || '.'
        || rpad(regexp_extract(published_at, '^.{19}\.(\d{1,6})', 1), 6, '0'),
        '%Y-%m-%d %H:%M:%S.%f')
      - to_minutes(CAST(CASE WHEN regexp_matches(published_at, '[+-]\d{2}:\d{2}$')
          THEN (CASE WHEN substr(right(published_at, 6), 1, 1) = '-' THEN -1 ELSE 1 END)
               * (CAST(substr(right(published_at, 6), 2, 2) AS INT) * 60
                  + CAST(substr(right(published_at, 6), 5, 2) AS INT))
          ELSE 0 END AS BIGINT))
 END)
"""

SCORE_SQL = "(CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END)"

TO_UTC_SQL = f"SELECT id, {UTC_FROM_TEXT_SQL} AS published_utc FROM articles"

DAILY_VOLUME_SQL = f"""
SELECT CAST(ts AS DATE) AS date, count(*) AS articles
FROM (SELECT {UTC_FROM_TEXT_SQL} AS ts FROM articles) WHERE ts IS NOT NULL GROUP BY 1
"""

DAILY_SENTIMENT_SQL = f"""
SELECT CAST(ts AS DATE) AS date, avg(s) AS sentiment
FROM (SELECT {UTC_FROM_TEXT_SQL} AS ts, {SCORE_SQL} AS s FROM articles)
WHERE ts IS NOT NULL AND s IS NOT NULL GROUP BY 1
"""

SOURCE_DAILY_VOLUME_SQL = f"""
SELECT source, CAST(ts AS DATE) AS date, count(*) AS articles
FROM (SELECT source, {UTC_FROM_TEXT_SQL} AS ts FROM articles) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

DATE_BOUNDS_SQL = f"""
SELECT min(CAST(ts AS DATE)) AS min_date, max(CAST(ts AS DATE)) AS max_date
FROM (SELECT {UTC_FROM_TEXT_SQL} AS ts FROM articles)
"""

KPIS_SQL = f"""
SELECT count(*) AS articles, avg({SCORE_SQL}) AS mean_sentiment, count(DISTINCT source) AS sources
FROM articles
"""

LABEL_SQL = f"""(CASE WHEN coalesce({SCORE_SQL}, 0) > 0.1 THEN 'Positive'
      WHEN coalesce({SCORE_SQL}, 0) < -0.1 THEN 'Negative' ELSE 'Neutral' END)"""

SENTIMENT_LABEL_SQL = f"SELECT id, {LABEL_SQL} AS label FROM articles"

SENTIMENT_LABEL_MIX_SQL = f"""
SELECT source, count(*) AS articles,
       count(*) FILTER (WHERE label = 'Positive') AS positive,
       count(*) FILTER (WHERE label = 'Neutral') AS neutral,
       count(*) FILTER (WHERE label = 'Negative') AS negative
FROM (SELECT source, {LABEL_SQL} AS label FROM articles) GROUP BY source
"""

SOURCE_FILTER_SQL = """
SELECT id, source FROM articles WHERE source IN ('Meridale Energy Wire', 'BarrelBoard Markets')
"""

TOPIC_FILTER_SQL = """
SELECT id, title FROM articles
WHERE contains(lower(title), 'hydrogen') OR contains(lower(title), 'lng') OR contains(lower(title), 'oil prices')
"""

DATE_RANGE_FILTER_SQL = f"""
SELECT id, ts AS published_utc FROM (SELECT id, {UTC_FROM_TEXT_SQL} AS ts FROM articles)
WHERE ts >= TIMESTAMP '2024-03-01 00:00:00' AND ts < TIMESTAMP '2024-03-16 00:00:00'
"""

SOURCE_OPTIONS_SQL = """
SELECT source, CAST(row_number() OVER (ORDER BY source COLLATE "C") AS INT) AS rank,
       row_number() OVER (ORDER BY source COLLATE "C") <= 5 AS is_default
FROM (SELECT DISTINCT source FROM articles WHERE source IS NOT NULL)
"""

PREVIEW_ARTICLES_SQL = """
SELECT id, source, title, url, published_at FROM articles ORDER BY id LIMIT 5
"""

DUPLICATE_URL_AUDIT_SQL = """
SELECT url, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       CAST(min(created_at) AS TIMESTAMP) AS first_created_at, CAST(max(created_at) AS TIMESTAMP) AS last_created_at
FROM articles GROUP BY url HAVING count(*) >= 2
"""

EASTERN_DISPLAY_SQL = f"""
SELECT id, coalesce(strftime(timezone('America/New_York', timezone('UTC', ts)), '%Y-%m-%d %H:%M'), '') AS published_et
FROM (SELECT id, {UTC_FROM_TEXT_SQL} AS ts FROM articles)
"""
