"""Jobs over the stored article table of a data folder.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame. Parameters
are the documented defaults of each report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergwire import schemas
from ergwire.functions import text as tx

from ergwire.operators import articles as ao
from ergwire.operators import digest, discovery, embeddings
from ergwire.operators import enrich as eo
from ergwire.operators import entities as en
from ergwire.operators import neardup, search, stories, topics
from ergwire.plans import reports
from ergwire.session import new_work_dir, use_utc
from ergwire.sources import tables

ENERGY_MONTH = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
DATE_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 3, 15))
SOURCES = ["Meridale Energy Wire", "BarrelBoard Markets"]
TITLE_TOPICS = ["hydrogen", "LNG", "oil prices"]
ENTITY_QUERY = "norvane"


def stored_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    stored = tables.read_articles_stored(spark, tables.table_path(base_dir, "articles"))
    if stored is None:
        return spark.createDataFrame([], schemas.ARTICLES_STORED)
    return tables.spread(stored)


def typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ao.typed_articles(stored_articles(spark, base_dir))


def _published(spark: SparkSession, base_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """Typed articles that may be from these dates; the scan skips most others."""
    return ao.typed_articles(ao.possibly_published(stored_articles(spark, base_dir), start, end))


def ref(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return tables.read_reference(spark, base_dir, name)


def scan_articles(spark, base_dir):
    return typed(spark, base_dir)


def to_utc(spark, base_dir):
    return ao.to_utc(stored_articles(spark, base_dir))


def eastern_display(spark, base_dir):
    return ao.eastern_display(typed(spark, base_dir))


def sentiment_label(spark, base_dir):
    return ao.sentiment_label(stored_articles(spark, base_dir))


def sentiment_label_mix(spark, base_dir):
    return ao.sentiment_label_mix(stored_articles(spark, base_dir))


def clean_text(spark, base_dir):
    return ao.clean_bodies(stored_articles(spark, base_dir))


def kpis(spark, base_dir):
    return ao.kpis(typed(spark, base_dir))


def daily_sentiment(spark, base_dir):
    return ao.daily_sentiment(typed(spark, base_dir))


def daily_volume(spark, base_dir):
    return ao.daily_volume(typed(spark, base_dir))


def source_daily_volume(spark, base_dir):
    return ao.source_daily_volume(typed(spark, base_dir))


def date_bounds(spark, base_dir):
    return ao.date_bounds(typed(spark, base_dir))


def source_options(spark, base_dir):
    return ao.source_options(stored_articles(spark, base_dir))


def source_filter(spark, base_dir):
    return ao.source_filter(stored_articles(spark, base_dir), SOURCES).select("id", "source")


def topic_filter(spark, base_dir):
    return ao.topic_filter(stored_articles(spark, base_dir), TITLE_TOPICS).select("id", "title")


def date_range_filter(spark, base_dir):
    start, end = DATE_RANGE
    return ao.date_range_filter(_published(spark, base_dir, start, end), start, end).select(
        "id", F.col("published_at").alias("published_utc")
    )


def latest_articles(spark, base_dir):
    return ao.latest_articles(typed(spark, base_dir))


def title_terms(spark, base_dir):
    return ao.title_terms(stored_articles(spark, base_dir))


def preview_articles(spark, base_dir):
    return ao.preview_articles(stored_articles(spark, base_dir))


def duplicate_url_audit(spark, base_dir):
    return ao.duplicate_url_audit(stored_articles(spark, base_dir))


def approx_term_heavy_hitters(spark, base_dir, share: float = 0.01):
    """Title words making up at least ``share`` of all kept title words.

    Word counts are aggregated map-side, so the shuffle carries one row
    per distinct word per task; the total is one distributed count. The
    counts returned are exact, which is within any error bound.
    """
    words = ao.title_words(stored_articles(spark, base_dir))
    total = words.count()
    counts = words.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("count_estimate"))
    return counts.where(F.col("count_estimate") >= F.lit(share * total))


# ---------------------------------------------------------------- enrichment


def polarity_score(spark, base_dir):
    return eo.polarity_score(stored_articles(spark, base_dir), ref(spark, base_dir, "lexicon"))


def compound_score(spark, base_dir):
    return eo.compound_score(stored_articles(spark, base_dir), ref(spark, base_dir, "lexicon"))


def extract_org_gpe(spark, base_dir):
    return eo.extract_org_gpe(stored_articles(spark, base_dir), ref(spark, base_dir, "gazetteer"))


def extract_entities(spark, base_dir):
    return eo.extract_entities(stored_articles(spark, base_dir), ref(spark, base_dir, "gazetteer"))


def entities_json(spark, base_dir):
    return eo.entities_json_table(stored_articles(spark, base_dir), ref(spark, base_dir, "gazetteer"))


def tag_topics(spark, base_dir):
    return eo.tag_topics(stored_articles(spark, base_dir), ref(spark, base_dir, "topic_keywords"))


def _tagged(spark, base_dir):
    rows = ao.typed_articles(stored_articles(spark, base_dir))
    return eo.with_topics(rows, tx.article_body(), ref(spark, base_dir, "topic_keywords"), "topic_tags")


def topic_daily_volume(spark, base_dir):
    t = _tagged(spark, base_dir).where(F.col("published_at").isNotNull())
    return (
        t.select(F.explode("topic_tags").alias("topic"), F.to_date("published_at").alias("date"))
        .groupBy("topic", "date")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def topic_sentiment(spark, base_dir):
    t = _tagged(spark, base_dir)
    return (
        t.select(F.explode("topic_tags").alias("topic"), "sentiment")
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("articles"), F.avg("sentiment").alias("mean_sentiment"))
    )


def energy_filter(spark, base_dir, vocab: str = "topics"):
    return eo.energy_filter(stored_articles(spark, base_dir), ref(spark, base_dir, "relevance_terms"), vocab).select(
        "id", "url"
    )


def energy_filter_broad(spark, base_dir):
    return energy_filter(spark, base_dir, "broad")


def energy_daily_sentiment(spark, base_dir):
    start, end = ENERGY_MONTH
    # The cheap date predicate goes first so the substring scan only sees March rows.
    in_month = ao.date_range_filter(_published(spark, base_dir, start, end), start, end)
    relevant = eo.energy_filter(in_month, ref(spark, base_dir, "relevance_terms"), "topics")
    return ao.daily_sentiment_counted(relevant)


# ---------------------------------------------------------------- entities


def parse_entities(spark, base_dir):
    return en.parse_entities(stored_articles(spark, base_dir))


def title_case(spark, base_dir):
    return en.title_case(stored_articles(spark, base_dir))


def unique_mentions(spark, base_dir):
    return en.unique_mentions(stored_articles(spark, base_dir))


def top_entities(spark, base_dir):
    return en.top_entities(stored_articles(spark, base_dir))


def entity_search(spark, base_dir, query: str = ENTITY_QUERY):
    return en.entity_search(stored_articles(spark, base_dir), query)


def entity_cooccurrence(spark, base_dir):
    return en.entity_cooccurrence(stored_articles(spark, base_dir))


def entity_sentiment(spark, base_dir):
    return en.entity_sentiment(stored_articles(spark, base_dir))


def entity_trend_daily(spark, base_dir):
    return en.entity_trend_daily(stored_articles(spark, base_dir))


def entity_report(spark, base_dir, query: str = ENTITY_QUERY):
    return reports.entity_page(stored_articles(spark, base_dir), query).top


# ---------------------------------------------------------------- dashboard


def daily_digest(spark, base_dir):
    return digest.daily_digest(stored_articles(spark, base_dir))


def dashboard_report(spark, base_dir):
    stored = stored_articles(spark, base_dir).withColumn("stored", F.struct(*schemas.ARTICLE_COLUMNS))
    page = reports.dashboard(ao.typed_articles(stored), export_dir=new_work_dir(spark, "dashboard-csv"))
    return page.rows


def topic_model(spark, base_dir):
    return topics.topic_model(stored_articles(spark, base_dir))


def article_embeddings(spark, base_dir):
    return embeddings.article_embeddings(stored_articles(spark, base_dir))


def story_clusters(spark, base_dir):
    """Articles about the same event within a few days; NULL for those that stand alone."""
    stored = typed(spark, base_dir)
    text = F.concat_ws("\n", "title", tx.article_body())
    return stories.story_clusters(stored, "id", text, F.col("published_at"))


def story_report(spark, base_dir):
    use_utc(spark)
    archive = tables.spread(tables.read_table(spark, base_dir, "archive_articles"))
    return stories.story_report(archive, stories.archive_stories(archive), ref(spark, base_dir, "lexicon"))


def discover_names(spark, base_dir):
    return discovery.discover_names(stored_articles(spark, base_dir), ref(spark, base_dir, "gazetteer"))


def article_search(spark, base_dir):
    """The best articles for every topic keyword."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit("\n"), tx.article_body())
    index = search.write_index(stored_articles(spark, base_dir), text, new_work_dir(spark, "search-index"))
    return search.search(index, ref(spark, base_dir, "topic_keywords"), "keyword")


def near_duplicate_stories(spark, base_dir):
    return neardup.near_duplicate_stories(stored_articles(spark, base_dir))
