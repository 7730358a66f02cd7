"""Entity reports over the stored ``entities`` strings.

Mentions are parsed per row into an array (both stored formats), then
exploded once. Rankings aggregate with partial aggregation; the top-k per
label uses a window with a row limit, which Spark turns into a per-task
group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ergwire.functions import entities as en
from ergwire.functions import text as tx
from ergwire.functions import times
from ergwire.operators.articles import clean_score

TOP_PER_LABEL = 20
SEARCH_LIMIT = 50


def parse_entities(stored: DataFrame) -> DataFrame:
    """One row per kept ORG or GPE mention: id, pos, label, text."""
    return stored.select(
        "id", F.posexplode(en.parse_mentions(F.col("entities"))).alias("pos", "m")
    ).select("id", F.col("pos").cast("int").alias("pos"), F.col("m.label").alias("label"), F.col("m.text").alias("text"))


def title_case(stored: DataFrame) -> DataFrame:
    return parse_entities(stored).select("id", "pos", tx.title_case(F.col("text")).alias("name"))


def with_unique_mentions(stored: DataFrame) -> DataFrame:
    """Add ``orgs`` and ``gpes``, each name once whatever its case, in order."""
    both = tx.bind(
        en.parse_mentions(F.col("entities")),
        lambda m: F.struct(
            tx.distinct_ignore_case(en.texts_with_label(m, "ORG")).alias("orgs"),
            tx.distinct_ignore_case(en.texts_with_label(m, "GPE")).alias("gpes"),
        ),
    )
    return stored.withColumn("_og", both).select("*", "_og.orgs", "_og.gpes").drop("_og")


def unique_mentions(stored: DataFrame) -> DataFrame:
    return with_unique_mentions(stored).select("id", "orgs", "gpes")


def _named(stored: DataFrame) -> DataFrame:
    """Per row, its distinct (label, title-cased name) pairs."""
    m = en.parse_mentions(F.col("entities"))
    names = F.array_distinct(
        F.transform(m, lambda x: F.struct(x["label"].alias("label"), tx.title_case(x["text"]).alias("name")))
    )
    return stored.select("*", names.alias("_names"))


def top_entities(stored: DataFrame, n: int = TOP_PER_LABEL) -> DataFrame:
    """The n most mentioned names per label (every list item counts), ties by name."""
    names = parse_entities(stored).select("label", tx.title_case(F.col("text")).alias("name"))
    counts = names.groupBy("label", "name").agg(F.count(F.lit(1)).alias("mentions"))
    order = Window.partitionBy("label").orderBy(F.col("mentions").desc(), F.col("name").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("label", "name", "mentions", "rank")
    )


def entity_search(stored: DataFrame, query: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """The newest ``limit`` rows with a mention containing ``query`` (literal, case-insensitive)."""
    cols = ["id", "published_at", "source", "title", "url"]
    if query is None or not query.strip():
        return stored.select(*cols).where(F.lit(False))
    q = F.lower(F.lit(query))
    m = en.parse_mentions(F.col("entities"))
    hit = F.exists(m, lambda x: F.contains(F.lower(x["text"]), q))
    ts = times.stored_time_to_utc(F.col("published_at"))
    found = stored.where(hit).select(
        "id", ts.alias("published_at"), "source", "title", "url"
    )
    return found.orderBy(
        F.col("published_at").desc_nulls_last(), F.col("url").asc(), F.col("id").asc()
    ).limit(limit)


def entity_cooccurrence(stored: DataFrame) -> DataFrame:
    """Rows naming each (organization, place) combination.

    Combinations are formed inside one row, from that row's own distinct
    names, so the work per row is bounded by its mention list.
    """
    named = _named(stored)
    orgs = F.array_distinct(F.transform(F.filter(F.col("_names"), lambda x: x["label"] == "ORG"), lambda x: x["name"]))
    gpes = F.array_distinct(F.transform(F.filter(F.col("_names"), lambda x: x["label"] == "GPE"), lambda x: x["name"]))
    pairs = F.flatten(F.transform(orgs, lambda o: F.transform(gpes, lambda g: F.struct(o.alias("org"), g.alias("gpe")))))
    return (
        named.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.org").alias("org"), F.col("p.gpe").alias("gpe"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def entity_sentiment(stored: DataFrame) -> DataFrame:
    named = _named(stored).select(F.explode("_names").alias("n"), clean_score(F.col("sentiment")).alias("s"))
    return named.groupBy(F.col("n.label").alias("label"), F.col("n.name").alias("name")).agg(
        F.count(F.lit(1)).alias("articles"), F.avg("s").alias("mean_sentiment")
    )


def entity_trend_daily(stored: DataFrame) -> DataFrame:
    ts = times.stored_time_to_utc(F.col("published_at"))
    named = _named(stored).where(ts.isNotNull()).select(
        F.explode("_names").alias("n"), times.utc_date(ts).alias("date")
    )
    return named.groupBy(F.col("n.label").alias("label"), F.col("n.name").alias("name"), "date").agg(
        F.count(F.lit(1)).alias("articles")
    )
