"""Jobs that repair the stored article table and show where articles get lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ergwire.functions import text as tx
from ergwire.functions.entities import entities_json
from ergwire.operators import articles as ao
from ergwire.operators import enrich
from ergwire.operators import entities as eo
from ergwire.operators import membership
from ergwire.session import checkpoint_root
from ergwire.sources import feeds as fd
from ergwire.sources import pages as pg
from ergwire.sources import releases
from ergwire.sources.store import ArticleStore


def backfill_bodies(store: ArticleStore, pages: DataFrame, lexicon: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Fill stored rows without a body from their landed page; returns id and the new values of filled rows.

    Only extracted text fills a row, never raw HTML. Sentiment and entities
    follow the new body. A second run finds nothing to fill and writes nothing.
    """
    stored = store.read_or_empty()
    checkpoint_root(store.spark)
    empty = stored.where(tx.is_blank(tx.article_body())).select("id", "url", "title").checkpoint()
    wanted = pages.join(empty.select("url").distinct(), "url", "left_semi")
    found = pg.body_fallback(wanted).where("body_origin = 'extracted'").select("url", F.col("body").alias("content"))
    rows = empty.join(found, "url").checkpoint()
    scored = enrich.with_sentiment(rows, F.col("content"), lexicon)
    named = enrich.with_org_gpe(scored, F.col("title"), F.col("content"), gazetteer)
    filled = named.select(
        "id", "url", "content", F.col("polarity").alias("sentiment"), entities_json(F.col("orgs"), F.col("gpes")).alias("entities")
    ).checkpoint()
    if not filled.isEmpty():
        changed = ("content", "sentiment", "entities")
        new = filled.dropDuplicates(["id", "url"]).select("id", "url", F.struct(*changed).alias("new"))
        # Rows with a body keep it, also where they share id and url with one that had none.
        fits = F.col("new").isNotNull() & tx.is_blank(tx.article_body())
        kept = stored.join(new, ["id", "url"], "left").withColumn("fits", fits)
        store.rewrite(kept.withColumns(
            {name: F.when(F.col("fits"), F.col("new")[name]).otherwise(F.col(name)) for name in changed}
        ).drop("new", "fits"))
    return filled.drop("url")


def page_fetch_queue(candidates: DataFrame, pages: DataFrame, stored: DataFrame, tries: int = 3) -> DataFrame:
    """url, published_at and number of the next attempt for each candidate whose page is still to be fetched.

    Left out are the url '', stored ones, those with a readable page, and those tried ``tries`` times.
    """
    checkpoint_root(candidates.sparkSession)
    new = membership.unknown(candidates.where("url != ''").checkpoint(), stored)
    tried = pages.groupBy("url").agg(F.max("attempt").alias("tried"))
    open_ = new.join(tried, "url", "left").where(F.col("tried").isNull() | (F.col("tried") < tries)).checkpoint()
    # Text is extracted from the pages of open urls alone.
    fetched = pages.join(open_.where("tried IS NOT NULL").select("url"), "url", "left_semi")
    readable = pg.body_fallback(fetched).where("body_origin = 'extracted'").select("url")
    return open_.join(readable, "url", "left_anti").select(
        "url", "published_at", (F.coalesce("tried", F.lit(0)) + 1).cast("int").alias("attempt")
    )


def feed_yield(polls: DataFrame, pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per polled feed, how many of the urls it listed were fetched, had a readable text, and are stored."""
    checkpoint_root(polls.sparkSession)
    entries = fd.feed_entries(polls).where("url != ''")
    listed = entries.select("feed_id", "url").distinct().checkpoint()
    # Text is extracted from listed pages alone.
    fetched = pg.body_fallback(pages.join(listed.select("url").distinct(), "url", "left_semi")).select(
        "url", F.lit(True).alias("fetched"), (F.col("body_origin") == "extracted").alias("extracted")
    )
    known = stored.select("url").distinct().withColumn("stored", F.lit(True))
    outcome = listed.join(fetched, "url", "left").join(known, "url", "left").fillna(False, ["fetched", "extracted", "stored"])
    counts = outcome.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if("fetched").alias("fetched"), F.count_if("extracted").alias("extracted"),
        F.count_if("stored").alias("stored"), F.count_if(F.col("extracted") & ~F.col("stored")).alias("unstored"),
    )
    return polls.select("feed_id").distinct().join(counts, "feed_id", "left").fillna(0)


def _marked_copies(stored: DataFrame) -> DataFrame:
    """Add ``copy``: whether a row with the same url comes before this one, by id."""
    urls = stored.groupBy("url").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = urls.select(F.col("url").alias("repeated_url"), "first")
    rows = stored.join(repeated, F.col("url").eqNullSafe(F.col("repeated_url")), "left")
    # Rows that share the id too are rare; the window only ever holds those together.
    same = Window.partitionBy("url", "id").orderBy(F.xxhash64(*stored.columns))
    alone = rows.where("first IS NULL OR id != first").withColumn("copy", F.col("first").isNotNull())
    first = rows.where("id = first").withColumn("copy", F.row_number().over(same) > 1)
    return alone.unionByName(first).select(*stored.columns, "copy")


def clean_articles(stored: DataFrame) -> DataFrame:
    """Typed rows with one body column and lists of organizations and places."""
    names = eo.with_unique_mentions(stored).withColumn("body", tx.article_body())
    return ao.typed_articles(names).select(
        "id", "source", "title", "url", "published_at", "body", "sentiment", "orgs", "gpes", "created_at"
    )


def _one_row_per_url(written: dict[str, DataFrame]) -> None:
    repeated = written["articles"].groupBy("url").count().where("count > 1")
    if not repeated.isEmpty():
        raise ValueError(f"more than one article has the url {repeated.first()['url']!r}")


def rebuild_articles(spark: SparkSession, stored: DataFrame, root: str) -> DataFrame:
    """Publish a clean table with one row per url, and the surplus copies as they were.

    The row with the smallest id stays. Both tables, ``articles`` and ``copies``,
    become current together, and only if no url occurs twice.
    """
    checkpoint_root(spark)
    marked = _marked_copies(stored).checkpoint()
    tables = {"articles": clean_articles(marked.where("NOT copy")), "copies": marked.where("copy").drop("copy")}
    releases.publish(spark, root, tables, _one_row_per_url)
    return releases.read_current(spark, root, "articles")
