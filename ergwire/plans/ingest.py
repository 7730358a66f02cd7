"""Ingest: landed feed documents to new, enriched, relevant rows in the store.

Two profiles share one lazy plan:

* ``topics`` (the documented run): the body is the extracted text of the
  URL's first attempt-1 fetch when that fetch succeeded; the ``topics``
  vocabulary decides relevance; the body is stored in ``content``.
* ``broad``: the body comes from the three-step fallback (extraction,
  raw HTML, ''); the ``broad`` vocabulary decides relevance; the body is
  stored in ``text``.

Stage order follows the cheap-first rule: cap and dedupe entries, drop
old ones, drop URLs already stored, and only then extract the text of
their pages and enrich what is relevant. Steps that several later ones read
are checkpointed; the result is materialized once and then appended, so
the reported count equals the rows written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergwire.functions import times
from ergwire.functions.entities import entities_json
from ergwire.operators import enrich
from ergwire.operators import feeds as fo
from ergwire.operators import membership
from ergwire.session import checkpoint_root
from ergwire.sources import pages as pg
from ergwire.sources.store import ArticleStore, WriteResult

PROFILES = ("topics", "broad")


@dataclass
class References:
    """The reference lists ingest needs, of any length."""

    relevance_terms: DataFrame
    lexicon: DataFrame
    gazetteer: DataFrame


def conform_articles(attached: DataFrame, as_of, id_base: int = 0, body_column: str = "text") -> DataFrame:
    """Shape candidates into the twelve stored columns.

    ids are ``id_base + 1 + monotonically_increasing_id()``: unique in the
    output and above every stored id. They depend on the partitioning,
    so callers materialize the result before writing it.
    """
    body = F.col("body")
    return attached.select(
        (F.lit(id_base + 1) + F.monotonically_increasing_id()).cast("bigint").alias("id"),
        "source",
        "title",
        "url",
        F.lit(None).cast("string").alias("authors"),
        times.stored_time_text(F.col("published_at")).alias("published_at"),
        (body if body_column == "text" else F.lit(None).cast("string")).alias("text"),
        F.col("sentiment").cast("double").alias("sentiment") if "sentiment" in attached.columns
        else F.lit(None).cast("double").alias("sentiment"),
        F.col("entities") if "entities" in attached.columns else F.lit(None).cast("string").alias("entities"),
        F.lit(None).cast("string").alias("topics"),
        (as_of if not isinstance(as_of, dt.datetime) else fo.ts_literal(as_of)).alias("created_at"),
        (body if body_column == "content" else F.lit(None).cast("string")).alias("content"),
    )


def first_candidate_per_url(candidates: DataFrame) -> DataFrame:
    """Among candidates sharing a url keep the earliest published_at (NULL last), then smallest id."""
    cols = candidates.columns
    others = [c for c in cols if c != "url"]
    ts = times.stored_time_to_utc(F.col("published_at"))
    first = candidates.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min(
            F.struct(
                ts.isNull().alias("_no_time"), ts.alias("_ts"), F.col("id").alias("_id"),
                *[F.col(c).alias(f"_c_{c}") for c in others],
            )
        ).alias("f")
    )
    return first.select("url", *[F.col(f"f._c_{c}").alias(c) for c in others]).select(*cols)


def append_articles(store: ArticleStore, candidates: DataFrame) -> WriteResult:
    """Append candidates whose url is not stored; never touches stored rows."""
    return store.append_new(first_candidate_per_url(candidates))


def ingest_articles(
    store: ArticleStore,
    polls: DataFrame,
    pages: DataFrame,
    refs: References,
    as_of: dt.datetime,
    profile: str = "topics",
    days: int = fo.DEFAULT_DAYS,
    per_feed: int = fo.DEFAULT_PER_FEED,
) -> WriteResult:
    """Run one ingest at ``as_of`` and append its rows; returns the rows written and their count."""
    runs = polls.withColumn("run_as_of", fo.ts_literal(as_of))
    return ingest_runs(store, runs, pages, refs, profile, days, per_feed)


def ingest_runs(
    store: ArticleStore,
    polls: DataFrame,
    pages: DataFrame,
    refs: References,
    profile: str = "topics",
    days: int = fo.DEFAULT_DAYS,
    per_feed: int = fo.DEFAULT_PER_FEED,
) -> WriteResult:
    """Ingest polls of one or more runs (column ``run_as_of``) in one set-based pass.

    Running the runs one after another would store each url in the first
    run where it is a new, relevant candidate. The same rows come out of
    a single pass: candidates of every run, minus stored urls, with
    bodies and relevance, then the earliest run per url. Each row's
    creation time is its run's time.
    """
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    candidates = fo.run_candidates(polls, days, per_feed)
    checkpoint_root(store.spark)
    candidates = candidates.checkpoint()
    stored = store.read()
    if stored is not None:
        candidates = membership.unknown(candidates, stored)
    # Text is extracted from the pages of candidates alone.
    pages = pages.join(candidates.select("url").distinct(), "url", "left_semi")
    bodies = pg.first_attempt_text(pages) if profile == "topics" else pg.body_fallback(pages)
    attached = fo.attach_bodies(candidates, bodies).checkpoint()
    kept = enrich.relevant(
        attached, enrich.relevance_text(F.col("title"), F.col("body")), refs.relevance_terms, profile
    )
    first_run = kept.groupBy("url").agg(
        F.min(F.struct("run_as_of", "source", "title", "published_at", "body")).alias("r")
    ).select("url", "r.*").checkpoint()
    scored = enrich.with_sentiment(first_run, F.col("body"), refs.lexicon).withColumnRenamed("polarity", "sentiment")
    named = enrich.with_org_gpe(scored, F.col("title"), F.col("body"), refs.gazetteer)
    enriched = named.withColumn("entities", entities_json(F.col("orgs"), F.col("gpes")))
    rows = conform_articles(
        enriched, F.col("run_as_of"), store.max_id(), body_column="content" if profile == "topics" else "text"
    )
    return store.append_new(rows)
