"""Operators on small made-up tables with hand-derived answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ergwire import schemas
from ergwire.operators import articles as ao
from ergwire.operators import enrich
from ergwire.operators import feeds as fo
from ergwire.plans import ingest, reports
from ergwire.session import new_work_dir
from ergwire.sources import pages as pg
from ergwire.sources.store import ArticleStore

AS_OF = dt.datetime(2024, 3, 31)


def _articles(spark):
    rows = [
        (1, "Wire", "t a", "a", "2024-03-10 03:30:00", 0.5),
        (2, "Wire", "t b", "b", "2024-03-10 07:00:00", 0.1),
        (3, "Agency", "t c", "c", "2024-03-10 23:59:00", None),
        (4, "Agency", "t d", "d", "2024-03-11 00:00:00", -0.1),
        (5, None, "t e", "e", "2024-03-11 12:00:00", -0.3),
        (6, "Wire", "t f", "f", "2024-03-12 12:00:00", float("nan")),
    ]
    df = spark.createDataFrame(rows, "id bigint, source string, title string, url string, published_at string, sentiment double")
    return ao.typed_articles(df)


def test_headline_figures(spark):
    k = ao.kpis(_articles(spark)).first()
    assert k.articles == 6 and k.sources == 2 and abs(k.mean_sentiment - 0.05) < 1e-12


def test_daily_series(spark):
    arts = _articles(spark)
    daily = {r.date.isoformat(): r.sentiment for r in ao.daily_sentiment(arts).collect()}
    assert set(daily) == {"2024-03-10", "2024-03-11"}
    assert abs(daily["2024-03-10"] - 0.3) < 1e-12 and abs(daily["2024-03-11"] + 0.2) < 1e-12
    vol = {r.date.isoformat(): r.articles for r in ao.daily_volume(arts).collect()}
    assert vol == {"2024-03-10": 3, "2024-03-11": 2, "2024-03-12": 1}
    assert sum(vol.values()) == ao.kpis(arts).first().articles


def test_sentiment_labels(spark):
    got = {r.id: r.label for r in ao.sentiment_label(_articles(spark)).collect()}
    assert got == {1: "Positive", 2: "Neutral", 3: "Neutral", 4: "Neutral", 5: "Negative", 6: "Neutral"}


def test_date_range_rejects_reversed(spark):
    with pytest.raises(ValueError):
        ao.date_range_filter(_articles(spark), dt.date(2024, 3, 2), dt.date(2024, 3, 1))


def test_dashboard_empty_series_falls_back(spark):
    arts = _articles(spark).where(F.col("id") == 3)
    page = reports.dashboard(arts, sources=[], topics=[])
    series = page.daily_sentiment.collect()
    assert len(series) == 1 and series[0].sentiment is None


def test_entry_rules(spark):
    # Made-up feed entries: the cap, the '' url, first-copy dedupe and recency.
    rows = [
        (10, 0, "u1", "Fri, 01 Mar 2024 00:00:00 GMT", 1),
        (10, 1, "u2", "Thu, 29 Feb 2024 23:59:59 GMT", 1),
        (10, 2, "", None, 1),
        (10, 3, "u3", "Sat, 30 Mar 2024 00:00:00 GMT", 1),
        (20, 0, "u2", "Sat, 30 Mar 2024 00:00:00 GMT", 2),
        (20, 1, "", "Sat, 30 Mar 2024 00:00:00 GMT", 2),
        (20, 2, "u3", "Mon, 15 Apr 2024 00:00:00 GMT", 2),
    ]
    entries = spark.createDataFrame(
        rows, "poll_id bigint, entry_pos int, url string, published_raw string, feed_id bigint"
    ).select(
        "*",
        F.lit("S").alias("source"),
        F.lit("t").alias("title"),
        F.lit(None).cast("string").alias("updated_raw"),
        F.when(F.col("poll_id") == 10, F.lit("2024-03-30 00:00:00")).otherwise(F.lit("2024-03-30 01:00:00"))
        .cast("timestamp").alias("fetched_at"),
    ).where(F.col("entry_pos") < 3)
    from ergwire.sources import feeds as fd

    timed = fd.entry_timestamp(entries, fo.ts_literal(AS_OF))
    deduped = fo.dedupe_urls(fo.drop_null_keys(timed), ["source", "title", "published_at"])
    kept = {r.url: r.published_at for r in fo.recency_filter(deduped, AS_OF).collect()}
    assert kept == {"u1": dt.datetime(2024, 3, 1), "": AS_OF, "u3": dt.datetime(2024, 4, 15)}


def test_feed_health_order_and_summary(spark):
    rows = [(1, "a", True, 10, 3), (2, "b", False, 900, 0), (3, "c", False, 22, 0)]
    health = spark.createDataFrame(rows, "feed_id bigint, feed_url string, ok boolean, latency_ms bigint, entries int")
    order = [r.latency_ms for r in fo.feed_health_order(health).orderBy("rank").collect()]
    assert order == [22, 900, 10]
    s = fo.feed_health_summary(health).first()
    assert (s.feeds_ok, s.mean_latency_ms, s.entries) == (1, 310, 3)
    empty = fo.feed_health_summary(health.where(F.lit(False))).first()
    assert (empty.feeds_ok, empty.mean_latency_ms, empty.entries) == (0, 0, 0)


def _lexicon(spark):
    rows = [("good", "word", 0.5), ("bad", "word", -0.6), ("not", "negator", -0.5), ("very", "intensifier", 1.5)]
    return spark.createDataFrame(rows, schemas.LEXICON)


def test_lexicon_scores(spark):
    bodies = [(1, "good"), (2, "not good, very bad"), (3, "   "), (4, "nothing here"), (5, "")]
    df = spark.createDataFrame(bodies, "id bigint, content string").withColumn("text", F.lit(None).cast("string"))
    pol = {r.id: r.score for r in enrich.polarity_score(df, _lexicon(spark)).collect()}
    assert pol[1] == 0.5 and abs(pol[2] - (-0.25 - 0.9) / 2) < 1e-12
    assert pol[3] is None and pol[4] == 0.0 and pol[5] is None
    comp = {r.id: r.score for r in enrich.compound_score(df, _lexicon(spark)).collect()}
    assert comp[3] == 0.0 and comp[5] == 0.0 and comp[4] == 0.0 and -1 < comp[2] < 0


def test_reference_lists_may_have_any_length(spark):
    # Made-up articles and lists: 50,000 further entries change no result.
    rows = [(k, "Title", f"Not good: the north sea deal of Norvane Gas {k}, very bad") for k in range(20)]
    rows += [(3, "Title", rows[3][2]), (30, None, None)]
    df = spark.createDataFrame(rows, "id bigint, title string, content string").withColumn("text", F.lit(None).cast("string"))
    more = spark.range(50_000)
    gaz = spark.createDataFrame([("North Sea", "GPE"), ("Norvane Gas", "ORG")], schemas.GAZETTEER)
    terms = spark.createDataFrame([("topics", "rvane gas 1")], schemas.RELEVANCE_TERMS)
    keywords = spark.createDataFrame([("Deals", "deal"), ("Deals", "north")], schemas.TOPIC_KEYWORDS)
    name = F.concat(F.lit("the xq"), "id")

    def results(*lists):
        lexicon, names, vocabulary, topics = lists
        return [sorted(map(tuple, frame.collect()), key=repr) for frame in (
            enrich.polarity_score(df, lexicon), enrich.compound_score(df, lexicon), enrich.extract_org_gpe(df, names),
            enrich.extract_entities(df, names), enrich.tag_topics(df, topics),
            enrich.energy_filter(df, vocabulary).select("id"),
        )]

    short = results(_lexicon(spark), gaz, terms, keywords)
    assert [len(one) for one in short] == [22, 22, 22, 22, 22, 11] and short[4].count((3, ["Deals"])) == 2
    assert short == results(
        _lexicon(spark).union(more.select(name, F.lit("word"), F.lit(1.0))), gaz.union(more.select(name, F.lit("ORG"))),
        terms.union(more.select(F.lit("topics"), name)), keywords.union(more.select(F.lit("Other"), name)),
    )


def test_gazetteer_matching(spark):
    gaz = spark.createDataFrame(
        [("North Sea", "GPE"), ("Sea", "GPE"), ("U.S.", "GPE"), ("Norvane Gas", "ORG"), ("Gas Union", "ORG")],
        schemas.GAZETTEER,
    )
    body = "The north sea and NORVANE GAS UNION met in the U.S. and u.s.; Sea."
    df = spark.createDataFrame([(1, "Title", body)], "id bigint, title string, content string").withColumn(
        "text", F.lit(None).cast("string")
    )
    og = enrich.extract_org_gpe(df, gaz).first()
    assert og.orgs == ["NORVANE GAS", "GAS UNION"]
    # A match's text ends at its last token, so the final dot of "U.S." is not part of it.
    assert og.gpes == ["north sea", "U.S", "Sea"]
    many = spark.createDataFrame([(2, " ".join(["Sea"] * 60))], "id bigint, content string").withColumn(
        "text", F.lit(None).cast("string")
    )
    assert len(enrich.extract_entities(many, gaz).first().mentions) == 50


def test_energy_vocabulary_substrings(spark):
    terms = spark.createDataFrame(
        [("topics", "iea"), ("topics", "ira"), ("broad", "ai"), ("broad", "FPSO"), ("topics", "fpso")],
        schemas.RELEVANCE_TERMS,
    )
    rows = [(1, "They said no"), (2, "Iran votes"), (3, "New FPSO"), (4, "Cup won")]
    df = spark.createDataFrame(rows, "id bigint, title string").withColumn("content", F.lit(None).cast("string")).withColumn(
        "text", F.lit(None).cast("string")
    )
    topics = {r.id for r in enrich.energy_filter(df, terms, "topics").collect()}
    broad = {r.id for r in enrich.energy_filter(df, terms, "broad").collect()}
    assert topics == {2, 3} and broad == {1, 3}


def test_topic_tags_whole_words(spark):
    kw = spark.createDataFrame([("Digital", "ai"), ("Upstream", "rig"), ("Power", "smart grid")], schemas.TOPIC_KEYWORDS)
    rows = [(1, "He said rigs"), (2, "AI on the rig"), (3, "Smart Grid works")]
    df = spark.createDataFrame(rows, "id bigint, content string").withColumn("text", F.lit(None).cast("string"))
    got = {r.id: r.topics for r in enrich.tag_topics(df, kw).collect()}
    assert got == {1: [], 2: ["Digital", "Upstream"], 3: ["Power"]}


def test_body_fallback(spark):
    # Made-up fetches: an empty extraction falls back to raw HTML cut at 5,000 characters.
    raw = "<html><article></article>" + "x" * 6000 + "</html>"
    rows = [(1, "u", 1, "2024-03-01 00:00:00", 200, raw), (2, "v", 1, "2024-03-01 00:00:00", 200, "<p>ok</p>"),
            (3, "w", 1, "2024-03-01 00:00:00", None, None)]
    pages = spark.createDataFrame(rows, "fetch_id bigint, url string, attempt int, fetched_at string, status_code int, html string")
    pages = pages.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    got = {r.url: r for r in pg.body_fallback(pages).collect()}
    assert got["u"].body == raw[:5000] and got["u"].body_origin == "raw"
    assert got["v"].body == "ok" and got["v"].body_origin == "extracted"
    assert got["w"].body == "" and got["w"].body_origin == "none"


def test_append_is_idempotent(spark):
    store = ArticleStore.create_from(spark, new_work_dir(spark, "store"), spark.createDataFrame(
        [(1, "Wire", "t", "a", None, "2024-03-01 00:00:00", "x", 0.1, None, None, dt.datetime(2024, 3, 1), None)],
        schemas.ARTICLES_STORED,
    ))
    cands = spark.createDataFrame(
        [(10, "S", "t", "a", None, "2024-03-02 00:00:00", "y", None, None, None, dt.datetime(2024, 3, 2), None),
         (11, "S", "t", "g", None, "2024-03-02 00:00:00", "y", None, None, None, dt.datetime(2024, 3, 2), None),
         (12, "S", "t2", "g", None, "2024-03-03 00:00:00", "y", None, None, None, dt.datetime(2024, 3, 2), None),
         (13, "S", "t", None, None, "2024-03-02 00:00:00", "y", None, None, None, dt.datetime(2024, 3, 2), None)],
        schemas.ARTICLES_STORED,
    )
    first = ingest.append_articles(store, cands)
    assert first.written == 1 and first.rows.first().title == "t"
    assert ingest.append_articles(store, cands).written == 0
    assert store.read().count() == 2


def test_fetch_keeps_failures_as_rows(spark):
    from ergwire.sources import fetch

    def fake_transport(url, timeout):
        # Made-up responses: one page, one error status, one failed request.
        if url.endswith("/ok"):
            return 200, "<rss/>"
        if url.endswith("/gone"):
            return 404, "missing"
        raise TimeoutError("timed out")

    urls = spark.createDataFrame([("http://a.example/ok",), ("http://a.example/gone",), ("http://b.example/x",),
                                  ("http://a.example/ok",), (None,)], "url string")
    got = {r.url: r for r in fetch.fetch_urls(urls, fake_transport).collect()}
    assert set(got) == {"http://a.example/ok", "http://a.example/gone", "http://b.example/x"}
    assert got["http://a.example/ok"].status_code == 200 and got["http://a.example/ok"].error is None
    assert got["http://a.example/gone"].status_code == 404
    failed = got["http://b.example/x"]
    assert failed.status_code is None and failed.body is None and failed.error.startswith("request: ")
