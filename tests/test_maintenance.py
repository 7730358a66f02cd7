"""Repairs of the article store, the daily mail and date ranges."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ergwire import schemas
from ergwire.operators import articles, digest
from ergwire.plans import maintenance
from ergwire.session import new_work_dir
from ergwire.sources import releases
from ergwire.sources.store import ArticleStore

DAY = dt.datetime(2024, 3, 1)


def _rows(spark, ddl, rows):
    """A frame of ``ddl`` from dictionaries; absent columns are NULL."""
    schema = spark.createDataFrame([], ddl).schema
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)


def _page(key, url, html, status=200):
    return {"fetch_id": key, "url": url, "attempt": 1, "fetched_at": DAY, "status_code": status, "html": html}


def test_missing_bodies_are_filled_once(spark):
    # Made-up articles and pages.
    stored = _rows(spark, schemas.ARTICLES_STORED, [
        {"id": 1, "url": "a", "title": "T", "text": " \n", "sentiment": 0.3, "created_at": DAY},
        {"id": 2, "url": "a", "title": "BP wins", "content": "", "text": "hidden", "created_at": DAY},
        {"id": 3, "url": "a", "title": "T", "text": "kept", "created_at": DAY},
        {"id": 4, "url": "b", "title": "T", "text": "", "created_at": DAY},
        {"id": 5, "url": "c", "title": "T", "text": "", "created_at": DAY},
    ])
    pages = _rows(spark, schemas.ARTICLE_PAGES, [_page(1, "a", "<article>Good news</article>"), _page(2, "b", "<p>gone</p>", 404)])
    lexicon = spark.createDataFrame([("good", "word", 0.5)], schemas.LEXICON)
    gazetteer = spark.createDataFrame([("BP", "ORG")], schemas.GAZETTEER)
    store = ArticleStore.create_from(spark, new_work_dir(spark, "store"), stored)
    filled = {row["id"]: row for row in maintenance.backfill_bodies(store, pages, lexicon, gazetteer).collect()}
    assert set(filled) == {1, 2}
    assert (filled[1]["content"], filled[1]["sentiment"]) == ("Good news", 0.5)
    assert json.loads(filled[2]["entities"]) == {"org": ["BP"], "gpe": []}
    after = {row["id"]: row for row in store.read().collect()}
    assert [after[k]["content"] for k in (1, 2, 3, 4, 5)] == ["Good news", "Good news", None, None, None]
    assert after[2]["text"] == "hidden" and after[3]["text"] == "kept"
    assert maintenance.backfill_bodies(store, pages, lexicon, gazetteer).count() == 0


def test_rebuilt_store_has_one_row_per_url(spark):
    rows = [
        {"id": 5, "url": "a", "text": "later", "sentiment": 0.2, "created_at": DAY},
        {"id": 2, "url": "a", "text": "t", "content": "first", "sentiment": float("nan"), "created_at": DAY,
         "published_at": "2024-03-01T10:00:00+02:00", "entities": '{"org": ["BP", "bp"], "gpe": []}'},
        {"id": 3, "url": "A", "created_at": DAY, "published_at": "NaT"},
        {"id": 9, "url": "", "created_at": DAY}, {"id": 9, "url": "", "created_at": DAY}, {"id": 10, "url": "", "created_at": DAY},
    ]
    root = new_work_dir(spark, "releases")
    clean = {row["url"]: row for row in maintenance.rebuild_articles(spark, _rows(spark, schemas.ARTICLES_STORED, rows), root).collect()}
    assert {url: row["id"] for url, row in clean.items()} == {"a": 2, "A": 3, "": 9}
    assert (clean["a"]["body"], clean["a"]["sentiment"], clean["a"]["orgs"]) == ("first", None, ["BP"])
    assert clean["a"]["published_at"] == dt.datetime(2024, 3, 1, 8) and clean["A"]["published_at"] is None
    copies = releases.read_current(spark, root, "copies")
    assert sorted(row["id"] for row in copies.collect()) == [5, 9, 10] and "copy" not in copies.columns


def test_failed_release_leaves_the_one_before_it(spark):
    root, table = new_work_dir(spark, "releases"), spark.range(3)
    assert releases.read_current(spark, root, "numbers") is None
    releases.publish(spark, root, {"numbers": table}, lambda written: None)

    def refuse(written):
        assert written["numbers"].count() == 9
        raise ValueError("not good")

    with pytest.raises(ValueError, match="not good"):
        releases.publish(spark, root, {"numbers": spark.range(9)}, refuse)
    assert releases.read_current(spark, root, "numbers").count() == 3
    releases.publish(spark, root, {"numbers": spark.range(4)}, lambda written: None)
    assert releases.read_current(spark, root, "numbers").count() == 4


def test_feed_yield_follows_each_url(spark):
    # Made-up feed documents.
    items = "".join(f"<item><title>T</title><link>{url}</link></item>" for url in ("a", "b", "c", "b", ""))
    body = f"<rss version='2.0'><channel><title>F</title>{items}</channel></rss>"
    poll = {"feed_url": "http://f", "fetched_at": DAY, "landed_at": DAY, "latency_ms": 1}
    polls = _rows(spark, schemas.FEED_POLLS, [
        poll | {"poll_id": 1, "feed_id": 1, "body": body}, poll | {"poll_id": 1, "feed_id": 1, "body": body},
        poll | {"poll_id": 2, "feed_id": 2, "body": body.replace("<link>a", "<link>d")}, poll | {"poll_id": 3, "feed_id": 3},
    ])
    pages = _rows(spark, schemas.ARTICLE_PAGES, [
        _page(1, "a", "<p>text</p>"), _page(2, "b", "<p>text</p>"), _page(3, "c", None, 404), _page(4, "z", "<p>text</p>"),
    ])
    stored = spark.createDataFrame([("a",), ("a",), ("d",)], "url string")
    found = {row["feed_id"]: tuple(row)[1:] for row in maintenance.feed_yield(polls, pages, stored).collect()}
    assert found == {1: (3, 3, 2, 1, 1), 2: (3, 2, 1, 1, 1), 3: (0, 0, 0, 0, 0)}


def test_daily_digest(spark):
    # Made-up articles of three dates; the second one has no sentiment.
    rows = [
        {"id": 1, "published_at": "2024-03-01 08:00:00", "sentiment": 0.5, "title": "Early", "url": "u1", "entities": "ORG:bp;GPE:Oslo;ORG:BP"},
        {"id": 2, "published_at": "2024-03-01 09:00:00", "sentiment": -0.3, "title": None, "url": "u2", "entities": "ORG:Shell;GPE:oslo"},
        {"id": 3, "published_at": "2024-03-02 09:00:00", "sentiment": float("nan"), "title": "Mid", "url": "u3"},
        {"id": 4, "published_at": "2024-03-04 09:00:00", "sentiment": 0.4, "title": "Late", "url": "u4"},
        {"id": 5, "published_at": "NaT", "title": "Undated", "url": "u5"},
    ]
    found = digest.daily_digest(_rows(spark, schemas.ARTICLES_STORED, rows)).orderBy("date").collect()
    assert [(r["articles"], r["positive"], r["neutral"], r["negative"]) for r in found] == [(2, 1, 0, 1), (1, 0, 1, 0), (1, 1, 0, 0)]
    assert [r["sentiment"] for r in found] == [pytest.approx(0.1), None, 0.4]
    assert [r["change"] for r in found] == [None, None, pytest.approx(0.3)]
    assert found[0]["names"] == ["Oslo", "Bp", "Shell"] and found[1]["names"] == []
    mail = found[0]["report"]
    assert "Sentiment +0.100, change none" in mail and "Sentiment none" in found[1]["report"]
    assert "2024-03-01" in mail and mail.index("u2") < mail.index("Early") and "Undated" not in mail


def test_date_ranges_reach_the_scan_and_skip_other_files(spark):
    zones = ["", "+00:00", "+23:00", "-23:00"]
    rows = [
        {"id": k, "url": str(k), "created_at": DAY, "published_at": f"{DAY + dt.timedelta(hours=k)}{zones[k % 4]}"} for k in range(2_000)
    ]
    stored = _rows(spark, schemas.ARTICLES_STORED, [*rows, {"id": -1, "url": "x", "created_at": DAY, "published_at": "NaT"}])
    store = ArticleStore.create_from(spark, new_work_dir(spark, "store"), stored.repartition(5))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows make one file
    store.rewrite(store.read())
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    start, end = dt.date(2024, 3, 10), dt.date(2024, 3, 12)
    every = articles.date_range_filter(articles.typed_articles(store.read()), start, end)
    some = articles.possibly_published(store.read(), start, end)
    found = articles.date_range_filter(articles.typed_articles(some), start, end)
    assert sorted(r["id"] for r in found.collect()) == sorted(r["id"] for r in every.collect())
    assert "GreaterThanOrEqual(published_at,2024-03-09)" in some._jdf.queryExecution().executedPlan().toString()
    # Files hold stretches of time, so few of them have rows of these days.
    files = [frame.select(F.input_file_name()).distinct().count() for frame in (some, store.read())]
    assert files[0] <= 2 and files[1] == 8
