"""Search, stories, new names and the fetch queue."""

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from ergwire import schemas
from ergwire.operators import discovery, search, stories
from ergwire.plans import article_jobs, maintenance
from ergwire.session import new_work_dir

DAY = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_matches_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name in ("articles", "topic_keywords"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    wanted = con.execute(search.ARTICLE_SEARCH_SQL).fetchall()
    found = {(row["keyword"], row["rank"]): row for row in article_jobs.article_search(spark, base).collect()}
    assert len(found) == len(wanted)
    scores = {}
    for keyword, rank, _, score in wanted:
        assert found[keyword, rank]["score"] == pytest.approx(score, abs=2e-6)
        scores.setdefault(keyword, []).append(score)
    for keyword, rank, key, score in wanted:
        # Where scores differ clearly from all others, so must the articles.
        if sum(abs(other - score) < 3e-6 for other in scores[keyword]) == 1 and rank < 50:
            assert found[keyword, rank]["id"] == key


def test_search_ignores_case_and_searches_without_words(spark):
    # Made-up texts.
    texts = spark.createDataFrame([(1, "Gas gas oil"), (2, "OIL"), (3, ""), (4, None)], "id long, body string")
    index = search.write_index(texts, F.col("body"), new_work_dir(spark, "index"))
    asked = spark.createDataFrame([("GAS Oil",), ("gas oil",), ("gas oil",), ("--",), ("coal",), (None,)], "q string")
    found = sorted(tuple(row) for row in search.search(index, asked, "q").collect())
    assert [row[:3] for row in found] == [("GAS Oil", 1, 1), ("GAS Oil", 2, 2), ("gas oil", 1, 1), ("gas oil", 2, 2)]
    assert found[0][3] == found[2][3]
    assert [row["id"] for row in search.search(index, asked, "q", best=1).collect()] == [1, 1]


def test_fetch_queue(spark):
    candidates = spark.createDataFrame([(url, DAY) for url in ["", "new", "stored", "read", "failed", "given up", "Stored"]],
                                       "url string, published_at timestamp")
    good, bad = "<article>text</article>", "<article></article>"
    pages = spark.createDataFrame([
        (1, "read", 1, DAY, 500, bad, None), (2, "read", 2, DAY, 200, good, None), (3, "failed", 1, DAY, None, None, "e"),
        (4, "failed", 2, DAY, 404, good, None), (4, "failed", 2, DAY, 404, good, None), (5, "given up", 3, DAY, 200, bad, None),
    ], schemas.ARTICLE_PAGES)
    stored = spark.createDataFrame([("stored",)], "url string")
    queue = maintenance.page_fetch_queue(candidates, pages, stored).collect()
    assert {(row["url"], row["attempt"]) for row in queue} == {("new", 1), ("failed", 3), ("Stored", 1)}


def _archive(spark, events, reports, seed=1):
    """Made-up reports: each event has words of its own between words that all share."""
    rng = random.Random(seed)
    common = [f"common{chr(97 + i)}" for i in range(26)]
    rows = []
    for event in range(events):
        own = [f"event{chr(97 + event)}{chr(97 + i)}" for i in range(8)]
        for report in range(reports if event else 1):
            body = " ".join(rng.choices(own, k=40) + rng.choices(common, k=40))
            time = None if (event, report) == (1, 0) else DAY + dt.timedelta(days=event % 3, hours=20 * report)
            rows.append((event * 100 + report + 1, f"outlet {report % 3}", "!?" if report == 1 else f"Title {report}", body, time))
    return spark.createDataFrame(rows, schemas.ARCHIVE_ARTICLES)


def test_stories_follow_events_and_leave_outliers(spark):
    archive = _archive(spark, events=9, reports=5)
    found = {row["archive_id"]: row["story"] for row in stories.archive_stories(archive).collect()}
    assert found == {key: None if key == 1 else key // 100 * 100 + 1 for key in found} and len(found) == 41


def test_stories_of_odd_tables(spark):
    one = _archive(spark, events=1, reports=1)
    assert [row["story"] for row in stories.archive_stories(one).collect()] == [None]
    assert stories.archive_stories(one.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, "a", None, None, DAY), (2, "a", "", "", None), (None, "a", "t", "t", DAY)], schemas.ARCHIVE_ARTICLES)
    assert [row["story"] for row in stories.archive_stories(blank).collect()] == [None] * 3


def test_story_report(spark):
    # Made-up reports of one event, and an outlier.
    archive = spark.createDataFrame([
        (5, "B", "Late", "good", DAY + dt.timedelta(days=1)), (3, "A", "?!", "bad", DAY), (4, "a", "First words", " ", DAY),
        (2, "B", "Undated", None, None), (9, "C", "Alone", "good", DAY),
    ], schemas.ARCHIVE_ARTICLES)
    told = spark.createDataFrame([(5, 2), (3, 2), (4, 2), (2, 2), (9, None)], "archive_id long, story long")
    lexicon = spark.createDataFrame([("good", "word", 0.5), ("bad", "word", -1.0)], schemas.LEXICON)
    [row] = stories.story_report(archive, told, lexicon).collect()
    assert tuple(row) == (2, [2, 3, 4, 5], 3, DAY, DAY + dt.timedelta(days=1), "A", "First words", -0.25)


def test_removed_names_come_back(spark, small_dir):
    stored = article_jobs.stored_articles(spark, small_dir)
    listed = sorted(tuple(row) for row in article_jobs.ref(spark, small_dir, "gazetteer").collect())
    random.Random(5).shuffle(listed)
    removed, rest = listed[: len(listed) // 5], listed[len(listed) // 5 :]
    bodies = [row["content"] or row["text"] or "" for row in stored.select("content", "text").collect()]
    wanted = {(name, label) for name, label in removed if sum(name in body for body in bodies) >= 5}
    found = discovery.discover_names(stored, spark.createDataFrame(rest, schemas.GAZETTEER)).collect()
    names = {(row["name"], row["label"]) for row in found}
    assert len(wanted & names) >= 0.8 * len(wanted) > 0
    # No ordinary words: every name is written with a capital in all its longer words.
    assert all(word[0].isupper() for name, _ in names for word in name.replace("&", " ").split() if len(word) > 3)
    for row in found[:5]:
        assert row["articles"] >= sum(row["name"] in body for body in bodies) >= 1
    assert discovery.discover_names(stored, spark.createDataFrame([], schemas.GAZETTEER)).count() == 0
