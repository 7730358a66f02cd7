"""Streams must count rows that arrive late, and pages must keep all of their text."""

import datetime as dt

from pyspark.sql import functions as F

from ergwire import schemas
from ergwire.operators import articles
from ergwire.plans import reports
from ergwire.session import new_work_dir
from ergwire.sources import pages


def _land(spark, landing, poll_id, day, status=200):
    # Made-up polls of one feed, without a body.
    at = dt.datetime(2024, 3, 1) + dt.timedelta(days=day)
    known = {"poll_id": poll_id, "feed_id": 1, "status_code": status, "latency_ms": 5, "fetched_at": at, "landed_at": at}
    empty = spark.createDataFrame([], schemas.FEED_POLLS).schema
    row = tuple(known.get(field.name) for field in empty)
    spark.createDataFrame([row], empty).coalesce(1).write.mode("append").parquet(landing)


def test_page_text_of_open_articles_and_long_references(spark):
    html = [
        "<body><nav>menu</nav><article><p>Oil rose",
        "<p>&#00000000065;&#x000000042;&#X43; &#99999999999999999999999;</p>",
    ]
    rows = spark.createDataFrame([(h,) for h in html], "html string").select(pages.main_text(F.col("html"))).collect()
    assert [r[0] for r in rows] == ["Oil rose", "ABC &#99999999999999999999999;"]


def test_no_html_is_shuffled_for_the_body_choice(spark):
    columns = "fetch_id long, url string, attempt int, fetched_at timestamp, status_code int, html string"
    at = dt.datetime(2024, 3, 1)
    fetches = [
        (1, "a", 1, at, 200, "<p>first</p>"), (1, "a", 1, at, 200, "<p>first</p>"),
        (2, "a", 1, at + dt.timedelta(hours=1), 200, "<p>second</p>"), (3, "b", 1, at, 500, "<p>error</p>"),
    ]
    table = spark.createDataFrame(fetches, columns)
    assert sorted(map(tuple, pages.first_attempt_text(table).collect())) == [("a", "first"), ("b", "")]
    bodies = pages.body_fallback(table).select("url", "body", "body_origin")
    assert sorted(map(tuple, bodies.collect())) == [("a", "first", "extracted"), ("b", "<p>error</p>", "raw")]
    for frame in (pages.first_attempt_text(table), bodies):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Aggregate") == 1


def test_dashboard_export_keeps_stored_values(spark):
    # Made-up article whose stored time has a zone and whose title has outer spaces.
    known = {"id": 1, "source": "S", "title": " Oil, \"up\" ", "url": "u", "published_at": "2024-03-01T10:00:00+02:00"}
    schema = spark.createDataFrame([], schemas.ARTICLES_STORED).schema
    stored = spark.createDataFrame([tuple(known.get(field.name) for field in schema)], schema)
    rows = articles.typed_articles(stored.withColumn("stored", F.struct(*schemas.ARTICLE_COLUMNS)))
    page = reports.dashboard(rows, sources=[], export_dir=new_work_dir(spark, "export"))
    back = spark.read.csv(page.csv_path, header=True, escape='"')
    assert back.columns == list(schemas.ARTICLE_COLUMNS)
    assert back.select("title", "published_at").collect() == [(known["title"], known["published_at"])]
