"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from ergwire.functions import entities as en
from ergwire.functions import text as tx
from ergwire.functions import times
from ergwire.sources import feeds as fd
from ergwire.sources import pages as pg


def _one(spark, value, expr, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


def test_stored_time_forms(spark):
    cases = {
        "2024-03-10 03:30:00.123456+00:00": dt.datetime(2024, 3, 10, 3, 30, 0, 123456),
        "2024-03-10 03:30:00": dt.datetime(2024, 3, 10, 3, 30),
        "2024-03-10T05:30:00+02:00": dt.datetime(2024, 3, 10, 3, 30),
        "2024-03-09T22:30:00.5-05:00": dt.datetime(2024, 3, 10, 3, 30, 0, 500000),
        "2024-02-30 00:00:00": None,
        "NaT": None,
        "": None,
        "None": None,
        "2024-03-10 24:00:00": None,
    }
    for text, want in cases.items():
        assert _one(spark, text, times.stored_time_to_utc) == want, text
    assert _one(spark, None, times.stored_time_to_utc) is None


def test_feed_time_forms(spark):
    cases = {
        "Mon, 1 Jan 2024 10:00:00 -0500": dt.datetime(2024, 1, 1, 15, 0),
        # A named zone is a fixed offset on any date, so EST in July is still -5 h.
        "Mon, 01 Jul 2024 10:00:00 EST": dt.datetime(2024, 7, 1, 15, 0),
        "17 Mar 2024 23:14:02 +0530": dt.datetime(2024, 3, 17, 17, 44, 2),
        "Sat, 14 Oct 2023 04:26:28 UT": dt.datetime(2023, 10, 14, 4, 26, 28),
        "2024-01-01T10:00:00+02:00": dt.datetime(2024, 1, 1, 8, 0),
        "2024-01-22T23:15:30Z": dt.datetime(2024, 1, 22, 23, 15, 30),
        "31/02/2024": None,
        "garbage": None,
        "Mon, 31 Feb 2024 10:00:00 GMT": None,
    }
    for text, want in cases.items():
        assert _one(spark, text, times.feed_time_to_utc) == want, text


def test_eastern_display(spark):
    rows = [(dt.datetime(2024, 3, 10, 3, 30),), (dt.datetime(2024, 3, 10, 7, 0),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r.e for r in df.select(times.eastern_display(F.col("ts")).alias("e")).collect()]
    assert got == ["2024-03-09 22:30", "2024-03-10 03:00", ""]


def test_clean_text_collapses_unicode_space(spark):
    assert _one(spark, "a\t b\n", tx.clean_text) == "a b"
    assert _one(spark, None, tx.clean_text) == ""
    once = _one(spark, "  x  \u001c y  ", tx.clean_text)
    assert once == "x y" and _one(spark, once, tx.clean_text) == once


def test_title_case(spark):
    assert _one(spark, "u.s.", tx.title_case) == "U.S."
    assert _one(spark, "BP", tx.title_case) == "Bp"
    assert _one(spark, "o'neil-smith", tx.title_case) == "O'Neil-Smith"
    assert _one(spark, "SÃO PAULO", tx.title_case) == "São Paulo"


def test_parse_mentions_both_formats(spark):
    pairs = _one(spark, "ORG:BP;GPE: U.S. ;PERSON:X;ORG:;ORG:A:B; ORG:Eni", en.parse_mentions)
    assert [(m.label, m.text) for m in pairs] == [("ORG", "BP"), ("GPE", "U.S."), ("ORG", "A:B")]
    js = _one(spark, '{"org": ["BP", " "], "gpe": ["S\\u00e3o Paulo"]}', en.parse_mentions)
    assert [(m.label, m.text) for m in js] == [("ORG", "BP"), ("GPE", "São Paulo")]
    assert _one(spark, "{not json", en.parse_mentions) == []
    assert _one(spark, "", en.parse_mentions) == []


def test_distinct_ignore_case(spark):
    df = spark.createDataFrame([(["BP", "Shell", "bp"],)], "a array<string>")
    assert df.select(tx.distinct_ignore_case(F.col("a")).alias("r")).first().r == ["BP", "Shell"]


def test_feed_document_parsing(spark):
    # Made-up feed documents covering RSS, Atom, HTML and a truncated body.
    rss = (
        '<?xml version="1.0"?><rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/"><channel>'
        "<title> Wire </title><item><title><![CDATA[ A &amp; B ]]></title><link>\n http://x/1 </link>"
        "<pubDate>Mon, 1 Jan 2024 10:00:00 -0500</pubDate></item><item><title>T2</title></item></channel></rss>"
    )
    atom = (
        '<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>E</title>'
        '<link rel="enclosure" href="http://x/a.jpg"/><link rel="alternate" href="http://x/a"/></entry></feed>'
    )
    rows = [(1, 1, "https://www.ex.example:8080/rss", rss), (2, 2, "https://www.atom.example/feed", atom),
            (3, 3, "https://h.example/", "<html><body>503</body></html>"), (4, 4, "https://t.example/", rss[:90])]
    polls = spark.createDataFrame(rows, "poll_id bigint, feed_id bigint, feed_url string, body string").withColumn(
        "fetched_at", F.current_timestamp()
    )
    got = {(r.poll_id, r.entry_pos): r for r in fd.feed_entries(polls).collect()}
    assert set(got) == {(1, 0), (1, 1), (2, 0)}
    assert got[(1, 0)].title == "A &amp; B" and got[(1, 0)].url == "http://x/1"
    assert got[(1, 0)].source == "Wire" and got[(1, 1)].url == ""
    assert got[(2, 0)].url == "http://x/a" and got[(2, 0)].source == "atom.example"


def test_main_text(spark):
    # A made-up page with chrome, a script holding </p>, entities and an unclosed <p>.
    html = (
        "<html><body><nav>menu</nav><header>h</header><p>Hi &amp;lt; &#233;t&#xE9; &copy; x&nbsp;y"
        "<script>var a='</p>';</script><!-- c --><div>two</div><footer>f</footer></body></html>"
    )
    assert _one(spark, html, pg.main_text) == "Hi &lt; été © x y two"
    assert _one(spark, "<html><article></article><p>outside</p></html>", pg.main_text) == ""
