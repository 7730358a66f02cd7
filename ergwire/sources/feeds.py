"""Feed documents (RSS 2.0 and Atom) to entry rows, natively with ``from_xml``.

One schema covers both document kinds: RSS puts items under
``channel/item``, Atom puts entries directly under the root. A body gives
entries only when its root element is ``rss`` or ``feed`` and the XML
parser reports no corrupt record; HTML error pages, truncated documents,
'' and NULL give none. Parsing is a projection, so it runs inside the
scan's tasks and never shuffles bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ergwire.functions import times
from ergwire.functions.text import bind, strip_plain

_RSS_ITEM = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("pubDate", T.StringType()),
    T.StructField("dc:date", T.StringType()),
])
_ATOM_LINK = T.StructType([T.StructField("_href", T.StringType()), T.StructField("_rel", T.StringType())])
_ATOM_ENTRY = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("link", T.ArrayType(_ATOM_LINK)),
    T.StructField("published", T.StringType()),
    T.StructField("updated", T.StringType()),
])
FEED_DOCUMENT = T.StructType([
    T.StructField("channel", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("item", T.ArrayType(_RSS_ITEM)),
    ])),
    T.StructField("title", T.StringType()),
    T.StructField("entry", T.ArrayType(_ATOM_ENTRY)),
    T.StructField("_corrupt_record", T.StringType()),
])
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

# Root element name after an optional XML declaration, comments and doctype.
_ROOT = r"^\s*(?:<\?xml[^>]*\?>\s*)?(?:<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*<([A-Za-z_][\w.:-]*)"

ENTRY_TYPE = T.ArrayType(T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published_raw", T.StringType()),
    T.StructField("updated_raw", T.StringType()),
]))


def root_element(body: Column) -> Column:
    return F.regexp_extract(body, _ROOT, 1)


def parse_document(body: Column) -> Column:
    """Parse a body into a struct: kind ('rss', 'atom' or NULL), title, entries."""
    return bind(
        F.struct(root_element(body).alias("root"), F.from_xml(body, FEED_DOCUMENT, _XML_OPTIONS).alias("doc")),
        lambda parsed: _document_fields(parsed["root"], parsed["doc"]),
    )


def _document_fields(root: Column, doc: Column) -> Column:
    well_formed = doc.isNotNull() & doc["_corrupt_record"].isNull()
    kind = (
        F.when(well_formed & (root == "rss"), F.lit("rss"))
        .when(well_formed & (root.isin("feed") | root.endswith(":feed")), F.lit("atom"))
    )
    rss_items = F.transform(
        F.coalesce(doc["channel"]["item"], F.array().cast(T.ArrayType(_RSS_ITEM))),
        lambda i: F.struct(
            i["title"].alias("title"),
            i["link"].alias("url"),
            i["pubDate"].alias("published_raw"),
            i["dc:date"].alias("updated_raw"),
        ),
    )
    atom_entries = F.transform(
        F.coalesce(doc["entry"], F.array().cast(T.ArrayType(_ATOM_ENTRY))),
        lambda e: F.struct(
            e["title"].alias("title"),
            F.try_element_at(
                F.filter(
                    F.coalesce(e["link"], F.array().cast(T.ArrayType(_ATOM_LINK))),
                    lambda lk: lk["_rel"].isNull() | (lk["_rel"] == "alternate"),
                ),
                F.lit(1),
            )["_href"].alias("url"),
            e["published"].alias("published_raw"),
            e["updated"].alias("updated_raw"),
        ),
    )
    entries = (
        F.when(kind == "rss", rss_items.cast(ENTRY_TYPE))
        .when(kind == "atom", atom_entries.cast(ENTRY_TYPE))
    )
    title = F.when(kind == "rss", doc["channel"]["title"]).when(kind == "atom", doc["title"])
    return F.struct(kind.alias("kind"), title.alias("title"), entries.alias("entries"))


def host_source(feed_url: Column) -> Column:
    """The feed URL's authority with every 'www.' removed; 'Unknown Source' without one."""
    authority = F.try_parse_url(feed_url, F.lit("AUTHORITY"))
    return F.when(authority.isNull() | (authority == ""), F.lit("Unknown Source")).otherwise(
        F.replace(authority, F.lit("www."), F.lit(""))
    )


def source_name(doc_title: Column, feed_url: Column) -> Column:
    """The document's title if present (even ''), trimmed; else the feed host."""
    return F.when(doc_title.isNotNull(), strip_plain(doc_title)).otherwise(host_source(feed_url))


def parsed_polls(polls: DataFrame) -> DataFrame:
    """Polls with their body parsed; the body column is dropped."""
    return polls.withColumn("_doc", parse_document(F.col("body"))).drop("body")


def feed_entries(polls: DataFrame, limit: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per RSS item or Atom entry of every parseable poll body.

    ``limit`` keeps only the first N entries of each document (document
    order, not date order); the array is sliced before it is exploded.
    Copies of a poll landed twice are dropped on (poll_id, entry_pos),
    after parsing, so the wide bodies are never shuffled. ``keep`` names
    extra poll columns carried onto every entry.
    """
    parsed = parsed_polls(polls).where(F.col("_doc.kind").isNotNull())
    entries = F.col("_doc.entries")
    if limit is not None:
        entries = F.slice(entries, 1, limit)
    rows = parsed.select(
        "poll_id",
        "feed_id",
        "fetched_at",
        source_name(F.col("_doc.title"), F.col("feed_url")).alias("source"),
        F.posexplode(entries).alias("entry_pos", "e"),
        *keep,
    )
    out = rows.select(
        "poll_id",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        "feed_id",
        "fetched_at",
        "source",
        F.coalesce(strip_plain(F.col("e.title")), F.lit("")).alias("title"),
        F.coalesce(strip_plain(F.col("e.url")), F.lit("")).alias("url"),
        strip_plain(F.col("e.published_raw")).alias("published_raw"),
        strip_plain(F.col("e.updated_raw")).alias("updated_raw"),
        *keep,
    )
    return out.dropDuplicates(["poll_id", "entry_pos"])


def poll_sources(polls: DataFrame) -> DataFrame:
    """Source name of each poll whose body parses as a feed (items or not)."""
    parsed = parsed_polls(polls).where(F.col("_doc.kind").isNotNull())
    return parsed.select(
        "poll_id", "feed_id", source_name(F.col("_doc.title"), F.col("feed_url")).alias("source")
    ).dropDuplicates(["poll_id"])


def entry_timestamp(entries: DataFrame, as_of: Column) -> DataFrame:
    """Add published_at (published, else updated, else as_of) and time_from."""
    pub = times.feed_time_to_utc(F.col("published_raw"))
    upd = times.feed_time_to_utc(F.col("updated_raw"))
    return entries.withColumn(
        "time_from",
        F.when(pub.isNotNull(), F.lit("published")).when(upd.isNotNull(), F.lit("updated")).otherwise(
            F.lit("as_of")
        ),
    ).withColumn("published_at", F.coalesce(pub, upd, as_of))
