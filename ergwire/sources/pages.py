"""Article pages: main-text extraction and the per-URL body choice.

Extraction is a chain of native regular-expression rewrites, evaluated
per row inside the scan's tasks:

1. drop comments, and script and style elements with their contents;
2. take the first ``<article>`` (to the end of the page if never closed); without one, take ``<body>`` (or the
   whole page) minus its nav, header and footer elements;
3. block tags become line breaks and all other tags go;
4. decode the common named entities and numeric references, ``&amp;``
   last so that ``&amp;lt;`` stays ``&lt;``;
5. collapse white space and trim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergwire.functions.text import WHITE_SPACE_RUN, bind

RAW_BODY_CHARS = 5000

_DROP = r"(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>"
_ARTICLE = r"(?is)<article\b[^>]*>(.*?)(?:</article\s*>|\z)"
_HAS_ARTICLE = r"(?is)<article\b[^>]*>"
_BODY = r"(?is)<body\b[^>]*>(.*?)(?:</body\s*>|$)"
_HAS_BODY = r"(?is)<body\b[^>]*>"
_CHROME = r"(?is)<(nav|header|footer)\b[^>]*>.*?</\1\s*>"
_BLOCK_TAG = r"(?i)</?(?:p|div|h[1-6]|li|br|article|section)\b[^>]*>"
_ANY_TAG = r"(?s)<[^>]*>"

# Named entities decoded by the extractor, besides numeric references and &amp;.
NAMED_ENTITIES = [
    ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&#39;", "'"),
    ("&nbsp;", " "), ("&copy;", "©"),
]


def _decode_numeric(text: Column, pattern: str, radix: int) -> Column:
    """Replace each distinct numeric reference by its character (UTF-32 decode of the code point)."""
    codes = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))

    def step(acc, code):
        digits = F.regexp_replace(code, "^0+(?=.)", "")
        digits = F.when(F.length(digits) <= 7, digits)
        point = F.conv(digits, radix, 16)
        char = F.when(
            F.conv(digits, radix, 10).cast("long") <= F.lit(0x10FFFF),
            F.decode(F.unhex(F.lpad(point, 8, "0")), "UTF-32"),
        )
        decoded = acc
        for mark in ("&#x", "&#X") if radix == 16 else ("&#",):
            decoded = F.replace(decoded, F.concat(F.lit(mark), code, F.lit(";")), char)
        return F.when(char.isNull(), acc).otherwise(decoded)

    return F.aggregate(codes, text, step)


def decode_entities(text: Column) -> Column:
    out = text
    for ref, char in NAMED_ENTITIES:
        out = F.replace(out, F.lit(ref), F.lit(char))
    out = _decode_numeric(out, r"&#([0-9]+);", 10)
    out = _decode_numeric(out, r"&#[xX]([0-9a-fA-F]+);", 16)
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def main_text(html: Column) -> Column:
    """The main text of an HTML page ('' when nothing is left)."""
    return bind(F.regexp_replace(html, _DROP, ""), _page_text)


def _page_text(page: Column) -> Column:
    article = F.regexp_extract(page, _ARTICLE, 1)
    body = F.when(page.rlike(_HAS_BODY), F.regexp_extract(page, _BODY, 1)).otherwise(page)
    body = F.regexp_replace(body, _CHROME, "")
    region = F.when(page.rlike(_HAS_ARTICLE), article).otherwise(body)
    plain = F.regexp_replace(F.regexp_replace(region, _BLOCK_TAG, "\n"), _ANY_TAG, "")
    decoded = bind(plain, decode_entities)
    collapsed = F.regexp_replace(decoded, WHITE_SPACE_RUN, " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def article_text(pages: DataFrame) -> DataFrame:
    """One row per distinct fetch with non-NULL html: fetch_id, url, text."""
    return (
        pages.where(F.col("html").isNotNull())
        .select("fetch_id", "url", main_text(F.col("html")).alias("text"))
        .dropDuplicates(["fetch_id"])
    )


def _good_status(status: Column) -> Column:
    return (status >= 200) & (status <= 399)


def body_fallback(pages: DataFrame) -> DataFrame:
    """One body per URL: first good extraction, else raw HTML of the last fetch, else ''.

    Fetches of a URL are ranked by (attempt, fetched_at, fetch_id). The
    choice is a single ``groupBy(url)`` whose min/max over structs is
    computed map-side first, so a URL fetched many times is reduced in
    each task before the shuffle; raw HTML is cut to 5,000 characters
    before it enters the aggregation. Copies of a fetch landed twice do not
    change a minimum or maximum.
    """
    rows = pages.select(
        "url",
        F.col("attempt"),
        F.col("fetched_at"),
        F.col("fetch_id"),
        F.col("status_code"),
        F.when(F.col("html").isNotNull(), main_text(F.col("html"))).alias("text"),
        F.substring(F.col("html"), 1, RAW_BODY_CHARS).alias("raw"),
    )
    good = _good_status(F.col("status_code")) & F.col("text").isNotNull() & (F.col("text") != "")
    chosen = rows.groupBy("url").agg(
        F.min(
            F.when(good, F.struct("attempt", "fetched_at", "fetch_id", F.col("text").alias("body")))
        ).alias("ext"),
        F.max(
            F.when(
                F.col("raw").isNotNull(),
                F.struct("attempt", "fetched_at", "fetch_id", F.col("raw").alias("body"), "status_code"),
            )
        ).alias("last_raw"),
    )
    return chosen.select(
        "url",
        F.coalesce(F.col("ext.body"), F.col("last_raw.body"), F.lit("")).alias("body"),
        F.when(F.col("ext").isNotNull(), F.lit("extracted"))
        .when(F.col("last_raw").isNotNull(), F.lit("raw"))
        .otherwise(F.lit("none"))
        .alias("body_origin"),
        F.when(F.col("ext").isNull(), F.col("last_raw.status_code")).alias("raw_status"),
    )


def body_origin_counts(bodies: DataFrame) -> DataFrame:
    from_error = (F.col("body_origin") == "raw") & (
        F.col("raw_status").isNull() | (F.col("raw_status") >= 400)
    )
    return bodies.groupBy("body_origin").agg(
        F.count(F.lit(1)).alias("urls"), F.count_if(from_error).alias("from_error_status")
    )


def first_attempt_text(pages: DataFrame) -> DataFrame:
    """Per URL, the extracted text of its first attempt-1 fetch if that fetch succeeded, else ''."""
    ok = _good_status(F.col("status_code")) & F.col("html").isNotNull()
    texts = pages.where(F.col("attempt") == 1).select(
        "url", "fetched_at", "fetch_id", F.when(ok, main_text(F.col("html"))).otherwise(F.lit("")).alias("body")
    )
    first = texts.groupBy("url").agg(F.min(F.struct("fetched_at", "fetch_id", "body")).alias("f"))
    return first.select("url", "f.body")
