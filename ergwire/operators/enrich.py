"""Article enrichment: lexicon sentiment, gazetteer names, topic tags, relevance.

The lists may have any length. Each text is cut into small keys, which are
joined with the list, and only what the join finds is looked at closely. Spark
sends a short list to every task, so texts are not shuffled, and joins a long
one by key. What is found depends on the text alone, so it returns to the rows by
the text's digest: rows need no unique id, and equal texts share one answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergwire.functions import text as tx
from ergwire.functions.entities import entities_json

NEGATOR_FACTOR = -0.5
COMPOUND_ALPHA = 15.0
MENTION_LIMIT = 50
#: Characters of a term that decide whether a text is searched for it.
KEY_CHARS = 4

_KEY = "_text_key"


def _texts(rows: DataFrame, text: Column) -> DataFrame:
    """Digest, a row number that tells repeated texts apart, and text of each row."""
    return rows.select(F.md5(text).alias(_KEY), F.monotonically_increasing_id().alias("_row"), text.alias("_text"))


def _one_per_text(found: DataFrame) -> DataFrame:
    """Equal texts have equal findings; keep one."""
    values = [name for name in found.columns if name not in (_KEY, "_row")]
    return found.groupBy(_KEY).agg(*[F.any_value(name).alias(name) for name in values])


def _returned(rows: DataFrame, text: Column, found: DataFrame) -> DataFrame:
    return rows.withColumn(_KEY, F.md5(text)).join(found, _KEY, "left").drop(_KEY)


# ---------------------------------------------------------------- sentiment


def _hit_totals(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sum and number of lexicon hits in each text; the token before a hit may modify it."""
    tokens = tx.tokens(F.col("_text"))
    pairs = tx.bind(
        tokens,
        lambda all_: F.zip_with(
            all_, F.concat(F.array(F.lit(None).cast("string")), all_),
            lambda token, before: F.struct(token.alias("token"), before.alias("before")),
        ),
    )
    listed = lexicon.select(F.lower("term").alias("term"), "kind", "weight")
    words = listed.where("kind = 'word'").groupBy(F.col("term").alias("token")).agg(F.max("weight").alias("weight"))
    factor = F.when(F.col("kind") == "negator", F.lit(NEGATOR_FACTOR)).otherwise(F.col("weight"))
    modifiers = listed.where("kind IN ('intensifier', 'negator')").groupBy(F.col("term").alias("before")).agg(
        F.max(factor).alias("factor")
    )
    hits = texts.select(_KEY, "_row", F.explode(pairs).alias("pair")).select(_KEY, "_row", "pair.*").where(
        "token IS NOT NULL"
    ).join(words, "token").join(modifiers, "before", "left")
    value = F.col("weight") * F.coalesce("factor", F.lit(1.0))
    return _one_per_text(hits.groupBy(_KEY, "_row").agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_hits")))


def with_sentiment(rows: DataFrame, body: Column, lexicon: DataFrame) -> DataFrame:
    """Add ``polarity`` and ``compound``, the two scores of a body.

    Polarity is the mean value of all hits clamped to [-1, 1], 0.0 without hits
    and NULL for a blank body. Compound is s / sqrt(s * s + 15) for their sum s,
    and 0.0 without hits.
    """
    scored = _returned(rows, body, _hit_totals(_texts(rows, body), lexicon))
    total = F.col("_sum")
    mean = F.least(F.greatest(total / F.col("_hits"), F.lit(-1.0)), F.lit(1.0))
    return scored.withColumns({
        "polarity": F.when(~tx.is_blank(body), F.when(total.isNull(), F.lit(0.0)).otherwise(mean)),
        "compound": F.coalesce(total / F.sqrt(total * total + F.lit(COMPOUND_ALPHA)), F.lit(0.0)),
    }).drop("_sum", "_hits")


def polarity_score(stored: DataFrame, lexicon: DataFrame) -> DataFrame:
    return with_sentiment(stored, tx.article_body(), lexicon).select("id", F.col("polarity").alias("score"))


def compound_score(stored: DataFrame, lexicon: DataFrame) -> DataFrame:
    return with_sentiment(stored, tx.article_body(), lexicon).select("id", F.col("compound").alias("score"))


# ---------------------------------------------------------------- gazetteer


def known_names(gazetteer: DataFrame) -> DataFrame:
    """One row per name: its lower-case tokens joined by spaces, their number, the first one and all labels."""
    tokens = F.col("tokens")
    return gazetteer.select(tx.tokens(F.col("name")).alias("tokens"), "label").where(F.size(tokens) > 0).groupBy(
        F.array_join(tokens, " ").alias("name"), F.size(tokens).alias("length"), tokens[0].alias("first")
    ).agg(F.array_sort(F.collect_set("label")).alias("labels"))


def _name_spans(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Every place where the tokens of a name stand one after another."""
    longest = names.agg(F.max("length")).first()[0] or 1
    pieces = F.regexp_extract_all(F.col("_text"), F.lit(tx.TOKEN_OR_GAP), 0)

    def from_each_token(all_: Column) -> Column:
        # Tokens and gaps take turns.
        first = F.when(F.get(all_, 0).rlike(f"^[{tx.TOKEN_CHARS}]"), 1).otherwise(2)
        places = F.when(F.size(all_) >= first, F.sequence(first, F.size(all_), F.lit(2)))
        return F.transform(places, lambda at: F.slice(all_, at, F.lit(2 * longest - 1)))

    started = texts.select(_KEY, "_row", F.posexplode(tx.bind(pieces, from_each_token)).alias("start", "ahead"))
    beginnings = names.groupBy("first").agg(F.collect_set("length").alias("lengths"))
    # One row per first word is short even for a long list. Without the hint, every token with the ones ahead may be shuffled.
    tried = started.withColumn("first", F.lower(F.col("ahead")[0])).join(F.broadcast(beginnings), "first").select(
        _KEY, "_row", "start", "ahead", F.explode("lengths").alias("length")
    ).where(F.size("ahead") >= 2 * F.col("length") - 1)
    span = F.slice("ahead", F.lit(1), 2 * F.col("length") - 1)
    tokens = F.transform(F.filter(span, lambda piece, at: at % 2 == 0), F.lower)
    spelled = tried.select(
        _KEY, "_row", "start", (F.col("start") + F.col("length")).alias("end"), F.array_join(span, "").alias("text"),
        F.array_join(tokens, " ").alias("name"),
    )
    return spelled.join(names.select("name", "labels"), "name")


def named_rows(rows: DataFrame, text: Column, names: DataFrame) -> DataFrame:
    """(name, row, text): every place in ``text`` where a name of the list stands, also inside a longer one.

    ``names`` has name and label; ``name`` returns as its lower-case tokens, ``row`` tells the rows apart.
    """
    return _name_spans(_texts(rows, text), known_names(names)).select("name", F.col("_row").alias("row"), "text")


def with_names(rows: DataFrame, text: Column, gazetteer: DataFrame) -> DataFrame:
    """Add ``names``: an array of (label, text), the known names of a text in text order.

    A name matches where its tokens equal consecutive tokens of the text. A match
    inside a longer match is dropped; partial overlaps stay. The match text is
    the span as written in the text.
    """
    spans = _name_spans(_texts(rows, text), known_names(gazetteer))
    # By start, longer ones first, a span lies in another one if any span before it reaches as far.
    before = Window.partitionBy(_KEY, "_row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    whole = spans.withColumn("reach", F.max("end").over(before)).where("reach IS NULL OR reach < end")
    listed = whole.groupBy(_KEY, "_row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "labels", "text"))).alias("spans"))
    names = F.flatten(F.transform(
        "spans", lambda span: F.transform(span["labels"], lambda label: F.struct(label.alias("label"), span["text"].alias("text")))
    ))
    found = _one_per_text(listed.select(_KEY, "_row", names.alias("names")))
    none = F.array().cast("array<struct<label:string,text:string>>")
    return _returned(rows, text, found).withColumn("names", F.coalesce("names", none))


def _unique_names(label: str) -> Column:
    some = F.filter("names", lambda name: name["label"] == label)
    return tx.distinct_ignore_case(F.transform(some, lambda name: name["text"]))


def with_org_gpe(rows: DataFrame, title: Column, body: Column, gazetteer: DataFrame) -> DataFrame:
    """Add ``orgs`` and ``gpes``, the unique names in title, line break and body, in text order."""
    text = F.concat(F.coalesce(title, F.lit("")), F.lit("\n"), F.coalesce(body, F.lit("")))
    return with_names(rows, text, gazetteer).withColumns(
        {"orgs": _unique_names("ORG"), "gpes": _unique_names("GPE")}
    ).drop("names")


def extract_org_gpe(stored: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return with_org_gpe(stored, F.col("title"), tx.article_body(), gazetteer).select("id", "orgs", "gpes")


def extract_entities(stored: DataFrame, gazetteer: DataFrame) -> DataFrame:
    labelled = F.transform("names", lambda name: F.concat(name["label"], F.lit(":"), name["text"]))
    return with_names(stored, tx.article_body(), gazetteer).select(
        "id", F.slice(labelled, 1, MENTION_LIMIT).alias("mentions")
    )


def entities_json_table(stored: DataFrame, gazetteer: DataFrame) -> DataFrame:
    og = extract_org_gpe(stored, gazetteer)
    return og.select("id", entities_json(F.col("orgs"), F.col("gpes")).alias("entities"))


# ---------------------------------------------------------------- topics and relevance


_EDGE = r"[\p{L}\p{Nd}]"


def _term_hits(texts: DataFrame, terms: DataFrame, whole_words: bool = False) -> DataFrame:
    """Every text with each of the lower-case ``terms`` that it contains, ignoring case.

    Terms are filed under their first characters. Only the terms under a key that
    occurs in the text are searched for. With ``whole_words``, a term counts only
    where no letter or digit stands on either side of it.
    """
    key = F.substring("term", 1, KEY_CHARS)
    filed = terms.withColumn("key", key)
    sizes = [row[0] for row in filed.select(F.length("key")).distinct().collect()]
    before = f"(?<!{_EDGE})" if whole_words else ""
    stretches = F.regexp_extract_all(F.col("_text"), F.lit(f"(?s){before}(?=(.{{1,{KEY_CHARS}}}))"), 1)
    keys = F.flatten(F.transform(
        F.array_distinct(stretches), lambda part: F.array(*[F.substring(part, 1, size) for size in sizes])
    )) if sizes else F.array().cast("array<string>")
    if 0 in sizes:
        keys = F.concat(F.array(F.lit("")), keys)
    lowered = texts.withColumn("_text", F.lower("_text"))
    hits = lowered.select(_KEY, "_text", F.explode(F.array_distinct(keys)).alias("key")).join(filed, "key").where(
        F.contains("_text", "term")
    )
    return hits.where(_as_whole_word("_text", "term")) if whole_words else hits


def _as_whole_word(text: str, term: str) -> Column:
    """The term stands somewhere in the text with no letter or digit on either side."""
    quoted = F.replace(F.col(term), F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.regexp_like(F.col(text), F.concat(F.lit(f"(?<!{_EDGE})\\Q"), quoted, F.lit(f"\\E(?!{_EDGE})")))


def with_topics(rows: DataFrame, body: Column, topic_keywords: DataFrame, name: str = "topics") -> DataFrame:
    """Add the sorted topics that have a keyword in the body as whole words, ignoring case."""
    terms = topic_keywords.select("topic", F.lower("keyword").alias("term")).where("term != ''").distinct()
    hits = _term_hits(_texts(rows, body), terms, whole_words=True)
    found = hits.groupBy(_KEY).agg(F.array_sort(F.collect_set("topic")).alias("_topics"))
    return _returned(rows, body, found).withColumn(
        name, F.coalesce("_topics", F.array().cast("array<string>"))
    ).drop("_topics")


def tag_topics(stored: DataFrame, topic_keywords: DataFrame) -> DataFrame:
    return with_topics(stored.drop("topics"), tx.article_body(), topic_keywords).select("id", "topics")


def relevance_text(title: Column, body: Column) -> Column:
    """Title and body joined by two spaces (an empty summary sits between them)."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit("  "), F.coalesce(body, F.lit("")))


def relevant(rows: DataFrame, text: Column, relevance_terms: DataFrame, vocab: str) -> DataFrame:
    """Rows whose text contains any term of a vocabulary, ignoring case and word boundaries."""
    terms = relevance_terms.where(F.col("vocab") == vocab).select(F.lower("term").alias("term")).distinct()
    found = _term_hits(_texts(rows, text), terms).select(_KEY).distinct()
    return rows.withColumn(_KEY, F.md5(text)).join(found, _KEY, "left_semi").drop(_KEY)


def energy_filter(stored: DataFrame, relevance_terms: DataFrame, vocab: str = "topics") -> DataFrame:
    return relevant(stored, relevance_text(F.col("title"), tx.article_body()), relevance_terms, vocab)
