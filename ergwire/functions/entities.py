"""Stored entity strings: parsing both formats, de-duplication and serialization.

The store holds entities either as JSON ``{"org": [...], "gpe": [...]}``
or in an older ``LABEL:text;LABEL:text`` form. Both are read natively
(``try_parse_json`` and ``split``) into an array of (label, text) mentions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ergwire.functions.text import bind, strip_ws

WANTED_LABELS = ("ORG", "GPE")
MENTION_TYPE = "array<struct<label:string,text:string>>"


def _mention(label: Column, text: Column) -> Column:
    return F.struct(label.alias("label"), text.alias("text"))


def _keep_text(arr: Column) -> Column:
    trimmed = F.transform(arr, lambda m: _mention(m["label"], strip_ws(m["text"])))
    return F.filter(trimmed, lambda m: m["text"].isNotNull() & (m["text"] != ""))


def _from_json(entities: Column) -> Column:
    # The parser ignores what follows a complete value. As the first of two items, the object has to end where the text does.
    pair = F.try_parse_json(F.concat(F.lit("["), entities, F.lit(',"end"]')))
    whole = bind(pair, lambda two: F.when(F.try_variant_get(two, "$[1]", "string") == "end", two))
    return bind(whole, lambda two: F.concat(_strings(two, "org", "ORG"), _strings(two, "gpe", "GPE")))


def _strings(pair: Column, key: str, label: str) -> Column:
    """The strings of an array under ``key`` as mentions; a variant tells them from other values."""
    values = F.coalesce(F.try_variant_get(pair, f"$[0].{key}", "array<variant>"), F.array().cast("array<variant>"))
    strings = F.filter(values, lambda value: F.schema_of_variant(value) == "STRING")
    return F.transform(strings, lambda value: _mention(F.lit(label), F.try_variant_get(value, "$", "string")))


def _from_pairs(entities: Column) -> Column:
    pieces = F.filter(F.split(entities, ";"), lambda p: F.instr(p, ":") > 0)
    pairs = F.transform(
        pieces,
        lambda p: _mention(
            F.substring_index(p, ":", 1), F.substring(p, F.instr(p, ":") + 1, 1 << 30)
        ),
    )
    return F.filter(pairs, lambda m: m["label"].isin(*WANTED_LABELS))


def parse_mentions(entities: Column) -> Column:
    """Wanted (label, text) mentions of a stored entity string, in order, repeats kept.

    JSON values give their 'org' items then their 'gpe' items; invalid
    JSON gives none, and items that are no strings are skipped. Other values are split on ';' and at the first ':';
    the label must be ORG or GPE exactly. Texts are trimmed and blank
    ones dropped. NULL and '' give an empty array.
    """
    raw = (
        F.when(entities.isNull() | (entities == ""), F.array().cast(MENTION_TYPE))
        .when(F.startswith(entities, F.lit("{")), _from_json(entities))
        .otherwise(_from_pairs(entities))
    )
    return _keep_text(raw).cast(MENTION_TYPE)


def texts_with_label(mentions: Column, label: str) -> Column:
    return F.transform(F.filter(mentions, lambda m: m["label"] == label), lambda m: m["text"])


def entities_json(orgs: Column, gpes: Column) -> Column:
    """The stored JSON form of an article's organization and place lists."""
    return F.to_json(F.struct(orgs.alias("org"), gpes.alias("gpe")))
