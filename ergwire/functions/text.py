"""Text helpers as native Column expressions: white space, tokens, title case.

Java regular expressions' ``\\s`` covers ASCII only, so white space is
spelled out: ASCII controls, the Unicode space separators, the no-break
space and the information separators U+001C to U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
WHITE_SPACE_RUN = WHITE_SPACE_CLASS + "+"

# A token is a maximal run of Unicode letters, decimal digits and apostrophes.
TOKEN_CHARS = r"\p{L}\p{Nd}'"
TOKEN = f"[{TOKEN_CHARS}]+"
# Tokens and the text between them, in order: joining the pieces gives the text back.
TOKEN_OR_GAP = f"[{TOKEN_CHARS}]+|[^{TOKEN_CHARS}]+"


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Column expressions are trees: a value used several times, especially
    inside a lambda, is recomputed at every use. Wrapping it in a
    one-element array and transforming that array evaluates it once.
    """
    return F.transform(F.array(value), body)[0]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{WHITE_SPACE_RUN}|{WHITE_SPACE_RUN}$", "")


def strip_plain(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks only."""
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def is_blank(c: Column) -> Column:
    """True for '' and white-space-only text (NULL stays NULL)."""
    return F.regexp_replace(c, WHITE_SPACE_RUN, "") == ""


def clean_text(c: Column) -> Column:
    """Collapse white-space runs to one space and trim; NULL gives ''."""
    collapsed = F.regexp_replace(F.coalesce(c, F.lit("")), WHITE_SPACE_RUN, " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def article_body() -> Column:
    """The body of a stored article: content, else text, else ''."""
    return F.coalesce(F.col("content"), F.col("text"), F.lit(""))


def tokens(c: Column) -> Column:
    """Lower-cased tokens of a text, in order."""
    return F.transform(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(TOKEN), 0), F.lower)


def title_case(c: Column) -> Column:
    """Strip, then upper-case the first letter of each letter run and lower-case the rest.

    'u.s.' gives 'U.S.', 'BP' gives 'Bp', "o'neil-smith" gives "O'Neil-Smith".
    """
    runs = F.regexp_extract_all(strip_ws(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(
        F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), F.initcap(r)).otherwise(r)), ""
    )


def distinct_ignore_case(arr: Column) -> Column:
    """Drop items whose lower case equals an earlier item's; keeps first spelling and order."""
    def keep_first(a):
        lowered = F.transform(a, F.lower)
        return bind(lowered, lambda low: F.filter(a, lambda x, i: F.array_position(low, F.lower(x)) == i + 1))

    return bind(arr, keep_first)
