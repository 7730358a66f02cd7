"""Tell new keys from known ones without moving most of them.

A table of bits marks the hashes of all known keys. It is small enough for every
task to hold, so a task settles at once that a key without a mark is new. Only
keys with a mark, the known ones and a few that share a mark by chance, go
through the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one row of the table.
_PAGE_BITS = 32_768
#: Bits for each known key; about one new key in eight shares a mark then.
BITS_PER_KEY = 8
#: The table never takes more than 2**28 bits, 32 MB.
MOST_PAGES = 2**28 // _PAGE_BITS


def _slot(key: Column, pages: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(pages * _PAGE_BITS))


def _marked(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``row``, all columns of a row, and ``marked``: false if its key is surely not known."""
    pages = min(max(known.count() * BITS_PER_KEY // _PAGE_BITS, 1), MOST_PAGES)
    slot = _slot(F.col(key), pages)
    marks = known.where(F.col(key).isNotNull()).groupBy(F.floor(slot / _PAGE_BITS).alias("page")).agg(
        F.bitmap_construct_agg(slot % _PAGE_BITS).alias("bits")
    )
    packed = rows.select(F.struct(*rows.columns).alias("row"), slot.alias("slot"))
    at = (F.col("slot") % _PAGE_BITS).cast("int")
    byte = F.conv(F.hex(F.substr("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("bit_get", byte, at % 8) == 1
    joined = packed.join(F.broadcast(marks), F.floor(F.col("slot") / _PAGE_BITS) == F.col("page"), "left")
    return joined.select("row", F.coalesce(is_set, F.lit(False)).alias("marked"))


def unknown(rows: DataFrame, known: DataFrame, key: str = "url") -> DataFrame:
    """Rows whose ``key`` is no key of ``known``; a NULL key is never known.

    Both frames are read twice, so they should be stored or checkpointed.
    """
    known = known.select(key)
    marked = _marked(rows, known, key)
    unsure = marked.where("marked").join(known, F.col("row")[key] == known[key], "left_anti")
    return marked.where("NOT marked").unionByName(unsure).select("row.*")
