"""Pack tokenized documents into sequences of a fixed length.

Every document is cut into pieces of at most the sequence length. How many
pieces have each length is a table of fixed size, and packing works on it
alone: lengths are placed longest first, each into the shortest open pack
with room for it, for as many packs of one pattern at once as there are. The
resulting patterns name slots for every length, and the pieces of a length
take its slots by rank.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergwire.llm.numbering import numbered, stored
from ergwire.llm.tokenization import encoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pieces(documents: DataFrame, tokenizer_file: str, sequence_length: int, end_id: int) -> DataFrame:
    """Encode each text, add the end id, and cut it; one row per piece.

    A null text counts as empty and gives one piece that holds the end id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_column = encoder(tokenizer_file).encode_column
        for batch in batches:
            doc_ids, rows = batch.column(0), []
            for row, ids in encode_column(batch.column(1)):
                whole = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(whole), sequence_length):
                    piece = whole[start : start + sequence_length]
                    rows.append((row, start, len(piece), zlib.crc32(piece.tobytes()), len(whole)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(columns[0])), *[pa.array(column) for column in columns[1:]]],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def pack_lengths(counts: dict[int, int], sequence_length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in one pack) and how many packs follow each.

    ``counts`` says how many pieces have each length. The work depends on the
    number of different lengths, not on the number of pieces.
    """
    done: list[tuple[tuple[int, ...], int]] = []
    open_packs: list[tuple[int, int, tuple[int, ...], int]] = []  # filled, order, pattern, packs
    made = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if open_packs and open_packs[0][0] + length <= sequence_length:
                filled, _, pattern, packs = heapq.heappop(open_packs)
            else:
                filled, pattern, packs = 0, (), left
            used = min(left, packs)
            left -= used
            if packs > used:
                made += 1
                heapq.heappush(open_packs, (filled, made, pattern, packs - used))
            filled, pattern = filled + length, (*pattern, length)
            if filled == sequence_length:
                done.append((pattern, used))
            else:
                made += 1
                heapq.heappush(open_packs, (filled, made, pattern, used))
    return done + [(pattern, packs) for _, _, pattern, packs in sorted(open_packs)]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) of every slot of the patterns."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            rank = taken.get(length, 0)
            rows.append((length, rank, rank + packs, sequence, offset))
            taken[length] = rank + packs
            offset += length
        sequence += packs
    return rows


def pack(
    documents: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Place every id of every document in exactly one sequence.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32, doc_tokens, sequence_id and offset. The pieces of a
    sequence follow each other from 0 without a gap; padding, if any, comes
    last. Rows with the same doc_id are packed as separate documents, and an
    empty table gives no piece.
    """
    spark = documents.sparkSession
    cut = stored(pieces(documents, tokenizer_file, sequence_length, end_id), "pieces")
    # At most one row per length up to sequence_length reaches the driver.
    counts = {row["length"]: row["count"] for row in cut.groupBy("length").count().collect()}
    below, total = [], 0
    for length in sorted(counts):
        below.append((length, total))
        total += counts[length]
    first = F.broadcast(spark.createDataFrame(below, "length long, _first long"))
    places = F.broadcast(
        spark.createDataFrame(
            slots(pack_lengths(counts, sequence_length)),
            "length long, _from long, _to long, _sequence long, offset long",
        )
    )
    ranked = numbered(cut, [F.col(name) for name in ("length", "doc_id", "start")]).join(first, "length")
    rank = F.col("position") - F.col("_first")
    return (
        ranked.withColumn("_rank", rank)
        .join(places, "length")
        .where("_rank >= _from AND _rank < _to")
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens",
            (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset",
        )
    )
