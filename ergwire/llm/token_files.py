"""Token ids of documents as compact binary files.

A file holds whole documents in ascending doc_id order. Its ids are replaced
by their frequency rank in the file, most frequent first, so that common ids
take one byte. Ranks are stored little-endian in 1 to 4 bytes; their lengths
stand apart, four to a control byte. A reader looks the lengths up in a table
and needs no loop over ids.

Layout, little-endian: the magic number and five counts (documents, distinct
ids, ids, control bytes, data bytes) as unsigned 64-bit integers; doc ids as
signed and ids per document as unsigned 64-bit integers; the distinct ids by
rank as unsigned 32-bit integers; control bytes; data bytes; a line break.

Spark writes and reads the files, so they can lie in any store it reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ergwire.llm.tokenization import encoder

MAGIC = int.from_bytes(b"TOKENID1", "little")
#: A file is closed after the document that brings it to this many ids.
FILE_IDS = 8_000_000
#: Lengths of the four values that a control byte describes, two bits each.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.int64) + 1


def encode_file(doc_ids: list[int], texts: list[np.ndarray]) -> bytes:
    """The bytes of one file, without the closing line break."""
    ids = np.concatenate([*texts, np.empty(0, np.uint32)]).astype(np.int64)
    counts = np.bincount(ids) if len(ids) else np.empty(0, np.int64)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = rank_of[ids] if len(ids) else np.empty(0, np.uint32)
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1).astype(np.uint8)
    ends = np.cumsum(lengths)
    data = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for k in range(4):
        longer = np.flatnonzero(lengths > k)
        data[ends[longer] - lengths[longer] + k] = (ranks[longer] >> np.uint32(8 * k)) & 0xFF
    head = np.array([MAGIC, len(texts), len(by_rank), len(ids), len(control), len(data)], dtype="<u8")
    parts = [head, np.array(doc_ids, "<i8"), np.array([len(t) for t in texts], "<u8"), by_rank.astype("<u4"), control, data]
    return b"".join(part.tobytes() for part in parts)


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Doc ids, ids per document, and all ids of a file."""
    magic, documents, distinct, total, controls, size = np.frombuffer(content, "<u8", 6).tolist()
    if magic != MAGIC:
        raise ValueError("not a token id file")
    at = 48

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(content, kind, count, at)
        at += out.nbytes
        return out

    doc_ids, counts, by_rank = take("<i8", documents), take("<u8", documents), take("<u4", distinct)
    lengths = _LENGTHS[take("u1", controls)].reshape(-1)[:total]
    data = np.append(take("u1", size), np.zeros(4, np.uint8))
    starts = np.cumsum(lengths) - lengths
    ranks = data[starts].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return doc_ids, counts.astype(np.int64), by_rank[ranks] if total else np.empty(0, np.uint32)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode all texts, close each with the end id, and write them to a new folder.

    A null text counts as empty. Rows without a doc_id are not written, since
    the files find a document by it. Rows that share a doc_id stay separate.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_column = encoder(tokenizer_file).encode_column
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        size = 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([encode_file(doc_ids, texts)], pa.binary())], names=["file"])

        for batch in batches:
            names = batch.column(0).to_pylist()
            for row, ids in encode_column(batch.column(1)):
                doc_ids.append(names[row])
                texts.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
                if size >= FILE_IDS:
                    yield file()
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield file()

    in_order = (
        documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    files = in_order.mapInArrow(encode, "file binary")
    # The text writer puts out a string's bytes as they are.
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it in the folder;
    ``ids_crc32`` covers its ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids, counts, ids = decode_file(content.as_buffer())
                ends = np.cumsum(counts)
                raw = ids.astype("<u4", copy=False)
                crc = [zlib.crc32(raw[end - count : end]) for end, count in zip(ends, counts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(doc_ids)), *map(pa.array, (doc_ids, ends - counts, counts, np.array(crc, np.int64)))],
                    names=["file", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    rows = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(
        decode, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    # Files are in the order of their tasks, and of their numbers within a task; as text, 1000 would come before 999.
    numbers = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)[^-]*$")]
    before = Window.orderBy(*numbers, "file").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("_ids")).select(
        "file", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before")
    )
    return rows.join(F.broadcast(totals), "file").select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"
    )
