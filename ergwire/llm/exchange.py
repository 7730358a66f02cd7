"""Questions that batches of rows ask about the whole table.

Some steps need, for each of many small keys of a row, a fact about all rows
that share the key. Sending every key as a row of its own is slow, so a batch
of rows packs its questions by range of keys, one message per range. All messages
of a range meet in one group, which answers them, and the answers return to
the batch. A key that is frequent in the table is asked about once per batch,
so it does not make its range large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergwire.llm.text_arrays import release_memory

Prepare = Callable[[pa.RecordBatch, int], tuple[dict[int, bytes], bytes]]
Answer = Callable[[list[bytes]], list[bytes]]
Finish = Callable[[bytes, dict[int, bytes]], pa.Table]


#: Rows that ask together hold at most this many bytes, or are one row.
BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of ``BATCH_BYTES``, or of one longer row.

    Spark's default of 64 MB is held several times over, in the executor's
    buffers and in the Python worker, for every running task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halve a batch until each part is small enough."""
    if batch.num_rows < 2 or batch.nbytes <= BATCH_BYTES:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from _parts(batch.slice(0, half))
        yield from _parts(batch.slice(half))


def consult(frame: DataFrame, prepare: Prepare, answer: Answer, finish: Finish, schema: str) -> DataFrame:
    """Ask about the keys of each batch and rebuild rows from the answers.

    ``prepare(batch, bits)`` returns the questions by range (0 to 2**bits - 1)
    and what the batch has to remember. ``answer`` gets all questions of one
    range and returns an answer for each. ``finish`` gets what a batch
    remembered and its answers by range. The rows of ``frame`` must come in
    the same order when a lost task runs again, as those of a file do.
    """
    small_batches(frame.sparkSession)
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(max(partitions * 4 - 1, 1).bit_length(), 20)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(part for whole in batches for part in _parts(whole)):
            questions, memory = prepare(batch, bits)
            parts = list(questions)
            spread = (task * 7919 + number) % (1 << bits)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*parts, -1 - spread], pa.int32()), pa.array([f"{task}-{number}"] * (len(parts) + 1)),
                    pa.array([*parts, -1], pa.int32()), pa.array([*questions.values(), memory], pa.binary()),
                ],
                names=["target", "batch", "part", "body"],
            )

    def reply(table: pa.Table) -> pa.Table:
        release_memory()
        if table["target"][0].as_py() < 0:
            return table.drop_columns(["target"])
        answers = answer(table["body"].to_pylist())
        return pa.table([table["batch"], table["part"], pa.array(answers, pa.binary())], names=["batch", "part", "body"])

    def gather(table: pa.Table) -> pa.Table:
        release_memory()
        bodies = dict(zip(table["part"].to_pylist(), table["body"].to_pylist(), strict=True))
        return finish(bodies.pop(-1), bodies)

    sent = frame.mapInArrow(send, "target int, batch string, part int, body binary")
    replies = sent.groupBy("target").applyInArrow(reply, "batch string, part int, body binary")
    return replies.groupBy("batch").applyInArrow(gather, schema)


def _marked(frame: DataFrame, ids: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Add ``_marked``: false for rows whose ``by`` columns are surely not in ``ids``.

    The marks are a table of 2**25 bits, 4 MB whatever the size of the data.
    """
    slot = F.pmod(F.xxhash64(*by), F.lit(1 << 25))
    bits = F.broadcast(
        ids.groupBy(F.floor(slot / 32_768).alias("_page")).agg(F.bitmap_construct_agg(slot % 32_768).alias("_bits"))
    )
    byte = F.conv(F.hex(F.substr("_bits", F.floor(slot % 32_768 / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("bit_get", byte, (slot % 8).cast("int")) == 1
    return (
        frame.withColumn("_page", F.floor(slot / 32_768)).join(bits, "_page", "left")
        .select(*frame.columns, F.coalesce(is_set, F.lit(False)).alias("_marked"))
    )


def among(frame: DataFrame, ids: DataFrame, *by: str) -> DataFrame:
    """Rows of ``frame`` whose ``by`` columns (doc_id) are in ``ids``, without shuffling most other rows."""
    by = by or ("doc_id",)
    return _marked(frame, ids, by).where("_marked").drop("_marked").join(ids.select(*by).distinct(), [*by], "left_semi")


def without(frame: DataFrame, ids: DataFrame, *by: str) -> DataFrame:
    """Rows of ``frame`` whose ``by`` columns (doc_id) are not in ``ids``, without shuffling most of them."""
    by = by or ("doc_id",)
    rows = _marked(frame, ids, by)
    unsure = rows.where("_marked").join(ids.select(*by).distinct(), [*by], "left_anti")
    return rows.where(~F.col("_marked")).unionByName(unsure).drop("_marked")


def packed(*arrays: np.ndarray) -> bytes:
    """Several arrays in one byte string; :func:`unpacked` takes them apart."""
    head = np.array([len(arrays), *[array.nbytes for array in arrays]], dtype=np.int64)
    return b"".join([head.tobytes(), *[array.tobytes() for array in arrays]])


def unpacked(body: bytes, *kinds: type) -> list[np.ndarray]:
    sizes = np.frombuffer(body, np.int64, len(kinds) + 1)[1:]
    at = 8 * (len(kinds) + 1) + np.cumsum(sizes) - sizes
    return [
        np.frombuffer(body, kind, size // np.dtype(kind).itemsize, start)
        for kind, size, start in zip(kinds, sizes.tolist(), at.tolist(), strict=True)
    ]


def occurrences(
    rows: DataFrame, keys: Callable[[pa.RecordBatch], list[np.ndarray]],
    result: Callable[[np.ndarray, list[np.ndarray]], pa.Table], schema: str,
) -> DataFrame:
    """How often each key of each row occurs in the whole table.

    The first column of ``rows`` is an id. ``keys`` gives the unsigned 64-bit
    hashes of every row of a batch. ``result`` gets ids and, for each, the
    counts in the order of its keys, as integers up to 65535, and returns rows
    of ``schema``. Keys are compared by their leading 34 bits or more, so a
    count may be too high but never too low.
    """

    def prepare(batch: pa.RecordBatch, bits: int) -> tuple[dict[int, bytes], bytes]:
        each = keys(batch)
        every = np.concatenate([*each, np.empty(0, np.uint64)])
        known, place, times = np.unique(every >> np.uint64(32 - bits), return_inverse=True, return_counts=True)
        bounds = np.searchsorted(known >> np.uint64(32), np.arange((1 << bits) + 1, dtype=np.uint64))
        short, times = known.astype(np.uint32), np.minimum(times, 65_535).astype(np.uint16)
        questions = {
            part: packed(short[a:b], times[a:b])
            for part, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)) if b > a
        }
        sizes = np.array([len(one) for one in each], dtype=np.int64)
        return questions, packed(batch.column(0).to_numpy().astype(np.int64), sizes, place.astype(np.uint32))

    def answer(questions: list[bytes]) -> list[bytes]:
        parts = [unpacked(body, np.uint32, np.uint16) for body in questions]
        known, place = np.unique(np.concatenate([short for short, _ in parts]), return_inverse=True)
        totals = np.bincount(place, np.concatenate([times for _, times in parts]), minlength=len(known))
        counts = np.minimum(totals[place], 65_535).astype(np.uint16)
        ends = np.cumsum([len(short) for short, _ in parts])
        return [counts[end - len(short) : end].tobytes() for end, (short, _) in zip(ends, parts, strict=True)]

    def finish(memory: bytes, answers: dict[int, bytes]) -> pa.Table:
        ids, sizes, place = unpacked(memory, np.int64, np.int64, np.uint32)
        counts = np.frombuffer(b"".join(answers[part] for part in sorted(answers)), np.uint16)[place]
        ends = np.cumsum(sizes)
        return result(ids, [counts[end - size : end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)])

    return consult(rows, prepare, answer, finish, schema)
