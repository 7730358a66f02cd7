"""Press stories: articles of several outlets about one event, found by density.

An article's vector holds its words, rare ones weighing more, projected at
random to a fixed length. Its heaviest words file it in cells of a word and a
stretch of days. Within a cell, an article is dense if it is similar enough to
the others on average, which follows from the sum of their vectors: no two articles are
compared, so an event that everyone reports costs no more than others. Cells with mostly
the same dense articles make one story. Articles that are dense nowhere are outliers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergwire.functions import text as tx
from ergwire.operators.enrich import with_sentiment
from ergwire.operators.neardup import connected_components
from ergwire.operators.topics import content_words
from ergwire.session import checkpoint_root, new_work_dir

#: Words are counted by hash, so the counts that every task holds have a fixed size.
WORD_SLOTS = 1 << 20
DIMENSIONS = 256
#: Heaviest words of an article, each of which files it in a cell.
KEY_WORDS = 8
#: An event is reported within this many days.
DAYS = 4
#: Least mean cosine with the other articles of a cell.
SIMILARITY = 0.45
#: Cells with more articles are summed where the articles are.
CROWD = 20_000
#: Places in cells that one task compares at a time, about.
BLOCK = 300_000
#: Two cells are one story if they share more than this part of the smaller one.
SHARED = 0.7
#: Least cosine of an undated article with the centre of a story.
CENTRE_SIMILARITY = 0.6


def _vectors(articles: DataFrame) -> DataFrame:
    """Replace ``slots``, the word hashes of each article, by its ``vector`` of length one and heaviest ``keys``."""
    counts = articles.select(F.explode(F.array_distinct("slots")).alias("slot")).groupBy("slot").count().toArrow()
    known = np.zeros(WORD_SLOTS, np.int64)
    known[counts["slot"].to_numpy()] = counts["count"].to_numpy()
    shared = articles.sparkSession.sparkContext.broadcast((known, max(articles.count(), 1)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = shared.value
        random = np.random.default_rng(5)
        place = random.integers(0, DIMENSIONS, (WORD_SLOTS, 2), dtype=np.int16)
        sign = random.integers(0, 2, (WORD_SLOTS, 2), dtype=np.int8) * 2 - 1
        for batch in batches:
            slots = batch.column("slots")
            sizes = np.diff(slots.offsets.to_numpy())
            each, times = np.unique(
                np.repeat(np.arange(len(slots)), sizes) * WORD_SLOTS + slots.flatten().to_numpy(), return_counts=True
            )
            row, slot = np.divmod(each, WORD_SLOTS)
            weight = (1 + np.log(times)) * np.log((total + 1) / found[slot])
            vectors = np.zeros((len(slots), DIMENSIONS))
            for way in (0, 1):
                np.add.at(vectors, (row, place[slot, way]), sign[slot, way] * weight)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)[:, None]
            order = np.lexsort((slot, -weight, row))
            order = order[found[slot[order]] > 1]
            rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            order = order[rank < KEY_WORDS]
            ends = np.searchsorted(row[order], np.arange(len(slots) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("day"),
                pa.ListArray.from_arrays(np.arange(len(slots) + 1, dtype=np.int32) * DIMENSIONS,
                                         pa.array(vectors.reshape(-1).astype(np.float32))),
                pa.ListArray.from_arrays(ends, pa.array(slot[order])),
            ], names=["id", "day", "vector", "keys"])

    return articles.mapInArrow(project, "id long, day long, vector array<float>, keys array<long>")


def _likeness(pairs: DataFrame, keep: str) -> DataFrame:
    """Replace ``vector`` and ``total`` by ``product``, their inner product."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [
                batch.column(name).flatten().to_numpy().reshape(-1, DIMENSIONS) for name in ("vector", "total")
            ]
            product = np.einsum("ij,ij->i", left.astype(np.float64), right)
            others = [column for name, column in zip(batch.schema.names, batch.columns, strict=True) if name not in ("vector", "total")]
            names = [name for name in batch.schema.names if name not in ("vector", "total")]
            yield pa.RecordBatch.from_arrays([*others, pa.array(product)], names=[*names, "product"])

    return pairs.mapInArrow(multiply, f"{keep}, product double")


def _sums(rows: DataFrame, key: str) -> DataFrame:
    total = Summarizer.sum(array_to_vector(F.col("vector").cast("array<double>")))
    return rows.groupBy(key).agg(vector_to_array(total).alias("total"), F.count(F.lit(1)).alias("size"))


def _by_cell(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the numbers of its rows."""
    row, cell = _entries(batch.column("cells"))
    order = np.argsort(cell, kind="stable")
    cells, starts = np.unique(cell[order], return_index=True)
    yield from zip(cells.tolist(), np.split(row[order], starts[1:]), strict=False)


def _entries(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of each element."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, DIMENSIONS)


def _similar(ids: np.ndarray, cells: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
    sizes = [len(part) for part in parts]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[np.concatenate([np.zeros(0, np.int64), *parts])]), pa.array(np.repeat(np.array(cells, np.int64), sizes))],
        names=["id", "cell"],
    )


def _dense_in_blocks(filed: DataFrame, crowded: np.ndarray, pieces: dict[int, int]) -> DataFrame:
    """(id, cell) of the articles that are dense in a cell that is not ``crowded``.

    The cells of a stretch of days are in one block, or in as many as ``pieces``
    tells. An article's vector goes to each of its blocks once, not to each of its cells.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell = _entries(batch.column("cells"))
            kept = ~np.isin(cell, crowded)
            row, cell = row[kept], cell[kept]
            stretch, word = np.divmod(cell, WORD_SLOTS)
            stretches, which = np.unique(stretch, return_inverse=True)
            block = cell - word + word % np.array([pieces.get(at, 1) for at in stretches.tolist()], np.int64)[which]
            order = np.lexsort((block, row))
            row, block, cell = row[order], block[order], cell[order]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(block, prepend=0) != 0))
            yield pa.RecordBatch.from_arrays([
                pa.array(block[first]), batch.column("id").take(pa.array(row[first])), batch.column("vector").take(pa.array(row[first])),
                pa.ListArray.from_arrays(np.append(first, len(row)).astype(np.int32), pa.array(cell)),
            ], names=["block", "id", "vector", "cells"])

    def compare(block: pa.Table) -> pa.Table:
        [batch] = block.combine_chunks().to_batches()
        vectors, cells, dense = _matrix(batch.column("vector")), [], []
        for cell, rows in _by_cell(batch):
            if len(rows) > 1:
                own = vectors[rows].astype(np.float64)
                cells.append(cell)
                dense.append(rows[(own @ own.sum(axis=0) - 1) / (len(rows) - 1) >= SIMILARITY])
        return pa.Table.from_batches([_similar(batch.column("id").to_numpy(), cells, dense)])

    dealt = filed.mapInArrow(deal, "block long, id long, vector array<float>, cells array<long>")
    return dealt.groupBy("block").applyInArrow(compare, "id long, cell long")


def _dense_in_crowds(filed: DataFrame, crowded: np.ndarray) -> DataFrame:
    """(id, cell) of the articles that are dense in a ``crowded`` cell; their vectors stay where they are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        known = set(crowded.tolist())
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            for cell, rows in _by_cell(batch):
                if cell in known:
                    totals[cell] = totals.get(cell, 0) + np.append(vectors[rows].sum(axis=0, dtype=np.float64), len(rows))
        ends = np.arange(len(totals) + 1, dtype=np.int32) * (DIMENSIONS + 1)
        flat = np.concatenate([np.zeros(0), *totals.values()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(flat))], names=["cell", "vector"]
        )

    found = _sums(filed.mapInArrow(add, "cell long, vector array<double>"), "cell").select("cell", "total").toArrow()
    sums = found["total"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS + 1)
    shared = filed.sparkSession.sparkContext.broadcast(dict(zip(found["cell"].to_pylist(), sums, strict=True)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, cells, dense = _matrix(batch.column("vector")), [], []
            for cell, rows in _by_cell(batch):
                if cell in shared.value:
                    total, size = np.split(shared.value[cell], [DIMENSIONS])
                    cells.append(cell)
                    dense.append(rows[(vectors[rows].astype(np.float64) @ total - 1) / (size - 1) >= SIMILARITY])
            yield _similar(batch.column("id").to_numpy(), cells, dense)

    return filed.mapInArrow(compare, "id long, cell long")


def _dense(dated: DataFrame) -> DataFrame:
    """(id, cell) of the articles that are similar to the others of a cell."""
    stretch = F.floor(F.col("day") / DAYS)
    # Stretches overlap by half, so that every event lies wholly in one of them.
    cells = F.transform(
        F.flatten(F.transform("keys", lambda key: F.array(F.struct(key.alias("key"), stretch.alias("at")),
                                                          F.struct(key.alias("key"), (stretch + 1).alias("at"))))),
        lambda cell: cell["at"] * WORD_SLOTS + cell["key"],
    )
    filed = dated.select("id", "vector", cells.alias("cells"))
    counts = filed.select(F.explode("cells").alias("cell")).groupBy("cell").count().where("count > 1").checkpoint()
    # Few enough for their sums to fit in every task, however many articles there are.
    crowd = max(CROWD, dated.count() // 1_000)
    crowded = counts.where(F.col("count") > crowd).select("cell").toArrow()["cell"].to_numpy()
    stretches = counts.where(F.col("count") <= crowd).groupBy(F.floor(F.col("cell") / WORD_SLOTS).alias("at")).agg(F.sum("count").alias("size"))
    pieces = {row["at"]: -(-row["size"] // BLOCK) for row in stretches.where(F.col("size") > BLOCK).collect()}
    dense = _dense_in_blocks(filed, crowded, pieces)
    return dense.unionByName(_dense_in_crowds(filed, crowded)) if len(crowded) else dense


def _joined_cells(dense: DataFrame) -> DataFrame:
    """(cell, label): cells with mostly the same articles have the same label."""
    sizes = dense.groupBy("cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1").checkpoint()
    lists = dense.join(sizes, "cell").groupBy("id").agg(F.array_sort(F.collect_set("cell")).alias("cells"))
    # An article is in 2 * KEY_WORDS cells at most.
    pairs = lists.select(F.explode("cells").alias("a"), "cells").select(
        "a", F.explode(F.filter("cells", lambda cell: cell > F.col("a"))).alias("b")
    ).groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    left, right = [sizes.select(F.col("cell").alias(name), F.col("size").alias(f"size_{name}")) for name in ("a", "b")]
    links = pairs.join(left, "a").join(right, "b").where(F.col("both") > SHARED * F.least("size_a", "size_b"))
    labels = connected_components(links.select("a", "b"), sizes.select(F.col("cell").alias("node")))
    return labels.withColumnRenamed("node", "cell").join(sizes, "cell")


def _undated(vectors: DataFrame, members: DataFrame) -> DataFrame:
    """(id, story) of articles without a time that are close to the centre of a story."""
    told = vectors.join(members, "id")
    # Read from a file, the centres have a known size. Unless they are many, they go to the articles.
    folder = new_work_dir(vectors.sparkSession, "story-centres")
    _sums(told, "story").write.parquet(folder)
    centres = vectors.sparkSession.read.schema("story long, total array<double>, size long").parquet(folder)
    words = told.select("story", F.explode("keys").alias("key")).groupBy("story", "key").count().join(
        centres.select("story", "size"), "story"
    ).where(F.col("count") * 2 >= F.col("size"))
    lost = vectors.where("day IS NULL")
    candidates = lost.select("id", F.explode("keys").alias("key")).join(words, "key").groupBy("id", "story").count().where("count > 1")
    pairs = candidates.join(lost.select("id", "vector"), "id").join(centres, "story")
    length = F.sqrt(F.aggregate("total", F.lit(0.0), lambda sum_, x: sum_ + x * x))
    near = _likeness(pairs.select("id", "story", length.alias("length"), "vector", "total"), "id long, story long, length double")
    best = F.max(F.struct(F.col("product") / F.col("length"), -F.col("story")))
    return near.where(F.col("product") >= CENTRE_SIMILARITY * F.col("length")).groupBy("id").agg(
        (-best["col2"]).alias("story")
    )


def story_clusters(articles: DataFrame, key: str, text: Column, published_at: Column) -> DataFrame:
    """``key`` and ``story`` of every article; a story is named by its smallest key.

    ``story`` is NULL for outliers: articles about an event that no other article
    reports within ``DAYS`` days, and articles without words. An article without a
    time joins the story it is closest to, if any. Rows with a NULL key are outliers.
    """
    checkpoint_root(articles.sparkSession)
    slots = F.transform(content_words(text), lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_SLOTS)))
    day = F.floor(F.unix_seconds(published_at) / 86_400)
    worded = articles.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), day.alias("day"), slots.alias("slots"))
    vectors = _vectors(worded.checkpoint()).checkpoint()
    dense = _dense(vectors.where("day IS NOT NULL")).checkpoint()
    votes = dense.join(_joined_cells(dense), "cell").groupBy("id", "label").agg(F.sum("size").alias("votes"))
    chosen = votes.groupBy("id").agg(F.max(F.struct("votes", "label"))["label"].alias("label")).checkpoint()
    named = chosen.groupBy("label").agg(F.min("id").alias("story"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = chosen.join(named, "label").select("id", "story").checkpoint()
    # An undated article may have the smallest key of its story.
    every = members.unionByName(_undated(vectors, members)).checkpoint()
    names = every.groupBy("story").agg(F.min("id").alias("first"))
    final = every.join(names, "story").select(F.col("id").alias(key), F.col("first").alias("story"))
    return articles.select(key).join(final, key, "left")


def archive_stories(archive: DataFrame) -> DataFrame:
    """archive_id and story of every article of a press archive."""
    return story_clusters(archive, "archive_id", F.concat_ws("\n", "title", "body"), F.col("published_at"))


def story_report(archive: DataFrame, stories: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per story: its articles, outlets, first and last time, who was first, headline and mean sentiment.

    The headline is the earliest title with a letter or digit. Wire copies count
    as articles of their own; articles without a story are left out.
    """
    told = archive.join(stories.where("story IS NOT NULL").dropDuplicates(["archive_id"]), "archive_id")
    scored = with_sentiment(told, F.coalesce("body", F.lit("")), lexicon)
    dated = F.col("published_at").isNotNull()
    first = F.min(F.when(dated, F.struct("published_at", "archive_id", "source")))
    titled = F.when(
        F.col("title").rlike(r"[\p{L}\p{Nd}]"),
        F.struct((~dated).alias("undated"), "published_at", "archive_id", "title"),
    )
    return scored.groupBy("story").agg(
        F.array_sort(F.collect_list("archive_id")).alias("archive_ids"),
        F.count_distinct("source").alias("outlets"),
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
        first["source"].alias("first_source"),
        F.min(titled)["title"].alias("headline"),
        F.avg("polarity").alias("sentiment"),
    )
