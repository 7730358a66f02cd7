"""Dense vectors of articles, from the company that their words keep.

How often two frequent words stand close to each other, against how often chance
would bring them together, makes a table of words by words. Its strongest
directions give each word a short vector, and an article is the mean of its
words, rare ones weighing more. The table covers all articles; its size depends
on the vocabulary alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ergwire.functions import text as tx
from ergwire.operators.topics import content_words
from ergwire.session import checkpoint_root

SIZE = 64
#: Words with a vector of their own, those in the most articles.
VOCABULARY = 1_500
#: Words up to this far apart keep each other company.
REACH = 5
#: Words whose vectors are in memory at the same time.
WORDS_AT_ONCE = 50_000


@dataclass
class WordVectors:
    words: list[str]
    vectors: np.ndarray
    weights: np.ndarray


def _word_numbers(column: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and vocabulary number of each known word, in order."""
    flat = column.flatten()
    row = np.repeat(np.arange(len(column)), pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
    number = pc.fill_null(pc.index_in(flat, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    return row[number >= 0], number[number >= 0]


def _row_sums(row: np.ndarray, number: np.ndarray, vectors: np.ndarray, rows: int) -> np.ndarray:
    """Sum of the vectors of each row's words; ``row`` ascends."""
    found = np.zeros((rows, vectors.shape[1]))
    for at in range(0, len(row), WORDS_AT_ONCE):
        part = row[at : at + WORDS_AT_ONCE]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        found[part[first]] += np.add.reduceat(vectors[number[at : at + WORDS_AT_ONCE]], first, axis=0)
    return found


def _neighbour_counts(articles: DataFrame, words: list[str]) -> np.ndarray:
    """How often each pair of words stands within reach."""
    size = len(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, total = pa.array(words, pa.string()), np.zeros(size * size, np.int64)
        for batch in batches:
            row, number = _word_numbers(batch.column("words"), vocabulary)
            for far in range(1, REACH + 1):
                near = row[far:] == row[:-far]
                total += np.bincount(number[:-far][near] * size + number[far:][near], minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    summed = articles.select("words").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return counts.reshape(size, size) + counts.reshape(size, size).T


def learn_word_vectors(articles: DataFrame, size: int = SIZE, vocabulary: int = VOCABULARY) -> WordVectors:
    """Vectors of the most frequent of the ``words`` (array) of all articles."""
    frequent = articles.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().where(
        "count > 1"
    ).orderBy(F.desc("count"), "word").limit(vocabulary).collect()
    words, found = [row["word"] for row in frequent], np.array([row["count"] for row in frequent], float)
    if not words:
        return WordVectors([], np.zeros((0, size)), np.zeros(0))
    counts = _neighbour_counts(articles, words)
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / max(counts.sum(), 1)
    surprise = np.log(np.maximum(counts, 1e-12) / np.maximum(expected, 1e-12))
    values, directions = np.linalg.eigh(np.where(counts > 0, np.maximum(surprise, 0), 0))
    strongest = np.argsort(-np.abs(values), kind="stable")[:size]
    vectors = np.zeros((len(words), size))
    vectors[:, : len(strongest)] = directions[:, strongest] * np.sqrt(np.abs(values[strongest]))
    return WordVectors(words, vectors, np.log(1 + articles.count() / found))


def article_embeddings(stored: DataFrame, size: int = SIZE) -> DataFrame:
    """id and embedding, ``size`` numbers of length one, of each article's title and body.

    Articles without a frequent word have the zero vector. The cosine of two
    vectors tells how much their articles are about the same things.
    """
    checkpoint_root(stored.sparkSession)
    text = F.concat_ws("\n", "title", tx.article_body())
    articles = stored.select("id", content_words(text).alias("words")).checkpoint()
    return embed(articles, learn_word_vectors(articles, size)).select("id", "embedding")


def embed(articles: DataFrame, model: WordVectors) -> DataFrame:
    """Replace ``words`` by the ``embedding`` of each row."""
    names = [name for name in articles.columns if name != "words"]
    schema = articles.select(*names).schema.add("embedding", ArrayType(FloatType()))
    weighted = model.vectors * model.weights[:, None]
    shared = articles.sparkSession.sparkContext.broadcast((model.words, weighted))

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, vectors = shared.value
        vocabulary = pa.array(words, pa.string())
        for batch in batches:
            row, number = _word_numbers(batch.column("words"), vocabulary)
            found = _row_sums(row, number, vectors, batch.num_rows)
            found /= np.maximum(np.linalg.norm(found, axis=1), 1e-12)[:, None]
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * found.shape[1]
            lists = pa.ListArray.from_arrays(offsets, pa.array(found.reshape(-1).astype(np.float32)))
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in names], lists], names=schema.names)

    return articles.select(*names, "words").mapInArrow(average, schema)
