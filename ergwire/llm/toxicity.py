"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Reviewers confirm toxic documents, but a document without a confirmation may
still be toxic, so unlabelled text is a mixture and not a clean class. The
classifier minimizes the non-negative positive-unlabelled risk: with the share
of toxic text (the class prior) known, the loss of clean text is the loss of
unlabelled text less that of the toxic part in it, and never below zero.

Features of a text are its different words and their first letters, which
catches inflected forms. The scores use only the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergwire.llm.exchange import small_batches
from ergwire.llm.text_arrays import PrefixHash, TextSlice, letter_runs, lower_latin, release_memory, text_slices

#: Lengths in bytes of the word beginnings that serve as features.
BEGINNINGS = (4, 5, 6)
#: Log-odds of a text when nothing is known about toxic ones.
UNKNOWN = -7.0
#: A feature serves if toxic texts hold it more often by this many standard errors.
CLEARLY = 6.0
_TABLE_BITS = 22


def _features(part: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start positions of words with the hashes of one kind of feature at a time."""
    starts, ends = letter_runs(part)
    hashes = PrefixHash(lower_latin(part.data))
    yield starts, hashes.ranges(starts, ends)
    for length in BEGINNINGS:
        long = ends - starts > length
        yield starts[long], hashes.ranges(starts[long], starts[long] + length) ^ np.uint64(length)


@dataclass
class ToxicityModel:
    """A linear model over the presence of features; ``keys`` are their sorted hashes."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self._maybe = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self._maybe[self.keys >> np.uint64(64 - _TABLE_BITS)] = True

    def scores(self, part: TextSlice) -> np.ndarray:
        """A probability of being toxic for each text of a slice."""
        seen = []
        for starts, hashes in _features(part):
            hit = np.flatnonzero(self._maybe[hashes >> np.uint64(64 - _TABLE_BITS)])
            at = np.searchsorted(self.keys, hashes[hit])
            at[at == len(self.keys)] = 0
            same = self.keys[at] == hashes[hit] if len(self.keys) else np.zeros(0, bool)
            rows = np.searchsorted(part.offsets, starts[hit[same]], side="right") - 1
            seen.append(rows * len(self.keys) + at[same])
        pairs = np.unique(np.concatenate(seen))
        size = max(len(self.keys), 1)
        totals = np.bincount(pairs // size, self.weights[pairs % size], minlength=len(part))
        return 1 / (1 + np.exp(-np.clip(totals + self.bias, -30, 30)))


def _feature_lists(documents: DataFrame) -> list[np.ndarray]:
    """The different features of each text, brought to the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                rows, hashes = [], []
                for starts, values in _features(part):
                    rows.append(np.searchsorted(part.offsets, starts, side="right") - 1)
                    hashes.append(values)
                row, value = np.concatenate(rows), np.concatenate(hashes)
                out = pa.array(_by_row(row, value, len(part)), pa.binary())
                yield pa.RecordBatch.from_arrays([out], names=["features"])

    rows = documents.select("text").mapInArrow(extract, "features binary").toArrow().column(0)
    return [np.frombuffer(row, dtype=np.uint64) for row in rows.to_pylist()]


def _by_row(row: np.ndarray, value: np.ndarray, rows: int) -> list[bytes]:
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    first = np.ones(len(row), dtype=bool)
    first[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[first], value[first]
    bounds = np.searchsorted(row, np.arange(rows + 1))
    return [value[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _without_copies(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Keep one text of those that share any run of eight of their smallest feature hashes.

    A text that was copied many times would make its own words look toxic.
    """
    seen: set[bytes] = set()
    kept = []
    for one in texts:
        marks = {one[k : k + 8].tobytes() for k in range(0, min(len(one), 64), 8)}
        marks |= {one[k : k + 8].tobytes() for k in range(4, min(len(one), 64), 8)}
        if not marks & seen:
            kept.append(one)
        seen |= marks
    return kept


def _select_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray], most: int) -> np.ndarray:
    """Hashes of the features that toxic texts hold clearly more often than unlabelled ones."""
    keys, counts = np.unique(np.concatenate([*toxic, np.empty(0, np.uint64)]), return_counts=True)
    keys, counts = keys[counts >= 3], counts[counts >= 3]
    if not len(keys):
        return keys
    others = np.zeros(len(keys))
    for one in unlabelled:
        at = np.searchsorted(keys, one)
        at[at == len(keys)] = 0
        others[at[keys[at] == one]] += 1 if len(keys) else 0
    share, other_share = counts / max(len(toxic), 1), others / max(len(unlabelled), 1)
    pooled = (counts + others) / (len(toxic) + len(unlabelled))
    spread = np.sqrt(pooled * (1 - pooled) * (1 / max(len(toxic), 1) + 1 / max(len(unlabelled), 1))) + 1e-9
    strength = (share - other_share) / spread
    best = np.argsort(-strength, kind="stable")[:most]
    return np.sort(keys[best[strength[best] > CLEARLY]])


def _matrix(texts: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), len(keys)), dtype=np.float32)
    for row, one in enumerate(texts):
        if len(keys):
            at = np.searchsorted(keys, one)
            at[at == len(keys)] = 0
            out[row, at[keys[at] == one]] = 1
    return out


def fit(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, features: int = 1024,
    steps: int = 400, rate: float = 0.5, decay: float = 1e-4,
) -> ToxicityModel:
    """Minimize the non-negative positive-unlabelled risk of the sigmoid loss by gradient descent.

    Where the estimated loss of clean text would fall below zero, the step
    goes against its gradient, as the estimator's authors propose.
    """
    toxic, unlabelled = _without_copies(toxic), _without_copies(unlabelled)
    keys = _select_features(toxic, unlabelled, features)
    positive, mixed = _matrix(toxic, keys), _matrix(unlabelled, keys)
    weights, bias = np.zeros(len(keys)), float(np.log(prior / (1 - prior)))
    if not len(keys) or not unlabelled:
        return ToxicityModel(keys, weights, UNKNOWN)
    speed, slope = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)

    def gradient(rows: np.ndarray, outer: np.ndarray) -> np.ndarray:
        return np.append(rows.T @ outer.astype(np.float32), outer.sum()) / len(rows)

    for step in range(1, steps + 1):
        at_toxic = 1 / (1 + np.exp(-(positive @ weights.astype(np.float32) + bias)))
        at_mixed = 1 / (1 + np.exp(-(mixed @ weights.astype(np.float32) + bias)))
        clean_loss = at_mixed.mean() - prior * at_toxic.mean()
        toxic_slope = prior * gradient(positive, at_toxic * (1 - at_toxic))
        clean = gradient(mixed, at_mixed * (1 - at_mixed)) - toxic_slope
        total = -clean if clean_loss < 0 else clean - toxic_slope
        total[:-1] += decay * weights
        slope = 0.9 * slope + 0.1 * total
        speed = 0.999 * speed + 0.001 * total**2
        change = rate * 0.1 * (slope / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - float(change[-1])
    return ToxicityModel(keys, weights, bias)


def _sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` ids, chosen by hash so that reruns agree."""
    return rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def train(
    documents: DataFrame, labels: DataFrame, usable: Column | None = None,
    toxic_rows: int = 8_000, unlabelled_rows: int = 12_000,
) -> ToxicityModel:
    """Fit a model on bounded samples.

    ``labels`` (doc_id, toxic) marks confirmed toxic texts with 1. The class
    prior is the share of toxic rows among all labelled ones. ``usable``, a
    condition on doc_id, holds rows out of training. At most ``toxic_rows``
    toxic and ``unlabelled_rows`` other documents serve for fitting. Where no
    feature marks toxic texts, as with fewer than three of them, every text scores low.
    """
    small_batches(documents.sparkSession)
    usable = F.lit(True) if usable is None else usable
    known = labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    shares = known.agg(F.avg((F.col("toxic") == 1).cast("double")).alias("prior")).first()
    prior = min(max(shares["prior"] or 0.0, 0.001), 0.5)
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")

    def of(ids: DataFrame) -> list[np.ndarray]:
        return _feature_lists(texts.join(F.broadcast(ids), "doc_id"))

    toxic = of(_sample(known.where("toxic = 1"), toxic_rows))
    unlabelled = of(_sample(documents.where(usable & F.col("doc_id").isNotNull()), unlabelled_rows))
    model = fit(toxic, unlabelled, prior)
    del toxic, unlabelled
    release_memory()
    return model


def score(documents: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) to the kept columns.

    Null and empty texts get the score of a text without any known feature.
    """
    small_batches(documents.sparkSession)
    columns = documents.select(*keep) if "text" in keep else documents.select(*keep, "text")
    text = columns.columns.index("text")
    schema = documents.select(*keep, F.lit(0.0).alias("score")).schema
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(part) for part in text_slices(batch.column(text))]
            values = pa.array(np.concatenate([*parts, np.empty(0)]))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], values], names=[*keep, "score"])

    return columns.mapInArrow(apply, schema)
