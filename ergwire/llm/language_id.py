"""Language identification for texts that may mix languages.

Every language has a distribution over letter trigrams, counted on documents
of known language. A text is a mixture of these distributions; expectation
maximization finds the proportions. The number of languages is chosen by
penalized likelihood: one more language has to explain the text clearly better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergwire.llm.text_arrays import TextSlice, lower_latin, text_slices

TRIGRAMS = 4096
UNKNOWN = "und"
#: Texts whose trigram counts are held at once.
_ROWS = 512
_STEPS = 12


def trigram_counts(part: TextSlice) -> np.ndarray:
    """Hashed letter trigrams of each text; runs of other characters count as one space."""
    low = lower_latin(part.data)
    letter = ((low >= 0x61) & (low <= 0x7A)) | (low >= 0x80)
    low[~letter] = 0x20
    row = np.repeat(np.arange(len(part)), np.diff(part.offsets))
    keep = letter.copy()
    keep[1:] |= letter[:-1] | (row[1:] != row[:-1])
    keep[:1] = True
    low, row = low[keep].astype(np.uint32), row[keep]
    grams = low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA77) + low[2:] * np.uint32(0xC2B2AE3D)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
    whole = row[2:] == row[:-2] if len(row) > 2 else np.zeros(0, bool)
    at = row[2:][whole] * TRIGRAMS + grams[whole] if len(row) > 2 else np.zeros(0, np.int64)
    return np.bincount(at, minlength=len(part) * TRIGRAMS).reshape(len(part), TRIGRAMS)


def _groups(column: pa.Array) -> Iterator[TextSlice]:
    """Slices of at most ``_ROWS`` texts."""
    for part in text_slices(column):
        for first in range(0, len(part), _ROWS):
            offsets = part.offsets[first : first + _ROWS + 1]
            yield TextSlice(part.first + first, part.data[offsets[0] : offsets[-1]], offsets - offsets[0])


@dataclass
class LanguageModel:
    """Names of the languages and their trigram probabilities, one row each."""

    names: list[str]
    chances: np.ndarray

    def proportions(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of each language in each text, and the number of languages chosen.

        Languages that are not chosen have the share 0.
        """
        counts = counts.astype(np.float32)
        totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        shares = np.full((len(counts), len(self.names)), 1 / len(self.names), dtype=np.float32)
        for _ in range(_STEPS):
            shares *= (counts / (shares @ self.chances)) @ self.chances.T / totals
            shares = np.maximum(shares, 1e-8)
        order = np.argsort(-shares, axis=1, kind="stable")
        best, best_value, number = None, None, None
        for size in range(1, len(self.names) + 1):
            chosen = np.zeros_like(shares)
            np.put_along_axis(chosen, order[:, :size], np.take_along_axis(shares, order[:, :size], 1), 1)
            chosen /= chosen.sum(axis=1, keepdims=True)
            fit = (counts * np.log(chosen @ self.chances + 1e-30)).sum(axis=1)
            value = fit - (size - 1) * 2 * np.log(totals[:, 0] + 1)
            if best is None:
                best, best_value, number = chosen, value, np.ones(len(counts), dtype=np.int32)
            else:
                better = value > best_value
                best[better], best_value[better], number[better] = chosen[better], value[better], size
        return best, number


def train(documents: DataFrame, usable: Column | None = None, most: int = 20_000) -> LanguageModel:
    """Count trigrams per language on at most ``most`` documents of known language.

    ``usable``, a condition on doc_id, holds rows out of training.
    """
    usable = F.lit(True) if usable is None else usable
    known = documents.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    ids = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for part in _groups(batch.column(1)):
                counts = trigram_counts(part)
                here = names[part.first : part.first + len(part)]
                for name in set(here):
                    sums[name] = sums.get(name, 0) + counts[here == name].sum(axis=0)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([total.tolist()])], names=["lang", "counts"])

    rows = (
        known.join(F.broadcast(ids), "doc_id").select("lang", "text")
        .mapInArrow(count, "lang string, counts array<long>").collect()
    )
    sums = {}
    for row in rows:  # one row per task and language
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["counts"])
    names = sorted(sums)
    chances = np.array([sums[name] + 0.1 for name in names], dtype=np.float64).reshape(len(names), TRIGRAMS)
    return LanguageModel(names, (chances / chances.sum(axis=1, keepdims=True)).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Add lang_pred, score and languages to the kept columns.

    ``languages`` maps each language found in the text to its share;
    lang_pred is the largest and score its share. A text that is null or has
    no letter gets "und", the score 0 and no language.
    """
    columns = documents.select(*keep, "text")
    schema = documents.select(
        *keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.create_map(F.lit(""), F.lit(0.0)).alias("languages")
    ).schema
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.names
        for batch in batches:
            found, scores, languages = [], [], []
            for part in _groups(batch.column(len(keep))):
                counts = trigram_counts(part)
                shares, _ = shared.value.proportions(counts) if names else (np.zeros((len(part), 0)), None)
                plain = np.add.reduceat(
                    np.append(((part.data | 0x20) >= 0x61) & ((part.data | 0x20) <= 0x7A), False).astype(np.int64), part.offsets[:-1]
                ) * (np.diff(part.offsets) > 0)
                for row in range(len(part)):
                    known = plain[row] or any(map(str.isalpha, part.text_bytes(row).decode()))
                    if not known or not names:
                        found.append(UNKNOWN), scores.append(0.0), languages.append([])
                        continue
                    top = int(shares[row].argmax())
                    found.append(names[top]), scores.append(min(float(shares[row, top]), 1.0))
                    languages.append([(names[k], float(shares[row, k])) for k in np.flatnonzero(shares[row])])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(languages, pa.map_(pa.string(), pa.float64()))],
                names=[*keep, "lang_pred", "score", "languages"],
            )

    return columns.mapInArrow(apply, schema)
