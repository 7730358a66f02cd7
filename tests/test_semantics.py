"""Topics and vectors bring articles of one theme together."""

import random

import numpy as np

from ergwire.operators import embeddings

SCHEMA = "id long, title string, content string, text string"


def _themed(spark, seed=1):
    """Made-up articles: each has words of one of three themes and words that all share."""
    draw = random.Random(seed)
    themes = [[f"{name}{letter}" for letter in "abcdefghijklmnop"] for name in ("wind", "coal", "grid")]
    shared = [f"common{letter}" for letter in "abcdefgh"]
    rows = []
    for k in range(240):
        words = [draw.choice(themes[k % 3]) for _ in range(25)] + [draw.choice(shared) for _ in range(10)]
        rows.append((k, None, " ".join(draw.sample(words, len(words))), None))
    return spark.createDataFrame([*rows, (900, None, None, None), (901, "12", " 77 ", None)], SCHEMA)


def test_vectors_have_length_one(spark):
    found = embeddings.article_embeddings(_themed(spark), size=8).collect()
    sizes = {row["id"]: np.linalg.norm(row["embedding"]) for row in found}
    assert len(found) == 242 and all(abs(sizes[k] - 1) < 1e-5 for k in range(240)) and sizes[900] == sizes[901] == 0
    assert embeddings.article_embeddings(_themed(spark).limit(0)).count() == 0
