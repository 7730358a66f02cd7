"""Memory and shuffles stay small where tables are large."""

import tracemalloc

import numpy as np

from ergwire import schemas
from ergwire.operators import discovery, embeddings, enrich, stories
from ergwire.session import checkpoint_root


def _articles(spark, bodies):
    """Made-up articles."""
    return spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "id long, content string").selectExpr(
        "id", "'' AS title", "content", "CAST(NULL AS STRING) AS text"
    )


def test_texts_stay_where_they_are_when_names_are_searched(spark, capsys):
    names = spark.createDataFrame([("Orla Bank", "ORG")], schemas.GAZETTEER)
    rows = _articles(spark, ["At Orla Bank today", "none"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        enrich.named_rows(rows, rows["content"], names).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [first" in capsys.readouterr().out


def test_new_names_have_a_known_size(spark, monkeypatch):
    seen = []
    search = discovery.named_rows
    monkeypatch.setattr(discovery, "named_rows", lambda rows, text, names: seen.append(names) or search(rows, text, names))
    listed = spark.createDataFrame([("Orla Bank", "ORG"), ("Quen", "GPE")], schemas.GAZETTEER)
    bodies = ["shares of Orla Bank fell in Quen today", "shares of Ferrow Works fell in Quen today"] * 3
    found = discovery.discover_names(_articles(spark, bodies), listed).collect()
    assert [tuple(row) for row in found] == [("Ferrow Works", "ORG", 3)]
    assert seen[0].inputFiles()


def test_word_vectors_are_summed_in_little_memory():
    rng = np.random.default_rng(1)
    row, number = np.sort(rng.integers(0, 50, 400_000)), rng.integers(0, 9, 400_000)
    vectors = rng.random((9, 64))
    tracemalloc.start()
    found = embeddings._row_sums(row, number, vectors, 60)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    counts = np.bincount(row * 9 + number, minlength=540).reshape(60, 9)
    assert np.allclose(found, counts @ vectors)
    assert peak < 60e6


def test_vectors_do_not_travel_to_every_cell(spark, monkeypatch):
    checkpoint_root(spark)
    rng = np.random.default_rng(2)
    vectors = np.eye(stories.DIMENSIONS)[rng.integers(0, 2, 80)] + rng.normal(0, 0.03, (80, stories.DIMENSIONS))
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32).astype(float)
    days, keys = rng.integers(-6, 6, 80).tolist(), [rng.choice(9, 3, replace=False).tolist() for _ in range(80)]
    cells = {}
    for at, day in enumerate(days):
        for cell in [(day // stories.DAYS + late, key) for late in (0, 1) for key in keys[at]]:
            cells.setdefault(cell, []).append(at)
    expected = sorted(
        (at, stretch * stories.WORD_SLOTS + key)
        for (stretch, key), members in cells.items() if len(members) > 1
        for at in members if np.mean([vectors[at] @ vectors[b] for b in members if b != at]) >= stories.SIMILARITY
    )
    assert 0 < len(expected) < 480
    rows = spark.createDataFrame(
        list(zip(range(80), days, vectors.tolist(), keys, strict=True)), "id long, day long, vector array<float>, keys array<long>"
    )
    found = stories._dense(rows)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == expected
    # Crowded cells and days that fill several blocks give the same.
    for crowd, block in ((8, 300_000), (20_000, 20), (8, 20)):
        monkeypatch.setattr(stories, "CROWD", crowd)
        monkeypatch.setattr(stories, "BLOCK", block)
        assert sorted(map(tuple, stories._dense(rows).collect())) == expected
