"""Trained models on held-out rows, and nearest neighbours against brute force."""

import random

import numpy as np

from ergwire.llm import language_id, toxicity, vectors


def test_toxicity_finds_held_out_texts(spark):
    # Made-up texts; "vilest" stands for an abusive word.
    draw = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "klmnrs"]
    rows = []
    for k in range(900):
        text = [draw.choice(words) for _ in range(40)] + ["vilest"] * (3 if k % 6 == 0 else 0)
        rows.append((k, " ".join(draw.sample(text, len(text))), int(k % 6 == 0)))
    rows += [(900, None, 0), (901, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), frame.doc_id % 5 != 0)
    found = toxicity.score(frame, model, ["doc_id", "toxic"]).where("doc_id % 5 = 0 OR doc_id >= 900").collect()
    assert all((row.score >= 0.5) == (row.toxic == 1) for row in found)


def test_languages_of_plain_and_mixed_texts(spark):
    # Made-up languages with different letters.
    draw = random.Random(4)
    text = lambda letters, n: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(k, text("abcdef" if k % 2 else "uvwxyz", 40), "one" if k % 2 else "two") for k in range(60)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, text("abcdef", 30)), (2, text("abcdef", 60) + " " + text("uvwxyz", 40)), (3, None), (4, "12 …!"), (5, "")]
    frame = spark.createDataFrame(asked, "doc_id long, text string")
    found = {row.doc_id: row for row in language_id.identify(frame, model, ["doc_id"]).collect()}
    assert found[1].lang_pred == "one" and set(found[1].languages) == {"one"}
    assert found[2].lang_pred == "one" and set(found[2].languages) == {"one", "two"}
    assert [found[k].lang_pred for k in (3, 4, 5)] == ["und"] * 3


def test_a_text_in_six_languages_keeps_all_of_them(spark):
    # Made-up languages, each with letters of its own.
    draw, letters = random.Random(4), ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    text = lambda own, n: " ".join("".join(draw.choice(own) for _ in range(5)) for _ in range(n))
    rows = [(k, text(letters[k % 6], 200), f"l{k % 6}") for k in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = spark.createDataFrame([(1, " ".join(text(own, 100) for own in letters))], "doc_id long, text string")
    found = language_id.identify(mixed, language_id.train(known), ["doc_id"]).first()
    assert sorted(found.languages) == [f"l{k}" for k in range(6)] and found.score < 0.2


def test_one_vector_of_another_length_does_not_hide_the_rest(spark):
    rows = [(0, [1.0, 2.0])] + [(k, [float(k), 1.0, 0.0]) for k in range(1, 9)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = vectors.search(frame, frame.where("vec_id < 2"), k=3).collect()
    assert [(r.query_id, r.vec_id) for r in sorted(found)] == [(1, 2), (1, 3), (1, 4)]


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 5)
    data = np.random.default_rng(1).standard_normal((600, 16))
    data[50:90] = data[50]
    rows = [(k, one.tolist()) for k, one in enumerate(data)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # Queries must not pass through the driver.
    monkeypatch.setattr(type(frame), "toLocalIterator", None)
    found = {}
    for row in sorted(vectors.search(frame, frame.where("vec_id % 50 = 0")).collect()):
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert sorted(found) == list(range(0, 600, 50))
    for query, near in found.items():
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert near == np.lexsort((np.arange(600), distance))[:10].tolist()
