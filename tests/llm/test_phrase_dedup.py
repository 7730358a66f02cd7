"""Removal of repeated passages against a plain version that keeps every passage in a dictionary."""

import hashlib
import random
import re

import pytest

from ergwire.llm import jobs, phrase_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, length):
    """(doc_id, number of words, removed words, remaining words) of each row."""
    split = [(key, WORD.findall(text or "")) for key, text in rows]
    first = {}
    for key, words in split:
        for k in range(len(words) - length + 1):
            name = tuple(words[k : k + length])
            first[name] = min(first.get(name, float("inf")), float("inf") if key is None else key)
    result = []
    for key, words in split:
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k : k + length])] < (float("inf") if key is None else key):
                gone.update(range(k, k + length))
        result.append((key, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return result


def made_up(seed):
    """Texts made up for the test, with copied passages, repeated rows and odd white space."""
    rng = random.Random(seed)
    names = ["a", "b", "Ä", "oil", "gas field", "x" * 40, "the", "THE", "ü", "\x1c"]
    passages = [[rng.choice(names) for _ in range(rng.randint(3, 20))] for _ in range(12)]
    rows = []
    for key in range(120):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(names) for _ in range(rng.randint(1, 9))]
        rows.append((key * 3 % 120, "".join(w + rng.choice([" ", "\n", "\t  "]) for w in words)))
    rows += [rows[4], (None, rows[5][1]), (None, None), (7, None), (500, ""), (501, " \n "), (502, rows[6][1].rstrip())]
    return rows


@pytest.mark.parametrize(("length", "group_size"), [(13, 300_000), (6, 20), (2, 7)])
def test_equals_a_dictionary_of_all_passages(spark, length, group_size):
    rows = made_up(length)
    # Columns with the names of results are replaced, others stay.
    table = spark.createDataFrame([(*r, "old", 5) for r in rows], "doc_id long, text string, n_words string, candidates int")
    found = phrase_dedup.remove_repeated_passages(table.repartition(4), length, group_size=group_size)
    assert found.columns == ["doc_id", "candidates", "text", "n_words", "n_removed", "kept_sha256"]
    got = [(r["doc_id"], r["n_words"], r["n_removed"], r["text"] or "") for r in found.collect()]
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, *r[1:]))
    assert order(got) == order(plain(rows, length))
    assert {r["candidates"] for r in found.collect()} == {5}
    assert found.where("text IS NULL").count() == sum(text is None for _, text in rows)


def test_tables_without_words(spark):
    schema = "doc_id long, text string"
    assert phrase_dedup.remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, " ")], schema)
    assert {(r["n_words"], r["n_removed"]) for r in phrase_dedup.remove_repeated_passages(nothing).collect()} == {(0, 0)}


def test_given_documents(spark, small_dir):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = jobs.remove_repeated_phrases(spark, small_dir)
    expected = {(k, n, gone, hashlib.sha256(text.encode()).hexdigest()) for k, n, gone, text in plain(rows, 13)}
    assert {tuple(r) for r in found.collect()} == expected
