"""Codes and whitening of vectors against plain versions that try everything."""

import hashlib
import math

import numpy as np
import pytest

from ergwire.llm import jobs, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def made_up(count, size=8, seed=3):
    """Vectors made up for the tests: clusters with ties, repeated rows and unusable rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    rows = [
        (k, [float(x) for x in np.round(centres[k % 12] + rng.normal(scale=0.2, size=size), 2)], k % 3 or None, "x")
        for k in range(count)
    ]
    rows += [rows[5], (None, rows[6][1], 1, "y"), (count + 1, None, 1, None), (count + 2, [float("nan")] * size, 1, None)]
    return rows + [(count + 3, [None] + [1.0] * (size - 1), 2, None), (count + 4, [], 2, None), (count + 5, [0.0] * size, 2, None)]


def usable(rows):
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    return [r for r in kept if len(r[1]) == len(kept[0][1])]


def integers(values):
    return [math.floor(1024 * float(np.float32(x))) for x in values]


def plain_codes(rows, parts, entries, rounds):
    """Every part against every entry."""
    kept = [(r[0], integers(r[1])) for r in usable(rows)]
    width = len(kept[0][1]) // parts
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    books = [[x[p * width : (p + 1) * width] for _, x in kept[:entries]] for p in range(parts)]

    def assign(part, values):
        return min((sum((a - b) ** 2 for a, b in zip(values, entry, strict=True)), k) for k, entry in enumerate(books[part]))

    for _ in range(rounds):
        fresh = []
        for p in range(parts):
            members = {}
            for _, x in kept:
                members.setdefault(assign(p, x[p * width : (p + 1) * width])[1], []).append(x[p * width : (p + 1) * width])
            fresh.append([
                [sum(column) // len(members[k]) for column in zip(*members[k], strict=True)] if k in members else entry
                for k, entry in enumerate(books[p])
            ])
        books = fresh
    found = []
    for key, x in kept:
        best = [assign(p, x[p * width : (p + 1) * width]) for p in range(parts)]
        found.append((key, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best)))
    text = ",".join(str(v) for part in books for entry in part for v in entry)
    return found, hashlib.sha256(text.encode()).hexdigest()


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, *map(str, r[1:])))


@pytest.mark.parametrize(("parts", "entries"), [(4, 16), (2, 256), (1, 5)])
def test_codes_equal_a_search_of_all_entries(spark, parts, entries):
    rows = made_up(150)
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), parts, entries, rounds=3)
    expected, digest = plain_codes(rows, parts, entries, 3)
    assert codes.columns == ["vec_id", "label", "code", "error"]
    assert by_id(tuple(r) for r in codes.select("vec_id", "code", "error").collect()) == by_id(expected)
    assert books.sha256() == digest


def test_bounds_never_hide_the_nearest_entry():
    rng = np.random.default_rng(5)
    for spread in (3, 40, 100_000):
        parts, entries = rng.integers(-spread, spread, (3_000, 4)), rng.integers(-spread, spread, (64, 4))
        pivots = vector_codes.far_apart(entries, 5)
        code, error = vector_codes.nearest_entries(parts, vector_codes.pivot_distances(parts, pivots), entries, pivots)
        every = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (code == every.argmin(axis=1)).all() and (error == every.min(axis=1)).all()


def test_codes_of_few_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0, 3.0], 1, None) for k in range(3)], SCHEMA)
    codes, _ = vector_codes.compress(same, parts=2)
    assert {tuple(r) for r in codes.select("code", "error").collect()} == {("0000", 0)}
    none, books = vector_codes.compress(same.limit(0))
    assert none.count() == 0 and none.columns == ["vec_id", "label", "code", "error"]
    assert books.sha256() == hashlib.sha256(b"").hexdigest()
    with pytest.raises(Exception, match="32768"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0, 40_000.0], 1, None)], SCHEMA))


def test_errors_add_up_by_label(spark, small_dir):
    found = jobs.vector_codebook_codes(spark, small_dir)
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    expected, digest = plain_codes([(r["vec_id"], r["embedding"]) for r in rows.collect()], 4, 256, 4)
    labels = {r["vec_id"]: r["label"] for r in rows.collect()}
    totals = {}
    for key, _, error in expected:
        totals[labels[key]] = totals.get(labels[key], 0) + error
    assert by_id(tuple(r) for r in found.collect()) == by_id(
        (key, code, error, totals[labels[key]], digest) for key, code, error in expected
    )


def test_whitening_equals_plain_statistics(spark):
    rows = made_up(300)
    kept = usable(rows)
    x = np.array([integers(r[1]) for r in kept], object) + 100_000
    n, sums = len(x), x.sum(axis=0)
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), keep=4).collect()
    assert len(found) == 4 * n
    covariance = np.cov(x.astype(float).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    exact = {(r[0], int(((n * row - sums) ** 2).sum())) for r, row in zip(kept, x, strict=True)}
    assert {(r["vec_id"], int(r["deviation"])) for r in found} == exact
    assert {r["n"] for r in found} == {n} and found[0]["identity_error"] < 1e-9
    place = {r[0]: k for k, r in enumerate(kept)}
    for component in range(1, 5):
        some = [r for r in found if r["component"] == component]
        white = (x - sums / n).astype(float) @ directions[:, -component] / math.sqrt(values[-component])
        got = np.array([r["whitened"] for r in some])
        want = white[[place[r["vec_id"]] for r in some]]
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-6
        assert some[0]["explained"] == pytest.approx(values[-component] / values.sum(), rel=1e-9)


def test_cross_products_are_exact_for_any_number_of_digits():
    values = np.array([[0, 7, 2**40], [1, 0, 2**40 - 1], [1, 5, 3]] * 30)
    digits = np.array([1, 3, 41])
    found = whitening.weighted(whitening.shared_bits(whitening.digit_planes(values, digits)), digits)
    every = values.astype(object).T @ values.astype(object)
    assert found == [[every[a, b] for b in range(a + 1)] for a in range(3)]


def test_whitening_without_variance_gives_no_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], 1, None)], SCHEMA)
    flat = spark.createDataFrame([(k, [1.0, float(k)], 1, None) for k in range(5)], SCHEMA)
    assert whitening.whiten(one).count() == 0
    assert whitening.whiten(one.limit(0)).columns == whitening.whiten(one).columns
    assert {r["component"] for r in whitening.whiten(flat).collect()} == {1}
