"""Whitening and codes of embeddings against plain re-computations, on rows made up for the test."""

import hashlib

import numpy as np
import pytest

from stratus.llm import compression, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, CODES string"


def vectors(n=700, dims=16, seed=3):
    r = np.random.default_rng(seed)
    middles = r.normal(0, 0.4, (5, dims))
    rows = [(int(i), (middles[i % 5] + r.normal(0, 0.05, dims)).astype(np.float32).tolist(),
             None if i % 7 == 0 else int(i % 3), "x") for i in range(n)]
    rows += [rows[5], rows[5], (None, rows[9][1], None, None)]  # repeated rows, no id
    bad = [None, [], [0.1] * (dims - 1) + [None], [0.1] * (dims - 1) + [float("nan")],
           [float("inf")] + [0.1] * (dims - 1), [0.5] * (dims - 1)]
    return rows, rows + [(10_000 + i, v, 1, "x") for i, v in enumerate(bad)]


def test_whitening_equals_plain_arithmetic(spark):
    kept, rows = vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = whitening.whitened(df).collect()
    x = np.floor(np.array([r[1] for r in kept], np.float64) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(got) == 8 * n and {r["n"] for r in got} == {n}
    expected = sorted(int(v) for v in ((n * x - sums) ** 2).sum(axis=1))
    assert sorted(int(r["deviation"]) for r in got if r["component"] == 1) == expected
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 9):
        own = {r["vec_id"]: r["whitened"] for r in got if r["component"] == k and r["vec_id"] is not None}
        along = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        along *= np.sign(along[0]) * np.sign(own[0])
        assert np.allclose([own[i] for i in range(700)], along[:700], atol=1e-6)
        share = next(r["explained"] for r in got if r["component"] == k)
        assert share == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    assert got[0]["identity_error"] < 1e-9


def test_whitening_of_wide_ranges_and_without_variance(spark):
    big = [(i, [float(v), 1.0, -v / 3]) for i, v in enumerate([1e9, -2e9, 5.5, 7e8])]
    got = whitening.whitened(spark.createDataFrame(big, "vec_id long, embedding array<double>")).collect()
    x = [[int(np.floor(e * 1024)) + 100_000 for e in v] for _, v in big]
    sums = [sum(column) for column in zip(*x, strict=True)]
    for r in got:
        assert int(r["deviation"]) == sum((4 * e - s) ** 2 for e, s in zip(x[r["vec_id"]], sums, strict=True))
        assert (r["whitened"] is None) == (r["component"] > 1)  # all on one line
    same = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert {(r["whitened"], r["explained"], int(r["deviation"])) for r in whitening.whitened(same).collect()} == {(None, None, 0)}
    assert whitening.whitened(same.where("vec_id > 5")).collect() == []


def plain_codes(rows, parts, entries, rounds):
    x = np.floor(np.array([r[1] for r in rows], np.float64) * 4096).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1]))[:entries]
    width = x.shape[1] // parts
    codes, errors, books = np.zeros((len(x), parts), int), np.zeros(len(x), int), []
    for p in range(parts):
        own = x[:, p * width:(p + 1) * width]
        book = own[order].copy()
        for step in range(rounds + 1):
            far = ((own[:, None] - book) ** 2).sum(axis=2)
            near = far.argmin(axis=1)
            for e in range(len(book)) if step < rounds else ():
                if (near == e).any():
                    book[e] = own[near == e].sum(axis=0) // (near == e).sum()
        codes[:, p], books = near, [*books, book]
        errors += far.min(axis=1)
    text = ",".join(str(v) for book in books for v in book.ravel())
    return ["".join(f"{v:02x}" for v in row) for row in codes], errors, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n", [700, 9])
def test_codes_equal_plain_training(spark, monkeypatch, n):
    monkeypatch.setattr(compression, "SORTED", 150)
    kept, rows = vectors(max(n, 10))
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    coded, books = compression.compressed(df, parts=4, entries=16, rounds=3)
    codes, errors, digest = plain_codes(kept, 4, 16, 3)
    assert compression.books_digest(books) == digest
    assert coded.columns == ["vec_id", "label", "CODES", "code", "error"]
    got = sorted((str(r["vec_id"]), r["code"], r["error"]) for r in coded.collect())
    assert got == sorted((str(r[0]), code, int(e)) for r, code, e in zip(kept, codes, errors, strict=True))
    assert compression.compressed(df.where("vec_id < 0"))[0].collect() == []
    with pytest.raises(ValueError, match="already has a column"):
        compression.encoded(df.withColumnRenamed("CODES", "Code"), books)


def test_equal_distances_go_to_the_first_entry():
    book = np.array([[0, 0], [4, 0], [4, 0]])
    possible = compression.shortlists(np.array([[2, -1]]), np.array([[2, 1]]), book)
    entry, distance = compression.assign(np.array([[[2, 0], [2, 1], [3, 0]]]), possible, book)
    assert entry.tolist() == [[0, 0, 1]] and distance.tolist() == [[4, 5, 1]]
