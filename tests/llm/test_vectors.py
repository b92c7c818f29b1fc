"""Whitening and hard negatives on small made-up vectors, against NumPy and plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from revlens.llm import hardnegatives, whitening
from revlens.llm.vectorblocks import integer_vectors

VECTORS = "vec_id bigint, label int, vector array<bigint>"


def matrices():
    draw = np.random.default_rng(1)
    for n in (1, 2, 3, 17, 64):
        turned, _ = np.linalg.qr(draw.normal(size=(n, n)))
        mixed = draw.normal(size=(n, n))
        yield mixed @ mixed.T
        yield turned * np.round(draw.uniform(0, 4, n)) @ turned.T  # repeated eigenvalues
        yield turned * 10.0 ** -np.arange(n) @ turned.T
        yield np.eye(n) * 5
        yield np.diag(draw.uniform(0, 1, n))


def test_leading_eigenvectors():
    for matrix in matrices():
        matrix = (matrix + matrix.T) / 2
        count = min(len(matrix), 32)
        values, vectors = whitening.leading_eigenvectors(matrix, count)
        want = np.linalg.eigvalsh(matrix)[::-1][:count]
        assert np.abs(values - want).max() <= 1e-12 * want[0]
        assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * want[0]
        assert np.abs(vectors.T @ vectors - np.eye(count)).max() <= 1e-11
    assert not whitening.leading_eigenvectors(np.zeros((4, 4)), 3)[0].any()


@pytest.fixture(scope="module")
def clustered():
    """Vectors around few centres, far from 0, with repeated rows."""
    draw = np.random.default_rng(8)
    rows = draw.integers(-60, 60, (5, 12))[draw.integers(0, 5, 400)] + draw.integers(-9, 10, (400, 12)) + 10**6
    return np.concatenate([rows, rows[:3]])


def test_whitened_vectors(spark, clustered):
    rows = spark.createDataFrame([(k, 0, v.tolist()) for k, v in enumerate(clustered)], VECTORS).repartition(5)
    model = whitening.fit(rows, 7)
    assert whitening.identity_error(rows, model) < 1e-9
    found = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    n, sums = len(clustered), clustered.sum(0)
    assert [found[k].deviation for k in range(n)] == ((n * clustered - sums) ** 2).sum(1).tolist()
    own = np.array([found[k].whitened for k in range(n)])
    assert np.abs(np.cov(own.T, bias=True) - np.eye(7)).max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(clustered.T, bias=True))[::-1]
    assert np.allclose(model.shares, values[:7] / values.sum())


def test_whitening_of_odd_vectors(spark):
    rows = spark.createDataFrame([(1, 0, [5, 5]), (2, 0, [7]), (3, 0, []), (4, 0, [5, 5])], VECTORS)
    model = whitening.fit(rows)  # as (5, 5), (7, 0), (0, 0) and (5, 5)
    assert len(model.variances) == 2 and model.sums == [17, 10]
    assert whitening.whiten(rows, model).count() == 4
    same = whitening.fit(rows.where("vec_id in (1, 4)"))
    assert same.shares.tolist() == [] and whitening.whiten(rows, same).where("size(whitened) = 0").count() == 4
    assert whitening.identity_error(rows, same) == 0
    far = rows.selectExpr("vec_id", f"array({2**40}, vec_id) AS vector").union(rows.selectExpr("vec_id", "array(0L, 1L) AS vector"))
    assert whitening.whiten(far, whitening.fit(far)).where("deviation IS NULL").count() == 8  # over 64 bits
    nothing = rows.where("false")
    assert whitening.whiten(nothing, whitening.fit(nothing)).count() == 0


def plain_negatives(rows: dict, anchors: list[int], k: int, limit: int) -> list[tuple]:
    found = []
    for a in anchors:
        label, own = rows[a]
        order = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i) for i, (_, v) in rows.items())
        alike = [(i, -s) for s, i in order if rows[i][0] == label and i != a][:k]
        for p, score in alike:
            fit = [(i, -s) for s, i in order if rows[i][0] != label and 50 * score <= -100 * s <= 95 * score]
            found += [(a, p, rank, i, score, s) for rank, (i, s) in enumerate(fit[:limit], 1)]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark):
    draw = np.random.default_rng(3)
    made = [(k, int(draw.integers(0, 3)), draw.integers(-2, 5, 4).tolist()) for k in range(240)]
    made += [(k + 240, 1, [0, 0, 0, 0]) for k in range(6)]  # scores of 0 are tied and fall in their own window
    odd = [(900, None, [9, 9, 9, 9]), (901, 1, None), (None, 1, [9, 9, 9, 9]), made[3], made[3]]
    table = spark.createDataFrame(made + odd, VECTORS).withColumnRenamed("vec_id", "id").selectExpr("id AS vec_id", "*", "1 AS score")
    anchors = [r[0] for r in made if r[0] % 6 == 0]
    found = hardnegatives.hard_negatives(table, table.where("vec_id % 6 = 0"), 5, 3)
    want = plain_negatives({k: (label, v) for k, label, v in made}, anchors, 5, 3)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 300
    assert any(r[4] == 0 for r in want)
    assert hardnegatives.hard_negatives(table.where("false"), table).count() == 0


def test_blocks_do_not_change_hard_negatives(spark, monkeypatch):
    from revlens.llm import vectorblocks

    draw = np.random.default_rng(6)
    made = [(k, k % 4, draw.integers(-3, 9, 5).tolist()) for k in range(150)]
    table = spark.createDataFrame(made, VECTORS)
    monkeypatch.setattr(vectorblocks, "BLOCK_ENTRIES", 200)
    found = hardnegatives.hard_negatives(table, table.where("vec_id % 3 = 0"), 2, 4)
    want = plain_negatives({k: (label, v) for k, label, v in made}, range(0, 150, 3), 2, 4)
    assert sorted(map(tuple, found.collect())) == want


def test_integer_vectors_leave_out_unusable_rows(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf")]), (None, [1.0])]
    made = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    assert [tuple(r) for r in integer_vectors(made, 64).collect()] == [(1, [32, -1])]
