"""Whitened embeddings against exact sums and a plain eigenvalue solver."""

from __future__ import annotations

import math

import numpy as np

from honeyflow.llm import whitening


def test_components_equal_a_plain_calculation(spark, tmp_path):
    draw = np.random.default_rng(1)
    made = draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20)) * 0.4
    vectors = [(i, v.tolist(), "x") for i, v in enumerate(made)] + [(i, made[0].tolist(), "x") for i in range(300, 500)]
    vectors += [(500, None, "x"), (501, [None] + [1.0] * 19, "x"), (502, [math.inf] * 20, "x"), (503, [math.nan] * 20, "x"),
                (504, [], "x"), (505, [1.0, 2.0], "x"), (None, made[1].tolist(), None)]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, whitened string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()

    x = np.floor(64 * np.float32(made).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    plain = ((x - sums / n) @ axes / np.sqrt(values))[:, ::-1]
    assert sorted({(-1 if r["vec_id"] is None else r["vec_id"]) for r in got}) == [-1, *range(500)]
    assert len(got) == 501 * 16
    signs = {}
    for r in got:
        at = {None: 1}.get(r["vec_id"], r["vec_id"] if (r["vec_id"] or 0) < 300 else 0)
        k = r["component"] - 1
        sign = signs.setdefault(k, math.copysign(1, r["whitened"] * plain[at, k]))
        assert math.isclose(r["whitened"], sign * plain[at, k], rel_tol=1e-7, abs_tol=1e-7)
        assert (r["n"], r["deviation"]) == (n, int(((n * x[at] - sums) ** 2).sum()))
        assert math.isclose(r["explained"], values[::-1][k] / values.sum(), rel_tol=1e-9)
        assert r["identity_error"] < 1e-10


def test_close_and_equal_eigenvalues_are_told_apart():
    draw = np.random.default_rng(2)
    turn = np.linalg.qr(draw.normal(size=(40, 40)))[0]
    for values in ([1 + 1e-9 * i for i in range(40)], [5.0] * 20 + [1.0] * 20, [1e6, 1 + 1e-12, *[1.0] * 30, *[1e-6] * 8], [0.0] * 40):
        exact = (turn.astype(np.longdouble) * np.array(values, np.longdouble)) @ turn.T.astype(np.longdouble)
        exact = (exact + exact.T) / 2
        found, axes = whitening.eigen(exact)
        assert np.allclose(axes.T @ axes, np.eye(40), atol=1e-14)
        assert np.abs(exact @ axes - axes * found).max() <= 1e-14 * max(values[0], 1)
        assert np.allclose(found, sorted(values, reverse=True), rtol=1e-13, atol=1e-12 * max(values[0], 1))


def test_sums_are_exact_for_large_and_odd_vectors(spark):
    made = [(1, [1e11, 3.0], 7), (2, [-1e11, 3.0], 8), (3, [2.0 ** 40, 3.0], 9), (4, [5.0], 10)]
    got = whitening.whiten(spark.createDataFrame(made, "vec_id bigint, embedding array<double>, n int"), keep=["vec_id", "n"])
    rows = {r["vec_id"]: r for r in got.collect()}
    assert set(rows) == {1, 2, 4} and rows[1]["n"] == 2 and rows[1]["deviation"] is None
    assert [round(abs(v), 9) for v in rows[1]["whitened"]] == [1.0] and rows[4]["whitened"] == []
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert whitening.whiten(none).count() == 0
