"""Whitening against exact covariances computed with fractions."""

from fractions import Fraction

import numpy as np
import pytest

from shoplens.llm import jobs, whitening


def exact_covariance(points):
    n = len(points)
    means = [Fraction(sum(c), n) for c in zip(*points)]
    centred = [[x - m for x, m in zip(p, means)] for p in points]
    return np.array([[float(sum(p[i] * p[j] for p in centred) / n) for j in range(len(means))] for i in range(len(means))])


@pytest.mark.parametrize("far", [0, 10**9, 2**40])
def test_covariance_is_exact_far_from_zero(spark, far):
    """A common offset, even one whose squares need more than 64 bits, leaves the covariance as it is."""
    rng = np.random.default_rng(1)
    near = rng.integers(-50, 50, (300, 5))
    near[:, 1] += near[:, 0]
    points = [[int(x) + far for x in p] for p in near]
    vectors = spark.createDataFrame([(p,) for p in points], "vector array<long>")
    learned = whitening.fit_whitening(vectors, 5)
    expected = exact_covariance(points)
    rebuilt = learned.components * learned.variances @ learned.components.T
    assert np.allclose(rebuilt, expected, rtol=0, atol=1e-10 * expected.max())
    assert learned.sums == [sum(c) for c in zip(*points)]
    assert whitening.identity_error(vectors, learned) < 1e-4


def test_wide_values(spark):
    """Squares of values near 2**33 add up exactly."""
    points = [[2**33 + i * i, -(2**33) + 7 * i] for i in range(50)]
    vectors = spark.createDataFrame([(p,) for p in points], "vector array<long>")
    squares = whitening.squared_sums(vectors, [0, 0])
    assert squares == {
        (0, 0): sum(a * a for a, _ in points), (0, 1): sum((a + b) ** 2 for a, b in points), (1, 1): sum(b * b for _, b in points)
    }


def test_job_on_odd_rows(spark, tmp_path):
    """Unusable vectors are left out, equal ones count once, flat dimensions give no component."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(80, 3)).astype(np.float32)
    rows = [(i, [*map(float, p), 1.5], "x") for i, p in enumerate(points)]
    rows += [(100 + i, rows[0][1], "x") for i in range(40)] + [(0, rows[0][1], "x")]
    rows += [(200, None, "x"), (201, [float("nan"), 1.0, 1.0, 1.0], "x"), (202, [None, 1.0, 1.0, 1.0], None), (203, [float("inf")] * 4, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.whiten_embeddings(spark, str(tmp_path)).collect()

    whole = np.floor(np.array([r[1] for r in rows[:80]]) * 256).astype(int)
    assert len(np.unique(whole, axis=0)) == 80
    values, vectors = np.linalg.eigh(exact_covariance(whole.tolist()))
    assert len(found) == 121 * 3 and {r["n"] for r in found} == {80}
    sums = whole.sum(axis=0)
    for r in found:
        if r["vec_id"] < 80:
            x, e = whole[r["vec_id"]], values[-r["component"]]
            assert r["deviation"] == ((80 * x - sums) ** 2).sum()
            assert abs(r["whitened"]) == pytest.approx(abs((x - sums / 80) @ vectors[:, -r["component"]] / e**0.5), abs=1e-9)
            assert r["explained"] == pytest.approx(e / values.sum()) and r["identity_error"] < 1e-4
    first = {(r["component"], r["whitened"]) for r in found if r["vec_id"] == 0 or 100 <= r["vec_id"] < 140}
    assert len(first) == 3


def test_without_usable_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whiten_embeddings(spark, str(tmp_path)).collect() == []
    vectors = spark.createDataFrame([([3, 4],)], "vector array<long>")
    assert len(whitening.fit_whitening(vectors, 4).variances) == 0
