"""Feature ranking and sampling checked against brute-force NumPy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from fraudframe.functions.columns import digamma_value
from fraudframe.operators import selection as sel
from fraudframe.operators import ordered


def _labelled_frame(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    y = (rng.random(n) < 0.2).astype(int)
    a = rng.normal(0, 1, n) + 1.5 * y           # informative
    b = rng.normal(0, 1, n)                      # noise
    c = np.round(rng.normal(0, 1, n), 1)         # heavy ties
    rows = [(float(a[i]), float(b[i]), float(c[i]), int(y[i])) for i in range(n)]
    rows.append((None, 1.0, 0.0, 1))             # odd row: missing value
    rows.append((0.5, 0.5, 0.5, None))           # odd row: missing label
    return spark.createDataFrame(rows, "a double, b double, c double, Class bigint"), a, b, c, y


def _mi_brute(x, y, k=3):
    n = len(x)
    r = np.empty(n)
    kk = np.empty(n)
    counts = np.empty(n)
    for label in np.unique(y):
        m = y == label
        xs = x[m]
        d = np.abs(xs[:, None] - xs[None, :])
        np.fill_diagonal(d, np.inf)
        kl = min(k, m.sum() - 1)
        r[m] = np.sort(d, axis=1)[:, kl - 1]
        kk[m] = kl
        counts[m] = m.sum()
    mm = np.array([(np.abs(x - xi) < ri).sum() if ri > 0 else (x == xi).sum() for xi, ri in zip(x, r)])
    psi = np.vectorize(digamma_value)
    return max(0.0, digamma_value(n) + psi(kk).mean() - psi(counts).mean() - psi(mm).mean())


def _present(df, name):
    rows = [(r[name], r["Class"]) for r in df.collect()
            if r[name] is not None and r["Class"] is not None]
    return np.array([v for v, _ in rows]), np.array([t for _, t in rows])


@pytest.mark.parametrize("bucket_rows", [250_000, 60, 5])
def test_mutual_information_matches_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(ordered, "BUCKET_ROWS", bucket_rows)
    df, *_ = _labelled_frame(spark)
    got = {r["column_name"]: r for r in sel.mutual_information(df, ["a", "b", "c"]).collect()}
    assert got["a"]["rows"] == 400 and got["b"]["rows"] == 401 and got["a"]["rank"] == 1
    for name in ["a", "b"]:
        x, y = _present(df, name)
        want = _mi_brute(x, y)
        assert abs(got[name]["mi"] - want) <= max(0.002, 0.05 * want)
    assert got["c"]["mi"] >= 0.0


def test_mutual_information_counts_copies_that_noise_cannot_separate(spark, monkeypatch):
    monkeypatch.setattr(sel, "tie_broken_values", lambda long, seed: long)
    rng = np.random.default_rng(5)
    y = (rng.random(300) < 0.3).astype(int)
    x = np.round(rng.exponential(4, 300)) + 2 * y
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "x double, Class bigint")
    got = sel.mutual_information(df, ["x"]).first()["mi"]
    assert math.isclose(got, _mi_brute(x, y), rel_tol=1e-9)


def test_only_values_near_a_bucket_end_need_other_buckets():
    rng = np.random.default_rng(8)
    rows = pa.table({"x": rng.random(5000), "y": (rng.random(5000) < 0.2).astype(int)})
    found = sel.bucket_neighbours(3, 2)((pa.scalar("x"), pa.scalar(1)), rows).to_pylist()
    assert 0 < sum(r["kind"] == "open" for r in found) <= 12
    assert [r["kind"] for r in found if r["psi"] is not None] == ["sum"]
    whole = sel.bucket_neighbours(3, 0)((pa.scalar("x"), pa.scalar(0)), rows).to_pylist()
    assert not [r for r in whole if r["kind"] == "open" and 0.01 < r["x"] < 0.99]


def test_hsic_matches_dense_kernel_sum(spark):
    df, *_ = _labelled_frame(spark)
    got = {r["column_name"]: r["hsic"] for r in sel.hsic(df, ["a", "b", "c"]).collect()}
    grid = {r["column_name"]: r["hsic"] for r in sel.hsic(df, ["a", "b", "c"], grid=1e-4)
            .collect()}
    for name in ["a", "b", "c"]:
        x, y = _present(df, name)
        yy = y.astype(float)
        w = yy - yy.mean()
        k = np.exp(-(x[:, None] - x[None, :]) ** 2)
        want = 2 * (1 - math.exp(-1)) / len(x) ** 2 * (w @ k @ w)
        assert math.isclose(got[name], want, rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(grid[name], want, rel_tol=1e-2)


def test_hsic_on_wide_range_values(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.exponential(300, 200), [0.0, 0.0, 25000.0]])
    y = (rng.random(len(x)) < 0.3).astype(int)
    df = spark.createDataFrame([(float(v), int(t)) for v, t in zip(x, y)], "x double, Class bigint")
    got = sel.hsic(df, ["x"]).first()["hsic"]
    w = y - y.mean()
    want = 2 * (1 - math.exp(-1)) / len(x) ** 2 * (w @ np.exp(-(x[:, None] - x[None, :]) ** 2) @ w)
    assert math.isclose(got, want, rel_tol=1e-9)


def test_mrmr_picks_relevance_first_then_penalizes_redundancy():
    rel = {"a": 0.5, "b": 0.45, "c": 0.1}
    corr = {("b", "a"): 0.9, ("a", "b"): 0.9, ("c", "a"): 0.0, ("a", "c"): 0.0,
            ("b", "c"): 0.0, ("c", "b"): 0.0}
    order = sel.mrmr_order(rel, corr, ["a", "b", "c"])
    assert [o[1] for o in order] == ["a", "c", "b"]
    assert order[0][3] == 0.0 and math.isclose(order[2][4], 0.45 - 0.45)


def test_pca_laws(spark):
    df, *_ = _labelled_frame(spark)
    scaled, _ = sel.pca_input(df, ["a", "b", "c"])
    eig, pc, total = sel.fit_pca(scaled, ["a", "b", "c"], 3)
    assert np.allclose(pc.T @ pc, np.eye(3), atol=1e-9)
    assert all(eig[i] >= eig[i + 1] - 1e-12 for i in range(2))
    x = np.array([[r["a"], r["b"], r["c"]] for r in scaled.collect()])
    cov = np.cov(x, rowvar=False)
    for j in range(3):
        assert np.allclose(cov @ pc[:, j], eig[j] * pc[:, j], atol=1e-8)
        assert pc[np.argmax(np.abs(pc[:, j])), j] > 0
    assert math.isclose(total, float(np.trace(cov)))


def _brute_knn(x, cats, penalty, k):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    d = d + penalty * (cats[:, None, :] != cats[None, :, :]).sum(-1)
    np.fill_diagonal(d, np.inf)
    return d


@pytest.mark.parametrize("n", [1, 5, 20, 21, 100, 10 ** 6])
def test_digamma_values(n):
    exact = -0.5772156649015329 + sum(1.0 / k for k in range(1, n)) if n < 10 ** 5 else None
    if exact is not None:
        assert math.isclose(digamma_value(n), exact, rel_tol=1e-12)
    else:
        assert math.isclose(digamma_value(n), math.log(n) - 1 / (2 * n), rel_tol=1e-9)


def test_tie_breaking_keeps_every_copy_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(sel, "COPY_CHUNK", 3)
    rows = [("f", 1, 2.0)] * 10 + [("f", 0, 2.0)] * 4 + [("f", 1, 5.0)]
    df = spark.createDataFrame(rows, "column_name string, y bigint, x double")
    out = sel.tie_broken_values(df, seed=123).collect()
    assert len(out) == 15
    assert len({(r["y"], r["x"]) for r in out}) == 15
    assert all(abs(r["x"] - 2.0) < 1e-8 or abs(r["x"] - 5.0) < 1e-8 for r in out)
