"""The elastic net fitted from aggregated statistics agrees with a direct
coordinate-descent solver working on the rows, and its cross-validation
follows the stated penalty grid and fold rule."""

from __future__ import annotations

import numpy as np
import pytest

from factorframe.operators import elastic_net as en


def _rows_solver(X, y, alpha, rho, iters=20000):
    """Plain coordinate descent on centred rows (no aggregation shortcuts)."""
    n, p = X.shape
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    w = np.zeros(p)
    r = yc.copy()
    for _ in range(iters):
        biggest = 0.0
        for j in range(p):
            old = w[j]
            rho_j = Xc[:, j] @ (r + Xc[:, j] * old) / n
            new = np.sign(rho_j) * max(abs(rho_j) - alpha * rho, 0) / (Xc[:, j] @ Xc[:, j] / n + alpha * (1 - rho))
            if new != old:
                r -= Xc[:, j] * (new - old)
                w[j] = new
                biggest = max(biggest, abs(new - old))
        if biggest < 1e-15:
            break
    return w, ym - xm @ w


def _frame(spark, n=400, p=5, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p))
    X[:, 1] = 0.8 * X[:, 0] + 0.2 * X[:, 1]
    y = 0.5 * X[:, 0] - 0.3 * X[:, 2] + 0.05 * rng.normal(size=n)
    ts = np.arange(n) % 20
    cols = [f"x{j}" for j in range(p)]
    rows = [(int(t), int(i), float(yy), *map(float, xx)) for i, (t, yy, xx) in enumerate(zip(ts, y, X))]
    df = spark.createDataFrame(rows, "timestamp int, id bigint, y double, " + ", ".join(f"{c} double" for c in cols))
    return df, X, y, cols


@pytest.mark.parametrize("alpha,rho", [(1e-4, 0.5), (0.01, 0.9), (0.05, 0.1)])
def test_fixed_penalty_fit_matches_row_solver(spark, alpha, rho):
    df, X, y, cols = _frame(spark)
    fit = en.fit_cv(df, cols, "y", "timestamp", fixed=(alpha, rho))
    model = fit.result.segments[en.POOLED_KEY].full
    w, b = _rows_solver(X, y, alpha, rho)
    assert np.allclose(model.weights, w, rtol=1e-6, atol=1e-10)
    assert model.intercept == pytest.approx(b, rel=1e-6, abs=1e-10)


def test_penalty_search_follows_grid_and_folds(spark):
    df, X, y, cols = _frame(spark)
    fit = en.fit_cv(df, cols, "y", "timestamp")
    seg = fit.result.segments[en.POOLED_KEY]
    # the chosen alpha lies on the grid of its ratio, built from centred full data
    n = len(y)
    top = np.abs((X - X.mean(0)).T @ (y - y.mean())).max() / (n * seg.full.l1_ratio)
    grid = np.geomspace(top, top * 1e-3, 100)
    assert np.isclose(grid, seg.full.alpha, rtol=1e-12).any()
    # the refit equals a direct fit at the chosen penalties
    w, b = _rows_solver(X, y, seg.full.alpha, seg.full.l1_ratio)
    assert np.allclose(seg.full.weights, w, rtol=1e-6, atol=1e-10)
    # each out-of-fold model never saw its fold's rows
    folds = fit.fold_of[en.POOLED_KEY]
    ts = np.arange(n) % 20
    for k, model in seg.folds.items():
        keep = np.array([folds[int(t)] != k for t in ts])
        wk, bk = _rows_solver(X[keep], y[keep], seg.full.alpha, seg.full.l1_ratio)
        assert np.allclose(model.weights, wk, rtol=1e-6, atol=1e-10)


def test_mean_fold_error_choice_matches_rows(spark):
    df, X, y, cols = _frame(spark, n=200, p=3, seed=5)
    fit = en.fit_cv(df, cols, "y", "timestamp")
    seg = fit.result.segments[en.POOLED_KEY]
    folds = fit.fold_of[en.POOLED_KEY]
    ts = np.arange(len(y)) % 20
    best = (np.inf, None)
    for rho in en.L1_RATIOS:
        top = np.abs((X - X.mean(0)).T @ (y - y.mean())).max() / (len(y) * rho)
        for a in np.geomspace(top, top * 1e-3, 100)[::9]:
            errs = []
            for k in range(5):
                tr = np.array([folds[int(t)] != k for t in ts])
                w, b = _rows_solver(X[tr], y[tr], a, rho, iters=3000)
                errs.append(np.mean((y[~tr] - X[~tr] @ w - b) ** 2))
            if np.mean(errs) < best[0]:
                best = (np.mean(errs), (rho, a))
    # the chosen pair is at least as good as any pair on this coarser grid
    chosen = []
    for k in range(5):
        tr = np.array([folds[int(t)] != k for t in ts])
        w, b = _rows_solver(X[tr], y[tr], seg.full.alpha, seg.full.l1_ratio, iters=3000)
        chosen.append(np.mean((y[~tr] - X[~tr] @ w - b) ** 2))
    assert np.mean(chosen) <= best[0] + 1e-12


def test_nonnegative_stack_without_intercept(spark):
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=300), rng.normal(size=300)
    y = 0.7 * a - 0.2 * b + 0.01 * rng.normal(size=300)
    rows = [(int(i % 15), int(i), float(yy), float(x1), float(x2)) for i, (yy, x1, x2) in enumerate(zip(y, a, b))]
    df = spark.createDataFrame(rows, "timestamp int, id bigint, y double, pooled double, class double")
    fit = en.fit_cv(df, ["pooled", "class"], "y", "timestamp", fit_intercept=False, positive=True)
    model = fit.result.segments[en.POOLED_KEY].full
    assert model.intercept == 0.0
    assert model.weights[0] > 0.5 and model.weights[1] == 0.0


def test_solvers_agree():
    rng = np.random.default_rng(1)
    L, p = 32, 12
    X = rng.normal(size=(L, 150, p))
    X[:, :, 1] = X[:, :, 0] * 0.95 + 0.05 * X[:, :, 1]
    y = X[:, :, 0] * 0.3 - X[:, :, 3] * 0.2 + rng.normal(size=(L, 150))
    G = np.einsum("lni,lnj->lij", X, X) / 150
    c = np.einsum("lni,ln->li", X, y) / 150
    rho = rng.choice([0.01, 0.5, 0.99], size=L)
    a = np.abs(c).max(1) / rho * rng.uniform(0.001, 1, size=L)
    w1 = en.solve_active_set(G, c, a * rho, a * (1 - rho), np.zeros((L, p)))
    w2 = en.solve_lanes(G, c, a * rho, a * (1 - rho), np.zeros((L, p)))
    assert np.abs(w1 - w2).max() < 1e-12
