"""Cross-validated elastic-net regression on Spark.

Every pass over rows runs in Spark: one aggregation computes the sufficient
statistics (n, Σx, Σy, XᵀX, Xᵀy, yᵀy) per (segment, fold), with partial sums
taken per partition on Arrow batches.  Their size depends only on the number
of features, segments and folds, never on the number of rows, so the penalty
search (8 mixing ratios × 100 penalties × 5 folds per segment) is solved from
those small matrices by coordinate descent, with training-fold statistics
obtained as "total minus fold" and validation error as a quadratic form.
Coefficients go back to the rows as column expressions; nothing row-sized
leaves the executors.

The objective is Σ(y - b - w·x)²/(2n) + αρ‖w‖₁ + α(1-ρ)‖w‖²/2 with a free,
unpenalised intercept b and features used as given (no rescaling).
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorframe.functions.normal import double_sql
from factorframe.schema import INTERCEPT

L1_RATIOS = [0.01, 0.05, 0.1, 0.3, 0.5, 0.7, 0.9, 0.99]
N_ALPHAS = 100
ALPHA_RANGE = 1e-3
N_FOLDS = 5
# Largest number of (segment, fold) statistic rows gathered for the solver.
MAX_STAT_ROWS = 10_000_000

FULL = -1  # set id of "all rows" next to the fold ids 0..k-1


# ---------------------------------------------------------------- statistics

def _stat_layout(p: int) -> tuple[int, np.ndarray, np.ndarray]:
    iu = np.triu_indices(p)
    return 3 + 2 * p + len(iu[0]), iu[0], iu[1]


def sufficient_stats(df: DataFrame, keys: Sequence[str], xs: Sequence[str], y: str) -> DataFrame:
    """Long table (keys..., slot, value) of summed statistics per key.

    Each partition adds up its Arrow batches with NumPy and emits one partial
    sum per key it holds; Spark then sums the partials per (key, slot).  The
    per-partition function is self-contained (defined here, importing only
    NumPy, pandas and PyArrow), so executors need nothing but those.
    """
    keys, xs = list(keys), list(xs)
    schema = T.StructType([df.schema[k] for k in keys]
                          + [T.StructField("slot", T.IntegerType()),
                             T.StructField("value", T.DoubleType())])
    rows = df.select(*keys, *[F.col(c).cast("double") for c in xs], F.col(y).cast("double"))

    def partial(batches):
        import numpy as np
        import pandas as pd
        import pyarrow as pa

        p = len(xs)
        iu, ju = np.triu_indices(p)
        size = 3 + 2 * p + len(iu)
        acc: dict = {}
        key_types: list = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            key_types = [batch.schema.field(k).type for k in keys]
            X = (np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float)
                                  for c in xs]) if p else np.zeros((batch.num_rows, 0)))
            Y = batch.column(y).to_numpy(zero_copy_only=False).astype(float)
            if keys:
                codes, uniques = pd.MultiIndex.from_arrays(
                    [batch.column(k).to_pandas() for k in keys]).factorize()
                groups = [(tuple(u), codes == g) for g, u in enumerate(uniques)]
            else:
                groups = [((), np.ones(batch.num_rows, dtype=bool))]
            for key, idx in groups:
                xi, yi = X[idx], Y[idx]
                xtx = xi.T @ xi
                vec = np.concatenate([[len(yi), yi.sum(), yi @ yi], xi.sum(0), xi.T @ yi, xtx[iu, ju]])
                acc[key] = acc[key] + vec if key in acc else vec
        if not acc:
            return
        out_keys: list = [[] for _ in keys]
        slots, values = [], []
        for key, vec in acc.items():
            for j, k in enumerate(key):
                out_keys[j].extend([k] * size)
            slots.extend(range(size))
            values.extend(vec.tolist())
        arrays = ([pa.array(vals, type=t) for vals, t in zip(out_keys, key_types)]
                  + [pa.array(slots, pa.int32()), pa.array(values, pa.float64())])
        yield pa.RecordBatch.from_arrays(arrays, names=keys + ["slot", "value"])

    return (rows.mapInArrow(partial, schema)
            .groupBy(*keys, "slot").agg(F.sum("value").alias("value")))


@dataclass
class Stats:
    """Summed statistics of one set of rows."""

    n: float
    sy: float
    syy: float
    sx: np.ndarray
    sxy: np.ndarray
    sxx: np.ndarray

    def __add__(self, o: "Stats") -> "Stats":
        return Stats(self.n + o.n, self.sy + o.sy, self.syy + o.syy, self.sx + o.sx,
                     self.sxy + o.sxy, self.sxx + o.sxx)

    def __sub__(self, o: "Stats") -> "Stats":
        return Stats(self.n - o.n, self.sy - o.sy, self.syy - o.syy, self.sx - o.sx,
                     self.sxy - o.sxy, self.sxx - o.sxx)

    @classmethod
    def zero(cls, p: int) -> "Stats":
        return cls(0.0, 0.0, 0.0, np.zeros(p), np.zeros(p), np.zeros((p, p)))

    def problem(self, fit_intercept: bool) -> tuple[np.ndarray, np.ndarray]:
        """(G, c) of the quadratic ½wᵀGw - cᵀw equal to SSE/2n up to a constant."""
        n = self.n
        if fit_intercept:
            mx, my = self.sx / n, self.sy / n
            return self.sxx / n - np.outer(mx, mx), self.sxy / n - mx * my
        return self.sxx / n, self.sxy / n

    def sse(self, w: np.ndarray, b: float) -> float:
        """Σ(y - b - w·x)² over these rows, from the statistics."""
        return float(self.syy - 2 * b * self.sy - 2 * w @ self.sxy + self.n * b * b
                     + 2 * b * (w @ self.sx) + w @ self.sxx @ w)


def collect_stats(table: DataFrame, keys: Sequence[str], p: int) -> dict[tuple, Stats]:
    keys = list(keys)
    size, iu, ju = _stat_layout(p)
    rows = table.limit(MAX_STAT_ROWS + 1).collect()
    if len(rows) > MAX_STAT_ROWS:
        raise ValueError("too many statistic rows for the solver")
    vecs: dict[tuple, np.ndarray] = {}
    for r in rows:
        key = tuple(r[k] for k in keys)
        vecs.setdefault(key, np.zeros(size))[r["slot"]] = r["value"]
    out = {}
    for key, v in vecs.items():
        sxx = np.zeros((p, p))
        sxx[iu, ju] = v[3 + 2 * p:]
        sxx = sxx + np.triu(sxx, 1).T
        out[key] = Stats(v[0], v[1], v[2], v[3:3 + p].copy(), v[3 + p:3 + 2 * p].copy(), sxx)
    return out


# ---------------------------------------------------------------- solver

def _soft(r: np.ndarray, t: np.ndarray, positive: bool) -> np.ndarray:
    if positive:
        return np.maximum(r - t, 0.0)
    return np.sign(r) * np.maximum(np.abs(r) - t, 0.0)


def _descend(G, c, lam1, lam2, w, grad, diag, positive, lanes, tol, max_sweeps) -> None:
    """Cyclic coordinate descent on the given lanes until the largest scaled
    coordinate move of a sweep is below ``tol``."""
    p = c.shape[1]
    scale = np.sqrt(np.maximum(np.abs(c).max(axis=1), 1e-300))
    idx = np.asarray(lanes)
    for _ in range(max_sweeps):
        if idx.size == 0:
            return
        biggest = np.zeros(idx.size)
        for j in range(p):
            old = w[idx, j]
            r = c[idx, j] - grad[idx, j] + G[idx, j, j] * old
            d = diag[idx, j]
            new = np.where(d > 0, _soft(r, lam1[idx], positive) / np.where(d > 0, d, 1.0), 0.0)
            delta = new - old
            if np.any(delta != 0):
                w[idx, j] = new
                grad[idx] += G[idx, :, j] * delta[:, None]
                biggest = np.maximum(biggest, np.abs(delta) * np.sqrt(np.maximum(d, 0.0)))
        idx = idx[biggest > tol * scale[idx]]


def solve_lanes(G: np.ndarray, c: np.ndarray, lam1: np.ndarray, lam2: np.ndarray,
                w: np.ndarray, positive: bool = False, max_sweeps: int = 100000) -> np.ndarray:
    """Minimise ½wᵀGw - cᵀw + λ1‖w‖₁ + λ2‖w‖²/2 for many independent lanes at
    once.  Coordinate descent (warm-started from ``w``, updated in place) finds
    the active set; each lane is then solved exactly on it and kept when the
    optimality conditions hold, else descent continues to a tight tolerance."""
    L, p = c.shape
    if p == 0:
        return w
    diag = np.einsum("lii->li", G) + lam2[:, None]
    grad = np.einsum("lij,lj->li", G, w)
    _descend(G, c, lam1, lam2, w, grad, diag, positive, np.arange(L), 1e-9, max_sweeps)
    failed = [i for i in range(L) if not _polish(G[i], c[i], lam1[i], lam2[i], w[i], positive)]
    if failed:
        grad = np.einsum("lij,lj->li", G, w)
        _descend(G, c, lam1, lam2, w, grad, diag, positive, np.array(failed), 1e-15, max_sweeps)
        for i in failed:
            _polish(G[i], c[i], lam1[i], lam2[i], w[i], positive)
    return w


def _polish(G, c, lam1, lam2, w, positive) -> bool:
    """Exact solution on the current active set and signs, kept only if it
    satisfies the optimality conditions."""
    act = np.nonzero(w != 0)[0]
    slack = 1e-10 * max(float(np.abs(c).max()), 1e-300) + 1e-15
    if act.size == 0:
        g = c
        viol = g if positive else np.abs(g)
        return not np.any(viol > lam1 + slack)
    s = np.sign(w[act])
    A = G[np.ix_(act, act)] + lam2 * np.eye(act.size)
    try:
        wa = np.linalg.solve(A, c[act] - lam1 * s)
    except np.linalg.LinAlgError:
        return False
    if np.any(np.sign(wa) != s):
        return False
    cand = np.zeros_like(w)
    cand[act] = wa
    g = c - G @ cand - lam2 * cand
    inactive = np.setdiff1d(np.arange(w.size), act)
    if inactive.size:
        viol = g[inactive] if positive else np.abs(g[inactive])
        if np.any(viol > lam1 + slack):
            return False
    w[:] = cand
    return True


def solve_active_set(G: np.ndarray, c: np.ndarray, lam1: np.ndarray, lam2: np.ndarray,
                     w: np.ndarray, positive: bool = False, max_iter: int = 200) -> np.ndarray:
    """Exact solutions for many lanes at once by an active-set method.

    Starting from the signs of the warm start ``w`` (the previous penalty on a
    path), each round solves every unfinished lane exactly on its active set
    with one batched linear solve, drops coordinates whose sign flipped and
    adds the coordinate that violates optimality most.  Lanes that do not
    settle within ``max_iter`` rounds fall back to coordinate descent.
    """
    L, p = c.shape
    if p == 0:
        return w
    eye = np.eye(p)
    signs = np.sign(w)
    pending = np.arange(L)
    for _ in range(max_iter):
        if pending.size == 0:
            break
        mask = signs[pending] != 0
        both = mask[:, :, None] & mask[:, None, :]
        M = np.where(both, G[pending] + lam2[pending, None, None] * eye, eye)
        rhs = np.where(mask, c[pending] - lam1[pending, None] * signs[pending], 0.0)
        sol = np.linalg.solve(M, rhs[..., None])[..., 0]
        sol = np.where(mask, sol, 0.0)
        flipped = mask & (np.sign(sol) != signs[pending])
        resid = c[pending] - np.einsum("lij,lj->li", G[pending], sol) - lam2[pending, None] * sol
        slack = 1e-11 * np.maximum(np.abs(c[pending]).max(axis=1), 1e-300)[:, None]
        excess = (resid if positive else np.abs(resid)) - lam1[pending, None] - slack
        excess = np.where(mask, -np.inf, excess)
        worst = excess.argmax(axis=1)
        violated = excess[np.arange(pending.size), worst] > 0
        ok = ~flipped.any(axis=1) & ~violated
        w[pending[ok]] = sol[ok]
        # lanes with sign flips: drop the flipped coordinates
        fix = flipped.any(axis=1)
        if fix.any():
            lanes = pending[fix]
            signs[lanes] = np.where(flipped[fix], 0.0, signs[lanes])
        # lanes whose active set is consistent but miss a coordinate: add the worst
        grow = ~fix & violated
        if grow.any():
            lanes = pending[grow]
            j = worst[grow]
            r = resid[grow, j]
            signs[lanes, j] = 1.0 if positive else np.sign(r)
        pending = pending[~ok]
    if pending.size:
        diag = np.einsum("lii->li", G) + lam2[:, None]
        w[pending] = 0.0
        grad = np.einsum("lij,lj->li", G, w)
        _descend(G, c, lam1, lam2, w, grad, diag, positive, pending, 1e-15, 100000)
        for i in pending:
            _polish(G[i], c[i], lam1[i], lam2[i], w[i], positive)
    return w


def alpha_grid(stats: Stats, l1_ratio: float, fit_intercept: bool,
               n_alphas: int = N_ALPHAS, eps: float = ALPHA_RANGE) -> np.ndarray:
    """Penalties from max_j |Σ(x_j - x̄_j)(y - ȳ)| / (n·ρ) down to eps times it."""
    _, c = stats.problem(fit_intercept)
    top = float(np.abs(c).max()) / l1_ratio if c.size else 0.0
    if top <= np.finfo(float).resolution:
        return np.full(n_alphas, np.finfo(float).resolution)
    return np.geomspace(top, top * eps, num=n_alphas)


# ---------------------------------------------------------------- fitted models

@dataclass
class LinearModel:
    """Coefficients of one fitted linear model."""

    weights: np.ndarray
    intercept: float
    l1_ratio: float
    alpha: float

    def terms(self, features: Sequence[str]) -> list[tuple[str, float]]:
        return [(f, float(v)) for f, v in zip(features, self.weights)] + [(INTERCEPT, float(self.intercept))]


@dataclass
class SegmentFit:
    """Chosen penalties, the refit on all rows and the per-fold models."""

    full: LinearModel
    folds: dict[int, LinearModel]
    mean_mse: np.ndarray = field(default=None)


@dataclass
class CVResult:
    features: list[str]
    fit_intercept: bool
    segments: dict[object, SegmentFit]


def _model_from(stats: Stats, w: np.ndarray, fit_intercept: bool, l1: float, a: float) -> LinearModel:
    b = float((stats.sy - w @ stats.sx) / stats.n) if fit_intercept and stats.n > 0 else 0.0
    return LinearModel(w.copy(), b, l1, a)


def cross_validate(stats: dict[tuple, Stats], features: Sequence[str], fit_intercept: bool = True,
                   positive: bool = False, l1_ratios: Sequence[float] = L1_RATIOS,
                   n_alphas: int = N_ALPHAS, fixed: tuple[float, float] | None = None) -> CVResult:
    """Solve the whole penalty grid for every segment from (segment, fold) stats.

    ``stats`` is keyed by (segment, fold).  With ``fixed`` = (alpha, l1_ratio)
    no search is made: each set is fitted at that single penalty pair.
    """
    p = len(features)
    by_segment: dict[object, dict[int, Stats]] = {}
    for (seg, fold), st in stats.items():
        by_segment.setdefault(seg, {})[int(fold)] = st
    lanes = []  # (segment, set, ratio index)
    problems = []
    grids: dict[tuple, np.ndarray] = {}
    sets: dict[tuple, Stats] = {}
    for seg, folds in by_segment.items():
        total = Stats.zero(p)
        for st in folds.values():
            total = total + st
        sets[(seg, FULL)] = total
        for k, st in folds.items():
            sets[(seg, k)] = total - st
        ratios = [fixed[1]] if fixed else list(l1_ratios)
        for ri, rho in enumerate(ratios):
            grids[(seg, ri)] = (np.array([fixed[0]]) if fixed
                                else alpha_grid(total, rho, fit_intercept, n_alphas))
            for set_id in [FULL] + sorted(folds):
                lanes.append((seg, set_id, ri, rho))
                problems.append(sets[(seg, set_id)].problem(fit_intercept))
    if not lanes:
        return CVResult(list(features), fit_intercept, {})
    G = np.stack([g for g, _ in problems])
    c = np.stack([v for _, v in problems])
    L = len(lanes)
    n_steps = 1 if fixed else n_alphas
    w = np.zeros((L, p))
    path = np.zeros((n_steps, L, p))
    rhos = np.array([lane[3] for lane in lanes])
    for step in range(n_steps):
        a = np.array([grids[(lane[0], lane[2])][step] for lane in lanes])
        w = solve_active_set(G, c, a * rhos, a * (1 - rhos), w, positive)
        path[step] = w
    segments: dict[object, SegmentFit] = {}
    ratios = [fixed[1]] if fixed else list(l1_ratios)
    for seg, folds in by_segment.items():
        lane_of = {(l[1], l[2]): i for i, l in enumerate(lanes) if l[0] == seg}
        mean_mse = np.zeros((len(ratios), n_steps))
        for ri in range(len(ratios)):
            for step in range(n_steps):
                errs = []
                for k, st in folds.items():
                    train = sets[(seg, k)]
                    wk = path[step, lane_of[(k, ri)]]
                    model = _model_from(train, wk, fit_intercept, 0, 0)
                    errs.append(st.sse(wk, model.intercept) / st.n if st.n > 0 else 0.0)
                mean_mse[ri, step] = np.mean(errs) if errs else 0.0
        best_ri, best_step, best = 0, 0, np.inf
        for ri in range(len(ratios)):
            step = int(np.argmin(mean_mse[ri]))
            if mean_mse[ri, step] < best:
                best, best_ri, best_step = mean_mse[ri, step], ri, step
        rho = ratios[best_ri]
        a = float(grids[(seg, best_ri)][best_step])
        full = _model_from(sets[(seg, FULL)], path[best_step, lane_of[(FULL, best_ri)]],
                           fit_intercept, rho, a)
        fold_models = {k: _model_from(sets[(seg, k)], path[best_step, lane_of[(k, best_ri)]],
                                      fit_intercept, rho, a) for k in folds}
        segments[seg] = SegmentFit(full, fold_models, mean_mse)
    return CVResult(list(features), fit_intercept, segments)


# ---------------------------------------------------------------- applying models

def linear_sql(model: LinearModel, features: Sequence[str]) -> str:
    terms = [double_sql(model.intercept)]
    for f, v in zip(features, model.weights):
        if v != 0:
            terms.append(f"{double_sql(float(v))} * `{f}`")
    return " + ".join(terms)


def prediction(result: CVResult, segment_col: str | None = None,
               fold_col: str | None = None) -> Column:
    """Column applying the refit model of each row's segment, or (with
    ``fold_col``) the model that did not see the row's fold."""
    branches = []
    for seg, fit in result.segments.items():
        if fold_col is None:
            expr = linear_sql(fit.full, result.features)
        else:
            inner = " ".join(f"WHEN `{fold_col}` = {k} THEN {linear_sql(m, result.features)}"
                             for k, m in sorted(fit.folds.items()))
            expr = f"CASE {inner} END"
        if segment_col is None:
            return F.expr(expr)
        branches.append(f"WHEN `{segment_col}` = {_literal(seg)} THEN {expr}")
    if not branches:
        return F.lit(None).cast("double")
    return F.expr("CASE " + " ".join(branches) + " END")


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    if isinstance(v, float):
        return double_sql(v)
    return str(v)


def coefficient_rows(result: CVResult, segment_name=lambda s: s) -> list[tuple]:
    """(segment, l1_ratio, alpha, term, weight) for every refit model."""
    rows = []
    for seg, fit in result.segments.items():
        for term, weight in fit.full.terms(result.features):
            if term == INTERCEPT and not result.fit_intercept:
                continue
            rows.append((segment_name(seg), float(fit.full.l1_ratio), float(fit.full.alpha),
                         term, weight))
    return rows


COEFFICIENT_SCHEMA = "segment string, l1_ratio double, alpha double, term string, weight double"


# ---------------------------------------------------------------- DataFrame-level fitting

POOLED_KEY = "pooled"


@dataclass
class FittedCV:
    """A cross-validated fit together with the rows it was fitted on."""

    result: CVResult
    rows: DataFrame            # complete rows with `_segment` and `fold`
    segment_col: str
    fold_of: dict              # segment -> {group: fold}
    group_col: str
    sizes: dict                # segment -> complete rows, also of segments without a model

    def predict_full(self) -> Column:
        return prediction(self.result, self.segment_col)

    def predict_oof(self) -> Column:
        return prediction(self.result, self.segment_col, "fold")


def fold_expression(fold_of: dict, segment_col: str, group_col: str) -> Column:
    branches = []
    for seg, mapping in fold_of.items():
        pairs = ", ".join(f"{_literal(g)}, {f}" for g, f in sorted(mapping.items()))
        branches.append(f"WHEN `{segment_col}` = {_literal(seg)} THEN element_at(map({pairs}), `{group_col}`)")
    if not branches:
        return F.lit(None).cast("int")
    return F.expr("CAST(CASE " + " ".join(branches) + " END AS INT)")


def fit_cv(data: DataFrame, features: Sequence[str], target: str, group_col: str,
           segment_col: str | None = None, fit_intercept: bool = True, positive: bool = False,
           fixed: tuple[float, float] | None = None, k: int = N_FOLDS,
           least_groups: int = N_FOLDS) -> FittedCV:
    """Fit an elastic net per segment with group k-fold penalty search.

    Rows missing the target or any feature are left out.  A first, cheap job
    counts the rows of every (segment, group); groups (periods or time blocks)
    are dealt to ``k`` folds per segment on those counts, heaviest first.  A
    second job sums the statistics per (segment, fold): each partition emits
    at most segments × folds partial sums, however many periods it holds.
    With fewer than ``k`` groups some folds stay empty and take no part in the
    average.  Fewer than ``least_groups`` are an error, but a segment seen in a
    single group has nothing to be validated on: it gets no model and a warning.
    """
    from factorframe.operators.split import deal_folds

    features = list(features)
    seg = segment_col or "_segment"
    rows = data if segment_col else data.withColumn("_segment", F.lit(POOLED_KEY))
    complete = rows.where(F.col(seg).isNotNull() & F.col(target).isNotNull())
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    counts = complete.groupBy(seg, group_col).agg(F.count(F.lit(1)).alias("w")).collect()
    per_segment: dict = {}
    for r in counts:
        per_segment.setdefault(r[seg], []).append((r[group_col], int(r["w"])))
    fold_of = {}
    for s_key, ws in per_segment.items():
        if len(ws) == 1 and least_groups <= 2:
            warnings.warn(f"segment {s_key!r} has rows in only one {group_col}: no model of {target}",
                          stacklevel=2)
        else:
            fold_of[s_key] = deal_folds(ws, k, least_groups)
    folded = complete.withColumn("fold", fold_expression(fold_of, seg, group_col)) \
        .where(F.col("fold").isNotNull())
    stats = collect_stats(sufficient_stats(folded, [seg, "fold"], features, target),
                          [seg, "fold"], len(features))
    result = cross_validate(stats, features, fit_intercept, positive, fixed=fixed)
    sizes = {s_key: sum(w for _, w in ws) for s_key, ws in per_segment.items()}
    return FittedCV(result, folded, seg, fold_of, group_col, sizes)


def apply_model(fit: FittedCV, df: DataFrame, name: str, oof: bool = False) -> DataFrame:
    """Add the model's prediction as ``name``; pooled fits need no segment column."""
    seg = fit.segment_col
    added = seg not in df.columns
    if added:
        df = df.withColumn(seg, F.lit(POOLED_KEY))
    out = df.withColumn(name, fit.predict_oof() if oof else fit.predict_full())
    return out.drop(seg) if added else out
