"""Aggregate expressions for forecast scoring.

All of them are built from Spark's own aggregates, so they run with partial
(map-side) aggregation and whole-stage code generation.  Divisions use
``try_divide`` so a constant series yields NULL instead of an ANSI error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over complete pairs; NULL for fewer than two pairs
    or when either side is constant."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    both = a.isNotNull() & b.isNotNull()
    aa = F.when(both, a)
    bb = F.when(both, b)
    den = F.stddev_samp(aa) * F.stddev_samp(bb)
    return F.when(~is_constant(aa) & ~is_constant(bb) & (den > 0),
                  F.try_divide(F.covar_samp(aa, bb), den))


def is_constant(values: Column) -> Column:
    """Whether all values are equal.  Their variance cannot tell: put together from
    several partitions, that of a constant may come out slightly above 0."""
    return F.min(values) == F.max(values)


def squared_spread(values: Column) -> Column:
    """Sum of squared distances from the mean; exactly 0 for equal values."""
    return F.when(is_constant(values), 0.0).otherwise(F.var_pop(values) * F.count(values))


def signed_root(r2: Column) -> Column:
    """sign(R²)·sqrt(|R²|), floored at -1."""
    score = F.signum(r2) * F.sqrt(F.abs(r2))
    return F.when(score.isNull(), None).when(score < -1.0, F.lit(-1.0)).otherwise(score)


def r_squared_from(sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; with SST = 0 (all y equal) it is 1 for a perfect forecast, else 0."""
    return (F.when(sst > 0, F.lit(1.0) - F.try_divide(sse, sst))
            .when(sse == 0, F.lit(1.0))
            .otherwise(F.lit(0.0)))


def r_score(y: str | Column, f: str | Column) -> Column:
    """R-score of forecast ``f`` against ``y`` as one aggregate expression."""
    y = F.col(y) if isinstance(y, str) else y
    f = F.col(f) if isinstance(f, str) else f
    sse = F.sum((y - f) * (y - f))
    return signed_root(r_squared_from(sse, squared_spread(y)))


def weighted_r_squared(y: str, f: str, weight: str, mean: str) -> Column:
    """R² of forecast ``f`` against ``y`` with row weights, as one aggregate
    expression; ``mean`` holds the weighted mean of ``y`` on every row."""
    y, f, weight = F.col(y), F.col(f), F.col(weight)
    sse = F.sum(weight * (y - f) * (y - f))
    sst = F.sum(weight * (y - F.col(mean)) * (y - F.col(mean)))
    # equal values can leave a rounding error in their weighted mean
    return r_squared_from(sse, F.when(F.max(y) == F.min(y), 0.0).otherwise(sst))
