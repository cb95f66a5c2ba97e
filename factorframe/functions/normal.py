"""Normal scores of percentile buckets.

Spark has no inverse normal CDF, so the 100 scores Φ⁻¹(0.005 + b/100) for
buckets b = 0..99 are computed once on the driver with the standard library
and shipped as a literal array.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 100
_STANDARD = NormalDist()


def normal_score(bucket: int) -> float:
    return _STANDARD.inv_cdf(0.005 + bucket / 100.0)


NORMAL_SCORES = [normal_score(b) for b in range(BUCKETS)]


def double_sql(value: float) -> str:
    """A SQL literal that parses back to exactly ``value``."""
    if math.isinf(value):
        return "CAST('Infinity' AS DOUBLE)" if value > 0 else "CAST('-Infinity' AS DOUBLE)"
    if math.isnan(value):
        return "CAST('NaN' AS DOUBLE)"
    return f"{value!r}D" if value >= 0 else f"(-{-value!r}D)"


_SCORES_SQL = "array(" + ", ".join(double_sql(v) for v in NORMAL_SCORES) + ")"


def score_of_bucket(bucket: Column) -> Column:
    """Normal score of an integer bucket column (NULL stays NULL)."""
    return F.get(F.expr(_SCORES_SQL), bucket)


def bucket_of_rank(below: Column, ties: Column, n: Column) -> Column:
    """floor(99·(r/n)) with r the average 1-based rank of a value that has
    ``below`` smaller values and ``ties`` copies, in that order in doubles."""
    r = below.cast("double") + (ties.cast("double") + F.lit(1.0)) / F.lit(2.0)
    return F.floor(F.lit(99.0) * (r / n.cast("double"))).cast("int")


def centred_square(col: Column) -> Column:
    """(s² - 1)/√2, the square term of a standardised value."""
    return (col * col - F.lit(1.0)) / F.lit(math.sqrt(2.0))
