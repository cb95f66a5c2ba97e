"""Return decomposition: market return, forward betas, residual alpha,
dispersion and relative deviation.

Entity windows are partitioned by ``id`` and ordered by ``timestamp``: one
entity holds at most one row per period, so no window partition grows with
the number of entities.  Per-period statistics are partial aggregations whose
one-row-per-period result is checked and broadcast back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.operators.normalize import small_table

# c = sqrt(pi/2): E|X| = sigma / c for a normal X, so c·|alpha| estimates sigma.
ABS_TO_SD = math.sqrt(math.pi / 2.0)
HORIZON = 20


def by_entity() -> Window:
    return Window.partitionBy("id").orderBy("timestamp")


def market_return(labelled: DataFrame, col: str = "y", by=("timestamp",)) -> DataFrame:
    """Equal-weight mean of ``col`` per period as ``m`` (one row per period)."""
    return labelled.groupBy(*by).agg(F.avg(col).alias("m"))


def attach_market(labelled: DataFrame, by=("timestamp",)) -> DataFrame:
    """Rows with the mean y of their period's rows as ``m``."""
    by = list(by)
    return labelled.join(small_table(market_return(labelled, by=by)), by, "left")


def entity_cumsum(rows: DataFrame) -> DataFrame:
    """Running sums of m, y, m·y and m² per entity in period order."""
    w = by_entity().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m, y = F.col("m"), F.col("y")
    return rows.select(
        "timestamp", "id", "m",
        F.sum(m).over(w).alias("cum_m"), F.sum(y).over(w).alias("cum_y"),
        F.sum(m * y).over(w).alias("cum_my"), F.sum(m * m).over(w).alias("cum_mm"))


def entity_shift(rows: DataFrame, ahead: int = HORIZON - 1, back: int = 1) -> DataFrame:
    w = by_entity()
    return rows.select("timestamp", "id",
                       F.lead("y", ahead).over(w).alias(f"y_lead{ahead}"),
                       F.lag("y", back).over(w).alias(f"y_lag{back}"))


def forward_betas(rows: DataFrame, horizon: int = HORIZON, by=("id",)) -> DataFrame:
    """Forward ``horizon``-row betas of y on m: through the origin (``beta``)
    and least squares with intercept (``ols_beta``).

    The frame is the row and the next horizon-1 rows of the entity.  Both are
    NULL on the entity's first row, where fewer rows follow, and where the
    denominator is 0.
    """
    order = Window.partitionBy(*by).orderBy("timestamp")
    frame = order.rowsBetween(0, horizon - 1)
    m, y = F.col("m"), F.col("y")
    smy, smm = F.sum(m * y).over(frame), F.sum(m * m).over(frame)
    sm, sy = F.sum(m).over(frame), F.sum(y).over(frame)
    full = (F.count(F.lit(1)).over(frame) == horizon) & (F.row_number().over(order) > 1)
    h = F.lit(float(horizon))
    zero_den = smm
    ols_den = h * smm - sm * sm
    beta = F.when(full & (zero_den != 0), F.try_divide(smy, zero_den))
    ols = F.when(full & (ols_den != 0), F.try_divide(h * smy - sm * sy, ols_den))
    return rows.withColumns({"beta": beta, "ols_beta": ols})


def residual_alpha(rows: DataFrame) -> DataFrame:
    """alpha = y - m·beta (NULL where beta is NULL)."""
    return rows.withColumn("alpha", F.col("y") - F.col("m") * F.col("beta"))


def period_dispersion(rows: DataFrame, by=("timestamp",)) -> DataFrame:
    """Mean of c·|alpha| per period over rows with an alpha, and their count."""
    return rows.groupBy(*by).agg(
        F.avg(F.lit(ABS_TO_SD) * F.abs("alpha")).alias("dispersion"),
        F.count("alpha").alias("n"))


def relative_deviation(rows: DataFrame) -> DataFrame:
    """rel_dev = c·|alpha| / dispersion (NULL when a part is NULL or dispersion is 0)."""
    d = F.col("dispersion")
    return rows.withColumn(
        "rel_dev", F.when(d != 0, F.try_divide(F.lit(ABS_TO_SD) * F.abs("alpha"), d)))


def relative_alpha(rows: DataFrame, vol: str = "rel_vol") -> DataFrame:
    """rel_alpha = alpha / predicted relative volatility / dispersion."""
    v, d = F.col(vol), F.col("dispersion")
    return rows.withColumn(
        "rel_alpha", F.when((v != 0) & (d != 0), F.try_divide(F.try_divide(F.col("alpha"), v), d)))


def decompose(labelled: DataFrame, horizon: int = HORIZON, by=("timestamp",),
              entity=("id",)) -> DataFrame:
    """Market, forward betas, alpha, dispersion and relative deviation for the
    labelled rows (y not NULL) of a training half, in one plan."""
    by = list(by)
    rows = attach_market(labelled, by)
    rows = forward_betas(rows, horizon, by=list(entity) + [c for c in by if c != "timestamp"])
    rows = residual_alpha(rows)
    disp = small_table(period_dispersion(rows, by).select(*by, "dispersion"))
    return relative_deviation(rows.join(disp, by, "left"))
