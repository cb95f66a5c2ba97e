"""Forecast post-processing per cross-section: outlier clipping and centring."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.operators import ranks
from factorframe.operators.normalize import small_table
from factorframe.session import cut_lineage

SCALE = math.sqrt(math.pi / 2.0)


def _spread(df: DataFrame, by: list[str], col: Column) -> DataFrame:
    """Mean absolute deviation of ``col`` about its mean, per group, as ``_mad``."""
    means = small_table(df.groupBy(*by).agg(F.avg(col).alias("_mean")))
    return df.join(means, by).groupBy(*by).agg(F.avg(F.abs(col - F.col("_mean"))).alias("_mad"))


def winsorize_mad(df: DataFrame, col: str = "y_hat", by: Sequence[str] = ("timestamp",),
                  k: float = 3.0) -> DataFrame:
    """Cap at median + k·c·MAD, recompute both on the capped values, then floor
    at median - k·c·MAD (c = sqrt(pi/2), MAD about the mean).  NULLs stay.

    Capping leaves the median as it is: the larger middle value is at most one MAD
    above it.  So only the MAD is computed twice.
    """
    by, reach = list(by), F.lit(k * SCALE)
    df = cut_lineage(df, "winsorize-input")
    present = df.where(F.col(col).isNotNull()).select(*by, F.col(col).alias("_v"))
    medians = ranks.exact_median(present, by, "_v").select(*by, F.col("median").alias("_med"))
    caps = cut_lineage(_spread(present, by, F.col("_v")).join(medians, by).select(
        *by, "_med", (F.col("_med") + reach * F.col("_mad")).alias("_cap")), "caps")
    capped = present.join(small_table(caps), by).withColumn("_v", F.least("_v", "_cap")).select(*by, "_v")
    limits = caps.join(_spread(capped, by, F.col("_v")), by).select(
        *by, "_cap", (F.col("_med") - reach * F.col("_mad")).alias("_floor"))
    clipped = F.when(F.col(col).isNotNull(), F.greatest(F.least(col, "_cap"), "_floor"))
    return df.join(small_table(limits), by, "left").withColumn(col, clipped).drop("_cap", "_floor")


def center_forecast(df: DataFrame, col: str = "y_hat", by: Sequence[str] = ("timestamp",),
                    offset: float = 0.0) -> DataFrame:
    """Subtract the group mean of ``col`` and add a constant market return."""
    by = list(by)
    means = small_table(df.groupBy(*by).agg(F.avg(col).alias("_mean")))
    return (df.join(means, by, "left")
            .withColumn(col, F.col(col) - F.col("_mean") + F.lit(offset)).drop("_mean"))
