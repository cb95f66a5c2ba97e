"""Exact ranks, medians and percentile buckets at any scale.

A window ordered over a whole column would send that column to one task.
Instead, values are first counted per distinct value (map-side combined, so a
value held by a third of all rows is a single row), then split into bins at
approximate quantile cut points.  Running sums run inside each bin in parallel
and a small per-bin offset table makes them global.  The result is exact; the
approximate cut points only balance the work.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.normal import bucket_of_rank, score_of_bucket
from factorframe.session import cut_lineage

SKETCH_ACCURACY = 10_000
VALUES_PER_BIN = 100_000  # distinct values that one task ranks


def value_counts(long_df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Distinct non-null values per key with their multiplicity ``k``."""
    return (long_df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("k")))


def value_ranks(long_df: DataFrame, keys: Sequence[str], value: str = "value",
                values_per_bin: int = VALUES_PER_BIN) -> DataFrame:
    """For every distinct non-null value of every key: its multiplicity ``k``,
    the number of smaller values ``below`` and the key's count ``n``.  The number
    of bins follows from the key with the most distinct values."""
    return running_counts(value_counts(long_df, keys, value), keys, value, values_per_bin)


def running_counts(counts: DataFrame, keys: Sequence[str], value: str = "value",
                   values_per_bin: int = VALUES_PER_BIN) -> DataFrame:
    """:func:`value_ranks` of values that are already counted, once each, as ``k``."""
    keys = list(keys)
    # the distinct-value counts feed the cut points, the bins and the offsets:
    # write them once instead of recomputing the upstream plan three times
    counts = cut_lineage(counts, "value-counts")
    widest = counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    bins = max(1, math.ceil(widest / values_per_bin))
    cuts = counts.groupBy(*keys).agg(F.percentile_approx(
        value, [(i + 1) / bins for i in range(bins)], max(SKETCH_ACCURACY, 10 * bins)).alias("_cuts"))
    binned = (counts.join(cuts, keys)
              .withColumn("_bin", F.size(F.filter("_cuts", lambda c: c < F.col(value))))
              .drop("_cuts"))
    per_bin = binned.groupBy(*keys, "_bin").agg(F.sum("k").alias("_bin_k"))
    by_key = Window.partitionBy(*keys)
    offsets = per_bin.select(
        *keys, "_bin",
        F.coalesce(F.sum("_bin_k").over(
            by_key.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"),
        F.sum("_bin_k").over(by_key).alias("n"))
    in_bin = (Window.partitionBy(*keys, "_bin").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (binned.join(offsets, keys + ["_bin"])
            .select(*keys, value, "k",
                    (F.col("_offset") + F.coalesce(F.sum("k").over(in_bin), F.lit(0)))
                    .cast("bigint").alias("below"),
                    F.col("n").cast("bigint").alias("n")))


def exact_median(long_df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Exact median per key (mean of the two middle values for an even count)
    and the count ``n`` of non-null values; keys without values are absent."""
    keys = list(keys)
    ranks = value_ranks(long_df, keys, value)
    lo_rank = F.floor((F.col("n") + 1) / 2)
    hi_rank = F.floor(F.col("n") / 2) + 1

    def covers(rank):
        return (F.col("below") < rank) & (rank <= F.col("below") + F.col("k"))

    middle = ranks.where(covers(lo_rank) | covers(hi_rank))
    return (middle.groupBy(*keys).agg(
        F.max(F.when(covers(lo_rank), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi_rank), F.col(value))).alias("_hi"),
        F.max("n").alias("n"))
        .select(*keys, ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("median"), "n"))


def approx_median(long_df: DataFrame, keys: Sequence[str], value: str = "value",
                  accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Median from a mergeable quantile sketch: one pass with bounded memory.
    The returned value's rank is within n/accuracy of the middle."""
    keys = list(keys)
    return (long_df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.percentile_approx(value, 0.5, accuracy).alias("median"),
                 F.count(F.lit(1)).alias("n")))


def bucket_ranges(long_df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Range lookup per key and occupied percentile bucket.

    lo is the least value of the bucket (-inf for the lowest occupied bucket),
    hi the next bucket's lo (+inf for the highest) and z the bucket's normal
    score.  At most 100 rows per key.
    """
    keys = list(keys)
    ranks = value_ranks(long_df, keys, value)
    lows = (ranks.withColumn("bucket", bucket_of_rank(F.col("below"), F.col("k"), F.col("n")))
            .groupBy(*keys, "bucket").agg(F.min(value).alias("lo")))
    w = Window.partitionBy(*keys).orderBy("bucket")
    return lows.select(
        *keys, "bucket",
        F.when(F.row_number().over(w) == 1, F.lit(float("-inf"))).otherwise(F.col("lo")).alias("lo"),
        F.coalesce(F.lead("lo").over(w), F.lit(float("inf"))).alias("hi"),
        score_of_bucket(F.col("bucket")).alias("z"))


def approx_buckets(long_df: DataFrame, keys: Sequence[str], value: str = "value",
                   points: int = 200, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate percentile bucket of every row in one sketch pass.

    The sketch gives ``points`` quantiles at the mid-points of equal steps.  A
    value's share is estimated as the mean of the shares of quantiles strictly
    below and at-or-below it, plus the half rank by which an average rank exceeds
    a share; the estimate is within 1/99 of the true average rank share, so the bucket is within 1 of the exact one.  Buckets are
    monotone in the value and equal values share a bucket.
    """
    keys = list(keys)
    qs = [(i + 0.5) / points for i in range(points)]
    sketch = (long_df.where(F.col(value).isNotNull()).groupBy(*keys)
              .agg(F.percentile_approx(value, qs, accuracy).alias("_q"),
                   F.count(F.lit(1)).alias("_n")))
    sketch = cut_lineage(sketch, "sketch")  # its size is then known to the join
    v = F.col(value)
    below = F.size(F.filter("_q", lambda q: q < v))
    at_or_below = F.size(F.filter("_q", lambda q: q <= v))
    share = (below + at_or_below) / F.lit(2.0 * points) + 0.5 / F.col("_n")
    bucket = F.least(F.floor(F.lit(99.0) * share), F.lit(99)).cast("int")
    return (long_df.join(sketch, keys, "left")
            .withColumn("bucket", F.when(v.isNotNull(), bucket))
            .drop("_q", "_n"))
