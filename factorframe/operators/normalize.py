"""Factor normalisation: class-median imputation, rank gaussianisation through
fitted range lookups, and per-period centring and scaling.

Fitted state is small: medians per class pair and factor, and at most 100
ranges per factor.  Both are collected (with a size check) and travel with the
tasks, so applying them needs no join against the panel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.functions.normal import centred_square, score_of_bucket
from factorframe.operators import ranks
from factorframe.schema import CLASS_PRIMARY, CLASS_SECONDARY, squared_name
from factorframe.session import cut_lineage

# Largest fitted lookup collected to build column expressions.
MAX_LOOKUP_ROWS = 1_000_000
# Deviations below this are treated as zero when scaling a cross-section.
MIN_DEVIATION = 1e-12


def small_table(df: DataFrame) -> DataFrame:
    """Mark an aggregated table for broadcast.

    Callers use it only for tables whose size the data model bounds: one row
    per period (the set of periods is fixed by the calendar), per class pair
    or segment and period, or per run and period.  The table is built inside
    the same query as a broadcast exchange, so the large side is never
    shuffled to meet it.
    """
    return F.broadcast(df)


def collected(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """Compute a small, reused table once and keep it as a local, broadcast
    relation.  Its size is checked: beyond ``max_rows`` this is an error, not
    a silent broadcast of a large table."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"table exceeds the {max_rows} rows allowed for a lookup")
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def long_values(wide: DataFrame, keys: Sequence[str], factors: Sequence[str],
                name: str = "factor", value: str = "value") -> DataFrame:
    return wide.unpivot(list(keys), list(factors), name, value)


# ---------------------------------------------------------------- medians

def group_medians(train: DataFrame, factors: Sequence[str],
                  pair: Sequence[str] = (CLASS_PRIMARY, CLASS_SECONDARY),
                  exact: bool = True) -> DataFrame:
    """Median of each factor per class pair over rows with both class values.

    One row per distinct pair and factor: ``median`` (NULL without values) and
    its count ``n``.
    """
    pair = list(pair)
    rows = cut_lineage(train.where(F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull())
                       .select(*dict.fromkeys([*pair, *factors])), "paired-rows")
    long = long_values(rows.select(*pair, *[F.col(f).alias(f"_v_{f}") for f in factors]),
                       pair, [f"_v_{f}" for f in factors])
    long = long.withColumn("factor", F.regexp_replace("factor", "^_v_", ""))
    med = (ranks.exact_median(long, pair + ["factor"]) if exact
           else ranks.approx_median(long, pair + ["factor"]))
    grid = (rows.select(*pair).distinct()
            .select(*pair, F.explode(F.array(*[F.lit(f) for f in factors])).alias("factor")))
    return (grid.join(med, pair + ["factor"], "left")
            .select(*pair, "factor", "median",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def impute_medians(df: DataFrame, medians: DataFrame, factors: Sequence[str],
                   pair: Sequence[str] = (CLASS_PRIMARY, CLASS_SECONDARY)) -> DataFrame:
    """Fill missing factor values with the median of the row's class pair.

    Rows with a missing class value, an unseen pair or a NULL median stay
    unfilled.  The medians table has one row per class pair, so it is checked
    and broadcast.
    """
    pair = list(pair)
    keyed = medians.select(*[F.col(p).alias(f"_k_{p}") for p in pair],
                           F.concat(F.lit("_m_"), F.col("factor")).alias("factor"), "median")
    wide = (keyed.groupBy(*[f"_k_{p}" for p in pair])
            .pivot("factor", [f"_m_{f}" for f in factors])
            .agg(F.first("median")))
    lookup = small_table(wide)
    cond = [F.col(p) == F.col(f"_k_{p}") for p in pair]
    joined = df.join(lookup, cond[0] & cond[1], "left")
    out = joined.withColumns({f: F.coalesce(F.col(f), F.col(f"_m_{f}")) for f in factors})
    return out.drop(*[f"_k_{p}" for p in pair], *[f"_m_{f}" for f in factors])


# ---------------------------------------------------------------- range lookups

@dataclass
class RangeLookup:
    """Fitted ranges: for every key (a factor, optionally with a segment) the
    sorted lower bounds and buckets of its occupied percentile buckets."""

    key_cols: list[str]
    rows: list = field(default_factory=list)
    schema: object = None
    ranges: dict[tuple, list[tuple[float, int]]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, table: DataFrame, key_cols: Sequence[str]) -> "RangeLookup":
        """Collect a fitted range table (bounded: at most 100 rows per key)."""
        rows = table.limit(MAX_LOOKUP_ROWS + 1).collect()
        if len(rows) > MAX_LOOKUP_ROWS:
            raise ValueError("range lookup exceeds the supported size")
        found: dict[tuple, list[tuple[float, int]]] = {}
        for r in rows:
            found.setdefault(tuple(r[k] for k in key_cols), []).append((r["lo"], r["bucket"]))
        for k in found:
            found[k].sort(key=lambda lb: lb[1])
        return cls(list(key_cols), rows, table.schema, found)

    def table(self, spark) -> DataFrame:
        """The lookup as a (broadcastable) DataFrame."""
        return F.broadcast(spark.createDataFrame(self.rows, self.schema))

    def buckets(self, factors: Sequence[str], segment: Column | None = None) -> Column:
        """Buckets of all factors of a row, as an array, by binary search among the
        sorted lower bounds.  Without ranges for its key, a value has no bucket."""
        width = len(factors)
        found: dict[str, list] = {}
        for key, entries in self.ranges.items():
            if key[-1] in factors:
                found.setdefault(key[0] if segment is not None else "", []).append((
                    list(factors).index(key[-1]), np.array([lo for lo, _ in entries[1:]], float),
                    np.array([bucket for _, bucket in entries], np.int32)))

        @F.arrow_udf("array<int>")
        def search(values: pa.Array, segments: pa.Array) -> pa.Array:
            matrix = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            of_row = segments.to_numpy(zero_copy_only=False)
            buckets = np.full(matrix.shape, -1, np.int32)
            for name, lookups in found.items():
                rows = np.flatnonzero(of_row == name)
                for at, bounds, names in lookups:
                    column = matrix[rows, at]
                    buckets[rows, at] = np.where(
                        np.isnan(column), -1, names[np.searchsorted(bounds, column, side="right")])
            return pa.ListArray.from_arrays(
                pa.array(np.arange(len(matrix) + 1) * width, pa.int32()),
                pa.array(buckets.ravel(), mask=buckets.ravel() < 0))

        return search(F.array(*[F.col(f).cast("double") for f in factors]),
                      F.lit("") if segment is None else segment)


def fit_ranges(wide: DataFrame, factors: Sequence[str], segment: str | None = None) -> DataFrame:
    """bucket_ranges over the rows of ``wide`` for each factor (and segment)."""
    keys = ["factor"] if segment is None else [segment, "factor"]
    ids = [] if segment is None else [segment]
    long = long_values(wide.select(*ids, *[F.col(f).alias(f"_v_{f}") for f in factors]),
                       ids, [f"_v_{f}" for f in factors])
    long = long.withColumn("factor", F.regexp_replace("factor", "^_v_", ""))
    return ranks.bucket_ranges(long, keys)


def bucket_columns(df: DataFrame, lookup: RangeLookup, factors: Sequence[str],
                   suffix: str = "_bucket", segment: str | None = None) -> DataFrame:
    """Add ``<factor><suffix>`` with each row's bucket under the lookup."""
    found = lookup.buckets(factors, None if segment is None else F.col(segment))
    return (df.withColumn("_found", found)
            .withColumns({f + suffix: F.get("_found", F.lit(at)) for at, f in enumerate(factors)})
            .drop("_found"))


def gaussianize(df: DataFrame, lookup: RangeLookup, factors: Sequence[str],
                segment: str | None = None) -> DataFrame:
    """Replace each factor by the normal score of its bucket (NULL stays NULL)."""
    tmp = bucket_columns(df, lookup, factors, "_bkt", segment)
    return (tmp.withColumns({f: score_of_bucket(F.col(f + "_bkt")) for f in factors})
            .drop(*[f + "_bkt" for f in factors]))


# ---------------------------------------------------------------- cross-sections

def period_moments(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Mean (0 without values) and sample deviation (1 when undefined or
    below 1e-12) of each column per period: ``<col>_mean`` and ``<col>_sd``."""
    aggs = []
    for c in cols:
        aggs.append(F.coalesce(F.avg(c), F.lit(0.0)).alias(f"{c}_mean"))
        sd = F.stddev_samp(c)
        aggs.append(F.when(sd.isNull() | (sd < MIN_DEVIATION), F.lit(1.0)).otherwise(sd).alias(f"{c}_sd"))
    return df.groupBy(*by).agg(*aggs)


def scale_cross_sections(df: DataFrame, factors: Sequence[str],
                         by: Sequence[str] = ("timestamp",)) -> DataFrame:
    """(x - period mean) / period deviation for every factor.

    The per-period moments are one partial aggregation; the result (one row per
    period) is checked, broadcast and joined back, so no period is ever
    gathered into a single task.
    """
    by = list(by)
    moments = small_table(period_moments(df, factors, by))
    out = df.join(moments, by, "left")
    out = out.withColumns({f: (F.col(f) - F.col(f"{f}_mean")) / F.col(f"{f}_sd") for f in factors})
    return out.drop(*[f"{f}_mean" for f in factors], *[f"{f}_sd" for f in factors])


def add_squares(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    return df.withColumns({squared_name(f): centred_square(F.col(f)) for f in factors})
