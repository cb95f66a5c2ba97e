"""Time split, period slices, sampling and cross-validation groups.

The split point and the fold assignment are facts about periods, whose number
is fixed by the calendar and does not grow with the number of entities.  They
are computed once as small aggregates; the cut then becomes a literal filter
on ``timestamp`` that Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of distinct periods or fold groups handled on the driver.
MAX_PERIODS = 5_000_000


@dataclass(frozen=True)
class TimeSplit:
    """Distinct periods cut at 0-based position floor(n/2)."""

    periods: int
    cut: int | None
    train_first: int | None
    train_last: int | None

    def train(self, df: DataFrame) -> DataFrame:
        if self.cut is None:
            return df.limit(0)
        return df.where(F.col("timestamp") < F.lit(self.cut))

    def test(self, df: DataFrame) -> DataFrame:
        if self.cut is None:
            return df.limit(0)
        return df.where(F.col("timestamp") >= F.lit(self.cut))


def find_split(panel: DataFrame) -> TimeSplit:
    """Locate the cut from the distinct periods of ``panel`` (one small job)."""
    row = (panel.where(F.col("timestamp").isNotNull())
           .agg(F.sort_array(F.collect_set("timestamp")).alias("ts"))
           .first())
    periods = list(row["ts"] or [])
    if len(periods) > MAX_PERIODS:
        raise ValueError(f"{len(periods)} distinct periods exceed the supported {MAX_PERIODS}")
    n = len(periods)
    if n == 0:
        return TimeSplit(0, None, None, None)
    pos = n // 2
    train = periods[:pos]
    return TimeSplit(n, periods[pos], train[0] if train else None, train[-1] if train else None)


def split_table(panel: DataFrame) -> DataFrame:
    """One row per distinct timestamp with its 0-based position and half."""
    distinct = panel.where(F.col("timestamp").isNotNull()).select("timestamp").distinct()
    # The distinct periods form a small table: ordering it in one partition is cheap.
    ordered = Window.orderBy("timestamp")
    everything = Window.partitionBy()
    return (distinct
            .withColumn("position", (F.row_number().over(ordered) - 1).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(everything))
            .withColumn("half", F.when(F.col("position") < F.floor(F.col("n") / 2), "train")
                        .otherwise("test"))
            .select("timestamp", "position", "half"))


def period_slice(clean: DataFrame, period: int) -> tuple[DataFrame, DataFrame]:
    """Features of one period without the target, and an (id, y = 0) template."""
    rows = clean.where(F.col("timestamp") == F.lit(period))
    features = rows.drop("y")
    template = rows.select("id", F.lit(0.0).alias("y"))
    return features, template


def labelled_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows whose outcome (and any listed input) is known."""
    return df.dropna(subset=cols or ["y"])


def time_blocks(split: TimeSplit, k: int = 5) -> tuple[int, int]:
    """Block width over the training periods; blocks are ``timestamp div width``."""
    if split.train_first is None:
        raise ValueError("the training half is empty")
    width = math.ceil((split.train_last - split.train_first + 1) / k)
    return width, k


def block_column(width: int, ts: str = "timestamp"):
    return F.floor(F.col(ts) / F.lit(width)).cast("int")


def deal_folds(weights: list[tuple[object, int]], k: int = 5,
               least_groups: int | None = None) -> dict[object, int]:
    """Deal whole groups to ``k`` folds: heaviest group first (ties by smaller key)
    into the lightest fold (ties to the lower fold number).  Fewer than
    ``least_groups`` groups (``k`` by default) are an error; with fewer than ``k``,
    some folds stay empty."""
    groups = [(g, w) for g, w in weights if w > 0]
    if len(groups) < (k if least_groups is None else least_groups):
        raise ValueError(
            f"cannot form {k} folds from {len(groups)} groups with labelled rows")
    groups.sort(key=lambda gw: (-gw[1], gw[0]))
    totals = [0] * k
    fold_of = {}
    for g, w in groups:
        f = min(range(k), key=lambda i: (totals[i], i))
        fold_of[g] = f
        totals[f] += w
    return fold_of


def group_kfold(df: DataFrame, group: str, k: int = 5) -> DataFrame:
    """Fold of every group of ``df`` (one row per group: group, rows, fold).

    Group weights come from one aggregation; the greedy deal runs on that small
    table, whose size is bounded by the number of periods, not by the data.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows")).collect()
    if len(counts) > MAX_PERIODS:
        raise ValueError(f"{len(counts)} groups exceed the supported {MAX_PERIODS}")
    weights = [(r[group], int(r["rows"])) for r in counts]
    fold_of = deal_folds(weights, k)
    spark = df.sparkSession
    rows = [(g, w, fold_of[g]) for g, w in weights if g in fold_of]
    schema = f"{group} {df.schema[group].dataType.simpleString()}, rows bigint, fold int"
    return spark.createDataFrame(rows, schema)
