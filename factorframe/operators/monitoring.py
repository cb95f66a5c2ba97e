"""Watching factors: how well they order returns, and how far they have moved since
the models were fitted."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.operators.normalize import small_table
from factorframe.session import cut_lineage


FACTORS_AT_ONCE = 12  # factors of a period that meet in one group of rows


def by_factors(rows: DataFrame, keys: Sequence[str], factors: Sequence[str]) -> DataFrame:
    """Wide rows in pieces: ``keys``, the number of the piece's first factor and the
    piece's values as an array.  A piece costs one row, not one for each factor."""
    pieces = [F.struct(F.lit(at).alias("at"), F.array(*factors[at:at + FACTORS_AT_ONCE]).alias("values"))
              for at in range(0, len(factors), FACTORS_AT_ONCE)]
    return rows.select(*keys, F.inline(F.array(*pieces)))


def factor_screen(labelled: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Rank correlation of each factor with ``y`` within periods, summed up per factor.

    A period counts where neither side is constant.  Rows without the factor take
    no part in its ranks.  One group holds a dozen factors of one period, so what a
    task needs follows from the number of entities, not from the length of the history.
    """
    factors = list(factors)

    def correlate(group: pa.Table) -> pa.Table:
        def ranked(values):
            """Ranks from 0; equal values share their mean rank."""
            _, of, counts = np.unique(values, return_inverse=True, return_counts=True)
            return (np.cumsum(counts) - (counts + 1) / 2)[of]

        first = group.column("at")[0].as_py()
        y = group.column("y").to_numpy()
        matrix = group.column("values").combine_chunks().flatten().to_numpy(
            zero_copy_only=False).reshape(len(y), -1)
        found = []
        for at, column in enumerate(matrix.T, first):
            present = ~np.isnan(column)
            if present.any():
                a, b = ranked(column[present]), ranked(y[present])
                a, b = a - a.mean(), b - b.mean()
                if a.any() and b.any():
                    found.append((factors[at], a @ b / np.sqrt((a @ a) * (b @ b))))
        return pa.table({"factor": pa.array([name for name, _ in found], pa.string()),
                         "ic": pa.array([ic for _, ic in found], pa.float64())})

    found = (by_factors(labelled, ["timestamp", "y"], factors).groupBy("timestamp", "at")
             .applyInArrow(correlate, "factor string, ic double"))
    per_factor = found.groupBy("factor").agg(
        F.count("ic").alias("periods"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("sd_ic"),
        F.avg((F.col("ic") > 1e-9).cast("double")).alias("positive_share"))
    every = labelled.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, factors))).alias("factor"))
    t_stat = F.when(F.col("sd_ic") >= 1e-9, F.col("mean_ic") / F.col("sd_ic") * F.sqrt("periods"))
    return every.join(per_factor, "factor", "left").select(
        "factor", F.coalesce("periods", F.lit(0)).alias("periods"), "mean_ic", "sd_ic",
        t_stat.alias("t_stat"), "positive_share")


def factor_drift(train: DataFrame, test: DataFrame, factors: Sequence[str],
                 values_per_bin: int = 1_000_000) -> DataFrame:
    """Distance of every period of ``test`` from ``train``, by factor: missing values,
    values outside the range seen in training, and the largest difference between
    the two cumulative distributions (Kolmogorov-Smirnov).

    Values travel once, as arrays of distinct values with their counts, to the bin of
    their factor that compares them, so neither a frequent value nor a long history
    gathers in one task.  Approximate cut points only balance the bins.
    """
    factors = list(factors)
    train = cut_lineage(train.select(*factors), "training-factors")
    test = cut_lineage(test.select("timestamp", *factors), "test-factors")
    total = train.count()
    bins = max(1, math.ceil(total / values_per_bin))
    steps = [at / bins for at in range(1, bins)] or [0.5]
    seen = train.agg(*[F.struct(
        F.count(f).alias("n"), F.min(f).alias("least"), F.max(f).alias("most"),
        F.percentile_approx(f, steps, max(1000, 10 * bins)).alias("cuts")).alias(f) for f in factors]).first()
    trained = [seen[f]["n"] for f in factors]
    limits = [(seen[f]["least"], seen[f]["most"]) for f in factors]
    cuts = [np.unique(seen[f]["cuts"] or []) if bins > 1 else np.empty(0) for f in factors]

    def packed(columns, first: int, timestamp: int | None = None) -> dict:
        """Distinct values and their counts, one row per factor and bin."""
        found = {name: [] for name in ("at", "bin", "timestamp", "present", "before", "outside", "values", "counts")}
        for at, column in enumerate(columns, first):
            values, counts = np.unique(column[~np.isnan(column)], return_counts=True)
            if not trained[at] or not len(values):
                continue
            upto, start = np.cumsum(counts), 0
            outside = np.where((values < limits[at][0]) | (values > limits[at][1]), counts, 0)
            for number, end in enumerate([*np.searchsorted(values, cuts[at], side="right"), len(values)]):
                if end > start:
                    row = (at, number, timestamp, upto[-1], upto[start] - counts[start], outside[start:end].sum(),
                           values[start:end], counts[start:end])
                    for name, value in zip(found, row):
                        found[name].append(value)
                start = end
        return found

    types = pa.schema([("at", pa.int32()), ("bin", pa.int32()), ("timestamp", pa.int32()), ("present", pa.int64()),
                       ("before", pa.int64()), ("outside", pa.int64()), ("values", pa.list_(pa.float64())),
                       ("counts", pa.list_(pa.int64()))])
    schema = ("at int, bin int, timestamp int, present long, before long, outside long, "
              "values array<double>, counts array<long>")

    def pack_training(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                packed([column.to_numpy(zero_copy_only=False) for column in batch.columns], 0), types)

    def pack_period(group: pa.Table) -> pa.Table:
        matrix = group.column("values").combine_chunks().flatten().to_numpy(
            zero_copy_only=False).reshape(len(group), -1)
        return pa.Table.from_pydict(
            packed(matrix.T, group.column("at")[0].as_py(), group.column("timestamp")[0].as_py()), types)

    def compare(group: pa.Table) -> pa.Table:
        """Per period, the extremes of the difference within the bin, as if no training value
        were in lower bins; and one row without a period for the bin's training values."""
        at, number = group.column("at")[0].as_py(), group.column("bin")[0].as_py()
        group = group.combine_chunks()
        training = group.filter(group.column("timestamp").is_null())
        values, counts = [training.column(name).combine_chunks().flatten().to_numpy() for name in ("values", "counts")]
        order = np.argsort(values)
        values, upto = values[order], np.append(0, np.cumsum(counts[order]))
        rows = [(None, int(upto[-1]), 0, None, None)]
        for row in group.filter(group.column("timestamp").is_valid()).to_batches():
            columns = [row.column(name) for name in ("timestamp", "present", "before", "outside", "values", "counts")]
            for timestamp, present, before, outside, own, k in zip(*columns):
                own, k = own.values.to_numpy(), k.values.to_numpy()
                own_upto = before.as_py() + np.cumsum(k)
                apart = np.concatenate([
                    own_upto / present.as_py() - upto[np.searchsorted(values, own, side="right")] / trained[at],
                    (own_upto - k) / present.as_py() - upto[np.searchsorted(values, own, side="left")] / trained[at]])
                rows.append((timestamp.as_py(), 0, outside.as_py(), apart.max(), apart.min()))
        kinds = {"timestamp": pa.int32(), "k": pa.int64(), "outside": pa.int64(), "most": pa.float64(),
                 "least": pa.float64()}
        return pa.table({"factor": pa.array([factors[at]] * len(rows)), "bin": pa.array([number] * len(rows), pa.int32()),
                         **{name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), zip(*rows))}})

    periods = by_factors(test, ["timestamp"], factors).groupBy("timestamp", "at").applyInArrow(pack_period, schema)
    found = cut_lineage(train.mapInArrow(pack_training, schema).unionByName(periods).groupBy("at", "bin").applyInArrow(
        compare, "factor string, bin int, timestamp int, k long, outside long, most double, least double"), "drift")
    lower = Window.partitionBy("factor").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    lower_share = found.where("timestamp is null").select("factor", "bin", (
        F.coalesce(F.sum("k").over(lower), F.lit(0)) / F.sum("k").over(Window.partitionBy("factor"))).alias("lower"))
    moved = found.where("timestamp is not null").join(small_table(lower_share), ["factor", "bin"]).groupBy(
        "factor", "timestamp").agg(F.sum("outside").alias("outside"), F.max(F.greatest(
            F.abs(F.col("most") - F.col("lower")), F.abs(F.col("least") - F.col("lower")))).alias("distance"))
    sizes = test.groupBy("timestamp").agg(F.count(F.lit(1)).alias("rows"), *[F.count(f).alias(f) for f in factors])
    shares = train.sparkSession.createDataFrame(
        [(f, 1 - n / total if total else None) for f, n in zip(factors, trained)],
        "factor string, train_missing_share double")
    return (sizes.unpivot(["timestamp", "rows"], factors, "factor", "present").join(F.broadcast(shares), "factor")
            .join(moved, ["factor", "timestamp"], "left").select(
                "factor", "timestamp", "rows", (1 - F.col("present") / F.col("rows")).alias("missing_share"),
                "train_missing_share", (F.col("outside") / F.col("present")).alias("outside_share"), "distance"))
