"""Backtest scoring of forecasts against realised returns.

A run's ledger is every labelled test row with the run's forecast, or 0 where
the run submitted none.  Scores are computed without materialising runs ×
rows: the truth is summarised once (per period or pooled), the submitted
pairs are summarised per run with Spark's numerically stable moment
aggregates, and the two parts (submitted rows, and unsubmitted rows whose
forecast is 0) are combined with the parallel-variance formulas.  A constant
forecast therefore has exactly zero variance and a NULL correlation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.stats import (pearson, r_score, r_squared_from, signed_root, squared_spread,
                                         weighted_r_squared)
from factorframe.operators.normalize import small_table

# Largest number of runs expanded on the driver.
MAX_RUNS = 100_000


def run_ids(runs: DataFrame) -> list:
    ids = [r[0] for r in runs.select("run_id").distinct().limit(MAX_RUNS + 1).collect()]
    if len(ids) > MAX_RUNS:
        raise ValueError("too many runs to expand")
    return sorted(ids)


def with_runs(df: DataFrame, ids: Sequence) -> DataFrame:
    """Repeat each row once per run id (the run list is a checked dimension)."""
    return df.withColumn("run_id", F.explode(F.array(*[F.lit(i).cast("bigint") for i in ids])))


def truth_summary(truth: DataFrame, by: Sequence[str]) -> DataFrame:
    """n, Σy, Σy² and the centred sum of squares M2 of y per group."""
    return truth.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("sum_y"),
        F.sum(F.col("y") * F.col("y")).alias("sum_yy"),
        squared_spread(F.col("y")).alias("m2_y"))


def submitted_summary(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Stable moments of the submitted pairs (y, y_hat) per group."""
    y, f = F.col("y"), F.col("y_hat")
    n = F.count(F.lit(1))
    return pairs.groupBy(*by).agg(
        n.alias("n_s"), F.min(f).alias("least_f_s"), F.max(f).alias("most_f_s"),
        F.avg(f).alias("mean_f_s"), squared_spread(f).alias("m2_f_s"),
        F.sum(y).alias("sum_y_s"), F.sum(y * y).alias("sum_yy_s"),
        (F.covar_pop(y, f) * n).alias("c_s"), F.sum((y - f) * (y - f)).alias("sse_s"))


def merged_summary(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """The moments of groups from those of their parts, as ``submitted_summary`` has them."""
    whole = Window.partitionBy(*by)
    n, mean_f, mean_y = F.col("n_s"), F.col("mean_f_s"), F.col("sum_y_s") / F.col("n_s")
    centred = parts.withColumns({
        "_f": mean_f - F.sum(n * mean_f).over(whole) / F.sum(n).over(whole),
        "_y": mean_y - F.sum("sum_y_s").over(whole) / F.sum(n).over(whole)})
    same = F.min("least_f_s") == F.max("most_f_s")
    return centred.groupBy(*by).agg(
        F.sum(n).alias("n_s"), F.min("least_f_s").alias("least_f_s"), F.max("most_f_s").alias("most_f_s"),
        (F.sum(n * mean_f) / F.sum(n)).alias("mean_f_s"),
        F.when(same, 0.0).otherwise(F.sum(F.col("m2_f_s") + n * F.col("_f") * F.col("_f"))).alias("m2_f_s"),
        *[F.sum(c).alias(c) for c in ("sum_y_s", "sum_yy_s", "sse_s")],
        F.sum(F.col("c_s") + n * F.col("_f") * F.col("_y")).alias("c_s"))


def score_columns() -> list[Column]:
    """Columns computing r_score and correlation from joined summaries."""
    n = F.col("n").cast("double")
    ns = F.coalesce(F.col("n_s"), F.lit(0)).cast("double")
    nu = n - ns
    mean_f_s = F.coalesce(F.col("mean_f_s"), F.lit(0.0))
    sum_y_s = F.coalesce(F.col("sum_y_s"), F.lit(0.0))
    mean_y_s = F.when(ns > 0, sum_y_s / ns).otherwise(F.lit(0.0))
    mean_y_u = F.when(nu > 0, (F.col("sum_y") - sum_y_s) / nu).otherwise(F.lit(0.0))
    m2_f = F.coalesce(F.col("m2_f_s"), F.lit(0.0)) + mean_f_s * mean_f_s * ns * nu / n
    c_yf = F.coalesce(F.col("c_s"), F.lit(0.0)) + (mean_y_s - mean_y_u) * mean_f_s * ns * nu / n
    sse_s = F.coalesce(F.col("sse_s"), F.lit(0.0))
    # unsubmitted rows are forecast 0 and add their y² to the squared error
    sse = F.when(nu == 0, sse_s).otherwise(
        sse_s + F.col("sum_yy") - F.coalesce(F.col("sum_yy_s"), F.lit(0.0)))
    r2 = r_squared_from(sse, F.col("m2_y"))
    den = F.col("m2_y") * m2_f
    same = F.coalesce(F.col("least_f_s") == F.col("most_f_s"), F.lit(True)) & (
        (nu == 0) | (F.coalesce(F.col("most_f_s"), F.lit(0.0)) == 0))
    corr = F.when(~same & (den > 0) & (n >= 2), c_yf / F.sqrt(den))
    return [signed_root(r2).alias("r_score"), corr.alias("correlation")]


def pair_with_truth(latest: DataFrame, truth: DataFrame) -> DataFrame:
    """Submitted (non-null) forecasts matched to labelled truth rows."""
    return (latest.where(F.col("y_hat").isNotNull()).select("run_id", "timestamp", "id", "y_hat")
            .join(truth.select("timestamp", "id", "y"), ["timestamp", "id"]))


def pooled_scores(latest: DataFrame, truth: DataFrame, ids: Sequence) -> DataFrame:
    """Per run: ledger size, pooled r_score and correlation (unsubmitted = 0)."""
    sub = submitted_summary(pair_with_truth(latest, truth), ["run_id"])
    return pooled_from_summary(sub, truth, ids)


def pooled_from_summary(submitted: DataFrame, truth: DataFrame, ids: Sequence) -> DataFrame:
    """Pooled scores of the listed runs from the moments of their submitted pairs."""
    totals = truth_summary(truth, []).first()
    runs = truth.sparkSession.createDataFrame([(int(i),) for i in ids], "run_id bigint")
    joined = F.broadcast(runs).join(submitted, "run_id", "left").select(
        "*", F.lit(totals["n"]).cast("bigint").alias("n"),
        F.lit(totals["sum_y"]).cast("double").alias("sum_y"),
        F.lit(totals["sum_yy"]).cast("double").alias("sum_yy"),
        F.lit(totals["m2_y"]).cast("double").alias("m2_y"))
    return joined.select("run_id", "n", *score_columns())


def period_scores(latest: DataFrame, truth: DataFrame, ids: Sequence) -> DataFrame:
    """Per run and test period: ledger rows and the period's r_score."""
    sub = submitted_summary(pair_with_truth(latest, truth), ["run_id", "timestamp"])
    return periods_from_summary(sub, truth, ids)


def periods_from_summary(submitted: DataFrame, truth: DataFrame, ids: Sequence) -> DataFrame:
    """Scores of the listed runs in every period, from the moments of their submitted pairs."""
    grid = with_runs(small_table(truth_summary(truth, ["timestamp"])), ids)
    return (grid.join(submitted, ["run_id", "timestamp"], "left")
            .select("run_id", "timestamp", F.col("n").cast("bigint").alias("n"),
                    score_columns()[0]))


def pair_scores(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """r_score and Pearson correlation over complete pairs only."""
    return pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), r_score("y", "y_hat").alias("r_score"),
        pearson("y", "y_hat").alias("correlation"))


def scores_with_total(ledger: DataFrame, by: Sequence[str], period: str = "timestamp") -> DataFrame:
    """Scores of complete ledgers (``y``, ``y_hat``): one row per ledger and period,
    with the ledger's score and correlation over all its rows beside them."""
    pooled = pair_scores(ledger, by).select(*by, F.col("r_score").alias("pooled_r_score"), "correlation")
    return (pair_scores(ledger, [*by, period]).select(*by, period, "n", "r_score")
            .join(pooled, list(by)))


def class_scores(latest: DataFrame, truth: DataFrame, runs: DataFrame, label: str,
                 classes: dict[str, float]) -> DataFrame:
    """How well each run calls the mean return of every class, period by period.

    ``truth`` has one row per period and entity with ``y`` and the class ``label``;
    rows without a forecast count as 0.  A period weighs as many as its rows in the
    classes and is left out if it lacks one of them.  ``r2_<name>`` is the weighted
    R² of each class, ``r_score`` the signed root of their plain mean.  Runs without
    a usable period have null scores.
    """
    rows = truth.where(F.col(label).isin(list(classes.values()))).select("timestamp", "id", "y", label)

    def of(value: float, column: str) -> Column:
        return F.when(F.col(label) == value, F.col(column))

    periods = rows.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("weight"),
        *[F.count(of(v, "y")).alias(f"n_{c}") for c, v in classes.items()],
        *[F.avg(of(v, "y")).alias(f"y_{c}") for c, v in classes.items()],
    ).where(" and ".join(f"n_{c} > 0" for c in classes))
    called = (latest.where(F.col("y_hat").isNotNull()).select("run_id", "timestamp", "id", "y_hat")
              .join(rows, ["timestamp", "id"]).groupBy("run_id", "timestamp")
              .agg(*[F.sum(of(v, "y_hat")).alias(f"sum_{c}") for c, v in classes.items()]))
    run = Window.partitionBy("run_id")
    grid = (with_runs(periods, run_ids(runs)).join(called, ["run_id", "timestamp"], "left")
            .withColumns({f"f_{c}": F.coalesce(F.col(f"sum_{c}"), F.lit(0.0)) / F.col(f"n_{c}")
                          for c in classes})
            .withColumns({f"mean_{c}": F.sum(F.col("weight") * F.col(f"y_{c}")).over(run)
                          / F.sum("weight").over(run) for c in classes}))
    scored = grid.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("periods"),
        *[weighted_r_squared(f"y_{c}", f"f_{c}", "weight", f"mean_{c}").alias(f"r2_{c}") for c in classes])
    mean = sum((F.col(f"r2_{c}") for c in classes), F.lit(0.0)) / len(classes)
    return (runs.select("run_id").distinct().join(scored, "run_id", "left")
            .select("run_id", F.coalesce("periods", F.lit(0)).alias("periods"),
                    *[f"r2_{c}" for c in classes], signed_root(mean).alias("r_score")))


def reconcile(latest: DataFrame, panel: DataFrame, runs: DataFrame, first_period: int) -> DataFrame:
    """Per run and period, what became of the entities that it had to forecast.

    Runs are expected to answer for every entity of ``panel`` in all periods from
    ``first_period`` on; other periods show up where a run submitted anything.
    ``expected`` = ``answered`` + ``empty`` (null forecast) + ``missing``; ``stray``
    forecasts name an entity that the panel lacks in that period.
    """
    keys = ["run_id", "timestamp"]
    entities = panel.select("timestamp", "id", F.lit(True).alias("known"))
    sizes = panel.groupBy("timestamp").agg(F.count(F.lit(1)).alias("expected"))
    known, answer = F.col("known").isNotNull(), F.col("y_hat").isNotNull()
    found = (latest.join(entities, ["timestamp", "id"], "left").groupBy(*keys).agg(
        F.count_if(known & answer).alias("answered"), F.count_if(known & ~answer).alias("empty"),
        F.count_if(~known).alias("stray"), F.count_if(F.col("versions") > 1).alias("resubmitted")))
    due = with_runs(sizes.where(F.col("timestamp") >= first_period).select("timestamp"), run_ids(runs))
    counts = (due.join(found, keys, "full").join(sizes, "timestamp", "left")
              .fillna(0, ["expected", "answered", "empty", "stray", "resubmitted"])
              .withColumn("missing", F.expr("expected - answered - empty")))
    return counts.select(*keys, "expected", "answered", "empty", "missing", "stray", "resubmitted",
                         F.expr("empty + missing + stray = 0").alias("complete"))


def aligned_ledger(latest: DataFrame, truth: DataFrame, ids: Sequence) -> DataFrame:
    """Every run's ledger row by row: y_hat is the run's forecast or 0."""
    rows = with_runs(truth.select("timestamp", "id", "y"), ids)
    sub = latest.where(F.col("y_hat").isNotNull()).select("run_id", "timestamp", "id",
                                                           F.col("y_hat").alias("_f"))
    return (rows.join(sub, ["run_id", "timestamp", "id"], "left")
            .select("run_id", "timestamp", "id", "y",
                    F.coalesce(F.col("_f"), F.lit(0.0)).alias("y_hat"),
                    F.col("_f").isNotNull().alias("submitted")))


def first_periods(scores: DataFrame, k: int = 15) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy("timestamp")
    return (scores.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("run_id", "position", "timestamp", "n", "r_score"))


def leaderboard(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs ranked by pooled score; equal scores share a rank."""
    w = Window.orderBy(F.desc_nulls_last("r_score"))
    return (runs.select("run_id", "name", "kind").join(summary, "run_id", "left")
            .select("run_id", "name", "kind", "r_score", "correlation",
                    F.rank().over(w).cast("int").alias("rank")))
