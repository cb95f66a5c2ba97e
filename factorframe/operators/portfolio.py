"""Using forecasts: blending those of several runs, and trading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.stats import is_constant
from factorframe.operators.normalize import small_table
from factorframe.operators.scoring import with_runs
from factorframe.session import cut_lineage

RUN_PERIOD = ["run_id", "timestamp"]


def numbered_periods(rows: DataFrame) -> DataFrame:
    """The distinct periods with their ``position`` from 0.  The calendar bounds their number."""
    return rows.select("timestamp").distinct().withColumn(
        "position", F.row_number().over(Window.orderBy("timestamp")) - 1)


def trade(pairs: DataFrame, periods: DataFrame, runs: list) -> DataFrame:
    """Long-short portfolios of each run's forecasts, period by period.

    ``pairs`` has a row per run and forecast with ``y_hat`` and the return ``y``.  A
    row's weight is its forecast's distance from the period's mean, scaled so that
    all absolute weights add up to 1.  Turnover compares weights with those of the
    period before in ``periods``; the equity curve is not compounded.
    """
    pairs = cut_lineage(pairs, "positions")
    means = pairs.groupBy(*RUN_PERIOD).agg(
        F.avg("y_hat").alias("mean"), is_constant(F.col("y_hat")).alias("flat"))
    away = pairs.join(small_table(means), RUN_PERIOD).withColumn(
        "away", F.when(F.col("flat"), 0.0).otherwise(F.col("y_hat") - F.col("mean")))
    totals = away.groupBy(*RUN_PERIOD).agg(F.sum(F.abs("away")).alias("total"))
    weighted = cut_lineage(away.join(small_table(totals), RUN_PERIOD).join(small_table(periods), "timestamp").select(
        *RUN_PERIOD, "position", "id", "y",
        F.when(F.col("total") > 0, F.col("away") / F.col("total")).otherwise(0.0).alias("w")), "weights")
    returns = weighted.groupBy("run_id", "position").agg(
        F.count(F.lit(1)).alias("positions"), F.sum(F.col("w") * F.col("y")).alias("return"))
    # A weight is taken on in its own period and given up in the next.
    steps = F.inline(F.array(F.struct(F.col("position").alias("at"), F.col("w").alias("change")),
                             F.struct((F.col("position") + 1).alias("at"), (-F.col("w")).alias("change"))))
    changes = (weighted.select("run_id", "id", steps).groupBy("run_id", "id", "at").agg(F.sum("change").alias("change"))
               .groupBy("run_id", F.col("at").alias("position")).agg(F.sum(F.abs("change")).alias("turnover")))
    so_far = Window.partitionBy("run_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    key = ["run_id", "position"]
    return (with_runs(periods, runs).join(returns, key, "left").join(changes, key, "left")
            .fillna(0, ["positions", "return", "turnover"])
            .withColumn("equity", F.sum("return").over(so_far))
            .select(*RUN_PERIOD, "positions", F.col("return").alias("period_return"), "turnover", "equity",
                    (F.greatest(F.lit(0.0), F.max("equity").over(so_far)) - F.col("equity")).alias("drawdown")))


def blend_runs(forecasts: DataFrame, rows: DataFrame) -> DataFrame:
    """One forecast per row from those of all runs, each weighted by the inverse of its
    mean squared error in all earlier periods.

    Runs without such an error are left out.  Runs that made no error at all, if
    there are any, are averaged alone.  ``rows`` has ``y``, which only later periods see.
    """
    forecasts = cut_lineage(forecasts.where("y_hat is not null").select("run_id", "timestamp", "id", "y_hat")
                            .join(rows.select("timestamp", "id", "y"), ["timestamp", "id"]), "forecasts")
    errors = forecasts.where("y is not null").groupBy(*RUN_PERIOD).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("y") - F.col("y_hat")) ** 2).alias("sse"))
    before = Window.partitionBy("run_id").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    known = (forecasts.select(*RUN_PERIOD).distinct().join(errors, RUN_PERIOD, "left")
             .select(*RUN_PERIOD, F.try_divide(F.sum("sse").over(before), F.sum("n").over(before)).alias("error"))
             .where("error is not null"))
    share, exact = 1 / F.col("error"), F.col("error") == 0
    blended = forecasts.join(small_table(known), RUN_PERIOD).groupBy("timestamp", "id").agg(
        F.count_if(exact).alias("exact"), F.avg(F.when(exact, F.col("y_hat"))).alias("mean"),
        F.count(F.lit(1)).alias("all"), F.sum(F.when(~exact, F.col("y_hat") * share)).alias("weighted"),
        F.sum(F.when(~exact, share)).alias("weights"))
    some = F.col("exact") > 0
    return rows.select("timestamp", "id", "y").join(blended, ["timestamp", "id"], "left").select(
        "timestamp", "id", "y",
        F.coalesce(F.when(some, F.col("exact")).otherwise(F.col("all")), F.lit(0)).cast("int").alias("runs"),
        F.when(some, F.col("mean")).otherwise(F.col("weighted") / F.col("weights")).alias("y_hat"))
