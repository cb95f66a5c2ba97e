"""End-to-end forecasts never read the realised returns of the test half."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows
from factorframe.operators import elastic_net as en
from factorframe.operators.forecasting import ENSEMBLE, SEGMENTED, ForecastBundle
from factorframe.plans import pipeline_jobs
from factorframe.plans.context import PanelContext
from factorframe.schema import PANEL_SCHEMA
from factorframe.streaming.jobs import forecast_stream


def _with_scrambled_test_returns(spark, sf_dir: str) -> str:
    """A copy of the panel whose test-half y is replaced (made up for the test)."""
    cut = PanelContext(spark, sf_dir).split.cut
    root = tempfile.mkdtemp(prefix="run-")
    panel = spark.read.schema(PANEL_SCHEMA).parquet(f"{sf_dir}/panel.parquet")
    changed = panel.withColumn(
        "y", F.when(F.col("timestamp") >= cut, -F.col("y") * 3 + F.lit(0.01).cast("float"))
        .otherwise(F.col("y")).cast("float"))
    changed.write.parquet(f"{root}/panel.parquet")
    return root


def test_segmented_forecast_ignores_test_returns(spark, sf_dir):
    other = _with_scrambled_test_returns(spark, sf_dir)
    a = pipeline_jobs.segmented_factor_forecast(spark, sf_dir).select("timestamp", "id", "y_hat")
    b = pipeline_jobs.segmented_factor_forecast(spark, other).select("timestamp", "id", "y_hat")
    assert_same_rows(b, a.toPandas(), rel=1e-12, abs_tol=1e-15)


def test_class_ensemble_forecast_ignores_test_returns(spark, sf_dir):
    other = _with_scrambled_test_returns(spark, sf_dir)
    a = pipeline_jobs.class_ensemble_forecast(spark, sf_dir).select("timestamp", "id", "y_hat")
    b = pipeline_jobs.class_ensemble_forecast(spark, other).select("timestamp", "id", "y_hat")
    assert_same_rows(b, a.toPandas(), rel=1e-12, abs_tol=1e-15)


def test_saved_forecasters_forecast_as_in_memory(spark, sf_dir, monkeypatch):
    """From saved tables: both kinds, a single period, and a stream that is stopped once."""
    ctx, path = PanelContext(spark, sf_dir), tempfile.mkdtemp(prefix="run-")
    fitted = pipeline_jobs.fit_bundle(ctx)
    fitted.save(path)
    first = ForecastBundle.load(spark, path)
    assert {r["stage"] for r in first.terms.select("stage").distinct().collect()} == {
        "market", "beta", "dispersion", "volatility", "alpha", "stack"}
    monkeypatch.setattr(en, "fit_cv", None)  # nothing is fitted from here on
    memory = {}
    for kind, factors in ((SEGMENTED, pipeline_jobs.A), (ENSEMBLE, pipeline_jobs.B)):
        rows = ctx.test(factors, with_target=False)
        memory[kind] = fitted.forecast(rows, kind).toPandas()
        assert memory[kind].y_hat.notna().mean() > 0.5  # short panel: one class has no model
        assert_same_rows(first.forecast(rows, kind), memory[kind], rel=0, abs_tol=1e-17)
        period = ctx.split.cut + 2
        assert_same_rows(first.forecast(rows.where(F.col("timestamp") == period), kind),
                         memory[kind][memory[kind].timestamp == period], rel=1e-9, abs_tol=1e-15)

    folder, base = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")

    def arrive(period: int) -> None:
        ctx.raw.where(F.col("timestamp") == period).coalesce(1).write.mode("append").parquet(folder)

    cut = ctx.split.cut
    for period in (cut - 1, cut):
        arrive(period)
    forecast_stream(spark, first, cut, folder, base, max_files_per_trigger=1)
    arrive(cut + 1)
    streamed = forecast_stream(spark, first, cut, folder, base, max_files_per_trigger=1)
    expected = memory[SEGMENTED][memory[SEGMENTED].timestamp <= cut + 1]
    assert_same_rows(streamed, expected, rel=1e-9, abs_tol=1e-15)

    fitted.terms = fitted.terms.where("stage = 'alpha'")
    fitted.save(path)  # replaces what load finds
    assert ForecastBundle.load(spark, path).terms.select("stage").distinct().count() == 1


def test_fitted_forecasts_are_scored_by_period_and_as_a_whole(spark, sf_dir):
    scores = pipeline_jobs.fitted_forecast_score(spark, sf_dir).toPandas()
    context = PanelContext(spark, sf_dir)
    truth = context.test([]).where("y is not null").groupBy("timestamp").count().toPandas()
    sizes = dict(zip(truth["timestamp"], truth["count"]))
    for kind in ("segmented_factor", "class_ensemble"):
        rows = scores[scores.kind == kind]
        assert dict(zip(rows.timestamp, rows.n)) == sizes
        assert rows.pooled_r_score.nunique() == 1 and rows.r_score.between(-1, 1).all()
