"""Forecasters as Spark ML estimators: fit on one panel, transform another, save and load."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from factorframe.plans import pipeline_jobs
from factorframe.plans.context import PanelContext
from factorframe.plans.estimators import PanelForecaster, PanelForecasterModel


def forecasts(rows, column):
    frame = rows.where("id is not null").select("timestamp", "id", column).distinct().toPandas()
    assert not frame.duplicated(["timestamp", "id"]).any()
    return frame.set_index(["timestamp", "id"])[column].sort_index()


@pytest.mark.parametrize("kind, job", [
    ("segmented_factor", pipeline_jobs.segmented_factor_forecast),
    ("class_ensemble", pipeline_jobs.class_ensemble_forecast)])
def test_fit_transform_save_and_load(spark, sf_dir, tmp_path, kind, job):
    ctx = PanelContext(spark, sf_dir)
    history, new = ctx.split.train(ctx.raw), ctx.split.test(ctx.raw).drop("y")
    new = new.union(new.limit(1).withColumn("id", F.lit(None).cast("long")))
    model = PanelForecaster(kind=kind, predictionCol="forecast").fit(history)
    found = model.transform(new)
    assert found.columns == [*new.columns, "forecast"]
    assert found.count() == new.count()
    assert found.where("id is null and forecast is null").count() == 1

    values, expected = forecasts(found, "forecast"), forecasts(job(spark, sf_dir), "y_hat")
    assert values.index.equals(expected.index) and values.notna().mean() > 0.5
    np.testing.assert_allclose(values, expected, rtol=1e-6, atol=1e-12)

    model.write().save(str(tmp_path / "model"))
    restored = PanelForecasterModel.load(str(tmp_path / "model"))
    assert (restored.uid, restored.getKind(), restored.getPredictionCol()) == (model.uid, kind, "forecast")
    np.testing.assert_allclose(forecasts(restored.transform(new), "forecast"), values, rtol=1e-9, atol=1e-15)
    with pytest.raises(Exception, match="(?i)already exists"):
        model.write().save(str(tmp_path / "model"))


def test_stage_of_a_pipeline(spark, sf_dir, tmp_path):
    ctx = PanelContext(spark, sf_dir)
    known = SQLTransformer(statement="SELECT * FROM __THIS__ WHERE technical_22 IS NOT NULL")
    fitted = Pipeline(stages=[known, PanelForecaster(kind="class_ensemble")]).fit(ctx.split.train(ctx.raw))
    fitted.write().save(str(tmp_path / "pipeline"))
    restored = PipelineModel.load(str(tmp_path / "pipeline"))
    new = ctx.split.test(ctx.raw)
    np.testing.assert_allclose(forecasts(restored.transform(new), "y_hat"), forecasts(fitted.transform(new), "y_hat"))


def test_unknown_kind_and_no_rows(spark, sf_dir):
    with pytest.raises(TypeError, match="kind must be one of"):
        PanelForecaster(kind="oracle")
    with pytest.raises(ValueError, match="no training rows"):
        PanelForecaster().fit(PanelContext(spark, sf_dir).raw.limit(0))
