"""Both forecasters as Spark ML estimators, to use alone or as stages of a ``Pipeline``.

    model = PanelForecaster(kind="class_ensemble").fit(history)
    model.write().save("/shared/models/ensemble")
    PanelForecasterModel.load("/shared/models/ensemble").transform(new_periods)
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame

from factorframe.operators.forecasting import ENSEMBLE, SEGMENTED, ForecastBundle
from factorframe.plans.context import TrainingRows
from factorframe.plans.model_jobs import SegmentedFactorModel
from factorframe.plans.pipeline_jobs import ClassEnsembleModel, fitted_bundle
from factorframe.schema import ENSEMBLE_FACTORS, KEYS, SEGMENTED_FACTORS
from factorframe.sources.panel import clean_panel

FACTORS_OF = {SEGMENTED: SEGMENTED_FACTORS, ENSEMBLE: ENSEMBLE_FACTORS}


def _known_kind(value: str) -> str:
    if value not in FACTORS_OF:
        raise TypeError(f"kind must be one of {', '.join(FACTORS_OF)}, not {value!r}")
    return value


class _ForecasterParams(HasPredictionCol):
    """Parameters that the estimator hands on to its model."""

    kind = Param(Params._dummy(), "kind", f"the forecaster: {SEGMENTED} or {ENSEMBLE}", _known_kind)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(kind=SEGMENTED, predictionCol="y_hat")

    def getKind(self) -> str:
        return self.getOrDefault(self.kind)


class PanelForecaster(Estimator, _ForecasterParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a forecaster on a panel: ``timestamp``, ``id``, ``y`` and the kind's factors.

    All rows are for training.  NaN counts as missing, repeated rows count once, and rows
    without a key are left out.  A panel without any other row is an error.
    """

    @keyword_only
    def __init__(self, *, kind: str = SEGMENTED, predictionCol: str = "y_hat"):
        super().__init__()
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, kind: str = SEGMENTED, predictionCol: str = "y_hat") -> PanelForecaster:
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PanelForecasterModel:
        rows = TrainingRows(dataset, FACTORS_OF[self.getKind()])
        fitted = ({"segmented": SegmentedFactorModel(rows)} if self.getKind() == SEGMENTED
                  else {"ensemble": ClassEnsembleModel(rows)})
        return self._copyValues(PanelForecasterModel(
            fitted_bundle(rows.spark, **fitted, forecast_only=True)))


class PanelForecasterModel(Model, _ForecasterParams, MLReadable, MLWritable):
    """A fitted forecaster.  ``transform`` adds the forecast to rows of whole periods, whose
    other columns stay as they are; returns are not needed.

    Forecasts are relative to the other rows of their period.  Repeated rows share one
    forecast.  Rows without a key, and rows that no model is for, get null.
    """

    def __init__(self, bundle: ForecastBundle | None = None):
        super().__init__()
        self.bundle = bundle

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = clean_panel(dataset, FACTORS_OF[self.getKind()], with_target=False, copies_only=False)
        found = self.bundle.forecast(rows, self.getKind())
        return dataset.join(found.withColumnRenamed("y_hat", self.getPredictionCol()), KEYS, "left").select(
            *dataset.columns, self.getPredictionCol())

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader[PanelForecasterModel]:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: PanelForecasterModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)  # fails if there is one
        self.model.bundle.save(f"{path}/bundle")


class _ModelReader(MLReader):
    def load(self, path: str) -> PanelForecasterModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = PanelForecasterModel(ForecastBundle.load(self.sparkSession, f"{path}/bundle"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
