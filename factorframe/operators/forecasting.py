"""Forecasts from stored models.

A model is a set of terms: rows of ``run_id``, ``stage``, ``segment``, ``term`` and
``weight``.  All runs' models of a stage are applied together, as matrices on Arrow
batches, so a hundred runs cost one pass over the rows.  Fitted forecasters and
those read from a table go through the same code and forecast alike.

A prediction is the intercept plus the weighted features.  A row that lacks one of
the model's features, or has no model, gets no forecast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators import normalize as nz
from factorframe.operators import postprocess
from factorframe.operators.classes import POOLED
from factorframe.schema import (CLASS_PRIMARY, CLASS_VALUES, ENSEMBLE_FACTORS, INTERCEPT, KEYS,
                                SEGMENTED_FACTORS, squared_name)
from factorframe.session import cut_lineage
from factorframe.sources.versions import new_version, publish, published

SEGMENTED, ENSEMBLE = "segmented_factor", "class_ensemble"
TERMS = "run_id long, stage string, segment double, term string, weight double"
A, B = SEGMENTED_FACTORS, ENSEMBLE_FACTORS
CLASS_NAMES = {value: f"{value:g}" for value in CLASS_VALUES}


class StoredModels:
    """The linear models of some runs."""

    def __init__(self, terms: DataFrame):
        rows = terms.select("run_id", "stage", "segment", "term", "weight").distinct().limit(
            nz.MAX_LOOKUP_ROWS + 1).collect()
        if len(rows) > nz.MAX_LOOKUP_ROWS:
            raise ValueError("too many stored terms")
        self.runs = sorted({row["run_id"] for row in rows})
        self.weights: dict[tuple, dict[str, float]] = {}
        for run, stage, segment, term, weight in rows:
            self.weights.setdefault((stage, segment, run), {})[term] = weight

    def predict(self, stage: str, features: Sequence[str | Column], names: Sequence[str],
                segment: Column | None = None) -> Column:
        """One prediction per run, as an array in the order of ``runs``.  ``names`` are the
        terms that the features answer to; other terms add nothing.  Without a
        ``segment``, rows belong to the pooled model."""
        names, count = list(names), len(self.runs)
        models = []
        for (of, value, run), terms in self.weights.items():
            used = [at for at, name in enumerate(names) if name in terms]
            if of == stage and (value is None) == (segment is None):
                models.append((value, self.runs.index(run), terms.get(INTERCEPT, 0.0), used,
                               np.array([terms[names[at]] for at in used])))

        @F.arrow_udf("array<double>")
        def apply(values: pa.Array, segments: pa.Array) -> pa.Array:
            matrix = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
            of_row = segments.to_numpy(zero_copy_only=False)
            found = np.full((len(values), count), np.nan)
            for value, run, intercept, used, weights in models:
                rows = slice(None) if value is None else np.flatnonzero(of_row == value)
                found[rows, run] = intercept + matrix[rows][:, used] @ weights
            return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * count, pa.int32()),
                                            pa.array(found.ravel(), from_pandas=True))

        return apply(F.array(*features), F.lit(0.0) if segment is None else segment.cast("double"))

    def weight(self, stage: str, segment: Column, term: str) -> Column:
        """One term's weight per run, by the row's segment (null is one, too)."""
        def of(value: float | None) -> Column:
            return F.array(*[F.lit(self.weights.get((stage, value, run), {}).get(term)).cast("double")
                             for run in self.runs])

        found = F.when(segment.isNull(), of(None))
        for value in CLASS_VALUES:
            found = found.when(segment == value, of(value))
        return found

    def by_run(self, rows: DataFrame, forecasts: Column) -> DataFrame:
        """One row per run from arrays of one forecast per run."""
        runs = F.array(*[F.lit(run).cast("long") for run in self.runs])
        return (rows.select(*KEYS, F.explode(F.arrays_zip(runs.alias("run_id"), forecasts.alias("y_hat")))
                            .alias("of")).select("of.run_id", *KEYS, "of.y_hat"))


def _product(*arrays: str | Column) -> Column:
    first, *others = [F.col(a) if isinstance(a, str) else a for a in arrays]
    for other in others:
        first = F.zip_with(first, other, lambda a, b: a * b)
    return first


def _means(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.groupBy("timestamp").agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in columns])


def segmented_forecasts(rows: DataFrame, medians: DataFrame, ranges: nz.RangeLookup,
                        models: StoredModels) -> DataFrame:
    """``run_id``, ``timestamp``, ``id`` and ``y_hat`` of the segmented factor model for
    whole periods: predicted dispersion × relative volatility × relative alpha,
    clipped and centred within each period."""
    sign = F.signum(CLASS_PRIMARY) / 2  # the segments' class values
    scores = cut_lineage(nz.gaussianize(
        nz.impute_medians(rows, medians, A).withColumn("sign", sign), ranges, A), "test-scores")
    periods = _means(scores, A).select("timestamp", models.predict("dispersion", A, A).alias("dispersion"))
    scaled = nz.add_squares(nz.scale_cross_sections(scores, A), A)
    both = [*A, *map(squared_name, A)]
    predicted = scaled.select(*KEYS, models.predict("volatility", both, both, F.col("sign")).alias("volatility"),
                              models.predict("alpha", A, A).alias("alpha"))
    found = models.by_run(predicted.join(nz.small_table(periods), "timestamp"),
                          _product("dispersion", "volatility", "alpha"))
    period = ["run_id", "timestamp"]
    return postprocess.center_forecast(postprocess.winsorize_mad(found, "y_hat", period), "y_hat", period)


def ensemble_forecasts(rows: DataFrame, ranges: nz.RangeLookup, models: StoredModels) -> DataFrame:
    """``run_id``, ``timestamp``, ``id`` and ``y_hat`` of the class ensemble for whole
    periods: the pooled chain's forecast and that of the row's class, blended by the
    class's stack weights.  The class column is 0 within a class."""
    own = F.when(F.col(CLASS_PRIMARY).isin(CLASS_VALUES), F.col(CLASS_PRIMARY))
    name = F.coalesce(*[F.when(own == value, F.lit(text)) for value, text in CLASS_NAMES.items()])
    names = [f"own_{f}" for f in B]
    scores = rows.select(*KEYS, own.alias("class"), ranges.buckets(B, F.lit(POOLED)).alias("pooled_buckets"),
                         ranges.buckets(B, name).alias("own_buckets"))
    scores = cut_lineage(scores.select(
        *KEYS, "class", *[nz.score_of_bucket(F.get("pooled_buckets", F.lit(n))).alias(f) for n, f in enumerate(B)],
        *[F.lit(0.0).alias(c) if f == CLASS_PRIMARY else nz.score_of_bucket(F.get("own_buckets", F.lit(n))).alias(c)
          for n, (f, c) in enumerate(zip(B, names))]), "ensemble-scores")
    pooled = _means(scores, B).select("timestamp", models.predict("dispersion", B, B).alias("pooled_dispersion"))
    of_class = scores.where("class is not null").groupBy("timestamp", "class").agg(
        *[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in names])
    of_class = of_class.select("timestamp", "class", models.predict(
        "dispersion", names, B, F.col("class")).alias("class_dispersion"))
    filled = scores.fillna(0.0, subset=[*B, *names])
    predicted = filled.select(*KEYS, "class", *[
        models.predict(stage, columns, B, segment).alias(f"{kind}_{stage}")
        for kind, columns, segment in (("pooled", B, None), ("class", names, F.col("class")))
        for stage in ("volatility", "alpha")])
    joined = (predicted.join(nz.small_table(pooled), "timestamp")
              .join(nz.small_table(of_class), ["timestamp", "class"], "left"))
    share = {kind: _product(models.weight("stack", F.col("class"), kind), f"{kind}_dispersion",
                            f"{kind}_volatility", f"{kind}_alpha") for kind in ("pooled", "class")}
    blended = F.when(F.col("class").isNull(), share["pooled"]).otherwise(
        F.zip_with(share["pooled"], share["class"], lambda a, b: a + b))
    return models.by_run(joined, blended)


@dataclass
class ForecastBundle:
    """All that both forecasters need to score new periods: class-pair medians, value
    ranges per segment (null for the segmented model's own) and every model's terms
    with their penalties.  ``run_id`` numbers the two kinds."""

    medians: DataFrame
    ranges: DataFrame
    terms: DataFrame

    KINDS = (SEGMENTED, ENSEMBLE)
    TABLES = ("medians", "ranges", "terms")

    def save(self, path: str) -> str:
        """Write the bundle and make it the one that ``load`` finds.  Returns its version."""
        spark, version = self.terms.sparkSession, new_version()
        for name in self.TABLES:
            getattr(self, name).write.parquet(f"{path}/{version}/{name}")
        publish(spark, path, version)
        return version

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: str | None = None) -> ForecastBundle:
        """The latest bundle saved at ``path``, or a certain version."""
        version = version or published(spark, path)
        if version is None:
            raise FileNotFoundError(f"no forecast bundle at {path}")
        return cls(*[spark.read.parquet(f"{path}/{version}/{name}") for name in cls.TABLES])

    def forecast(self, rows: DataFrame, kind: str) -> DataFrame:
        """``timestamp``, ``id`` and ``y_hat`` for clean rows of whole periods."""
        models = StoredModels(self.terms.where(F.col("run_id") == self.KINDS.index(kind)))
        if kind == SEGMENTED:
            ranges = nz.RangeLookup.from_table(self.ranges.where("segment is null"), ["factor"])
            found = segmented_forecasts(rows, nz.collected(self.medians), ranges, models)
        else:
            ranges = nz.RangeLookup.from_table(self.ranges.where("segment is not null"), ["segment", "factor"])
            found = ensemble_forecasts(rows, ranges, models)
        return found.select(*KEYS, "y_hat")
