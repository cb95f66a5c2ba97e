"""Forecasts from stored models, compared with the same steps written out row by row."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from factorframe.operators import normalize as nz
from factorframe.operators.forecasting import StoredModels, ensemble_forecasts
from factorframe.plans import normalize_jobs as nj
from factorframe.plans import pipeline_jobs
from factorframe.plans.context import PanelContext
from factorframe.schema import ENSEMBLE_FACTORS as B
from factorframe.schema import MODEL_TERMS_SCHEMA, SEGMENTED_FACTORS as A


@pytest.fixture(scope="module")
def stored(spark, sf_dir):
    frame = pipeline_jobs.stored_run_forecast(spark, sf_dir).toPandas()
    assert not frame.duplicated(["run_id", "timestamp", "id"]).any()
    return frame


def predict(terms: pd.DataFrame, features: dict[str, float]) -> float:
    if terms.empty:
        return math.nan
    weights = dict(zip(terms.term, terms.weight))
    return weights.get("(intercept)", 0.0) + sum(w * features[t] for t, w in weights.items() if t in features)


def clip_and_centre(period: pd.Series) -> pd.Series:
    reach = 3 * math.sqrt(math.pi / 2)
    period = period.clip(upper=period.median() + reach * (period - period.mean()).abs().mean())
    period = period.clip(lower=period.median() - reach * (period - period.mean()).abs().mean())
    return period - period.mean()


def test_segmented_runs(spark, sf_dir, stored):
    ctx = PanelContext(spark, sf_dir)
    kinds = ctx.tables.runs().toPandas().set_index("run_id").kind
    run = kinds[kinds == "segmented_factor"].index[1]
    terms = ctx.tables.model_terms().toPandas().drop_duplicates().query("run_id == @run")
    features = nj.score_prepare(spark, sf_dir).toPandas()
    wide = features.pivot(index=["timestamp", "id"], columns="factor", values="value")
    squares = features.pivot(index=["timestamp", "id"], columns="factor", values="zsq").add_suffix("_Sqr")
    rows = wide.join(squares).join(ctx.test(["technical_22"]).toPandas().set_index(["timestamp", "id"])
                                   .technical_22.rename("class"))

    train = ctx.train(A, with_target=False)
    medians = nz.collected(nz.group_medians(train, A))
    ranges = nz.RangeLookup.from_table(nz.fit_ranges(nz.impute_medians(train, medians, A), A), ["factor"])
    scores = nz.gaussianize(nz.impute_medians(ctx.test(A), medians, A), ranges, A).toPandas()
    means = scores.groupby("timestamp")[A].mean().fillna(0.0)

    of = {key: group for key, group in terms.groupby(["stage", terms.segment.fillna(9.0)])}
    none = terms.iloc[:0]
    expected = {}
    for (period, entity), row in rows.iterrows():
        sign = np.sign(row["class"]) / 2
        values = row.to_dict()
        expected[period, entity] = (
            predict(of["dispersion", 9.0], means.loc[period].to_dict())
            * predict(of.get(("volatility", sign), none), values)
            * predict(of["alpha", 9.0], {factor: values[factor] for factor in A}))
    expected = pd.Series(expected)
    expected = expected.groupby(level=0, group_keys=False).apply(clip_and_centre)
    found = stored[stored.run_id == run].set_index(["timestamp", "id"]).y_hat.reindex(expected.index)
    np.testing.assert_allclose(found, expected, rtol=1e-7, atol=1e-13)
    assert found.notna().mean() > 0.5


def test_ensemble_runs(spark, sf_dir, stored):
    ctx = PanelContext(spark, sf_dir)
    kinds = ctx.tables.runs().toPandas().set_index("run_id").kind
    run = kinds[kinds == "class_ensemble"].index[0]
    terms = ctx.tables.model_terms().toPandas().drop_duplicates().query("run_id == @run")
    test = ctx.test(B).toPandas()
    ranges = nz.fit_ranges(nj.with_class_segments(ctx.train(B)), B, segment="segment").toPandas()

    def scored(rows: pd.DataFrame, segment: str) -> pd.DataFrame:
        out = pd.DataFrame(index=rows.index)
        for factor in B:
            known = ranges[(ranges.segment == segment) & (ranges.factor == factor)]
            out[factor] = [next((z for lo, hi, z in zip(known.lo, known.hi, known.z) if lo <= x < hi), math.nan)
                           for x in rows[factor]]
        return out if segment == "pooled" else out.assign(technical_22=0.0)

    def chain(rows: pd.DataFrame, segment: str, value: float | None) -> pd.Series:
        own = terms[terms.segment.isna() if value is None else terms.segment == value]
        stage = {name: own[own.stage == name] for name in ("dispersion", "volatility", "alpha")}
        scores = scored(rows, segment)
        means = scores.groupby(rows.timestamp).mean().fillna(0.0)
        return pd.Series([predict(stage["dispersion"], means.loc[period].to_dict())
                          * predict(stage["volatility"], row) * predict(stage["alpha"], row)
                          for period, row in zip(rows.timestamp, scores.fillna(0.0).to_dict("records"))], rows.index)

    pooled, expected = chain(test, "pooled", None), pd.Series(math.nan, test.index)
    for value, name in ((-0.5, "-0.5"), (0.0, "0"), (0.5, "0.5")):
        rows = test[test.technical_22 == value]
        stack = terms[(terms.stage == "stack") & (terms.segment == value)].set_index("term").weight
        expected[rows.index] = stack["pooled"] * pooled[rows.index] + stack["class"] * chain(rows, name, value)
    found = stored[stored.run_id == run].set_index(["timestamp", "id"]).y_hat
    found = found.reindex(pd.MultiIndex.from_frame(test[["timestamp", "id"]]))
    np.testing.assert_allclose(found, expected, rtol=1e-7, atol=1e-13)

    # alone, a run gets the same forecasts as among others; without a stage it gets none
    ranges = pipeline_jobs.ClassEnsembleModel(ctx).lookup
    alone = ensemble_forecasts(ctx.test(B), ranges, StoredModels(ctx.tables.model_terms().where(f"run_id = {run}")))
    alone = alone.toPandas().set_index(["timestamp", "id"]).y_hat.reindex(found.index)
    np.testing.assert_allclose(alone, found, rtol=1e-10, atol=1e-17)
    partial = spark.createDataFrame([(1, "alpha", None, "(intercept)", 1.0)], MODEL_TERMS_SCHEMA)
    assert ensemble_forecasts(ctx.test(B), ranges, StoredModels(partial)).where("y_hat is not null").count() == 0
