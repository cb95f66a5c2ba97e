"""Stage models and the features that they are fitted on."""

from __future__ import annotations

from compare import assert_same_rows
from factorframe.operators import normalize as nz
from factorframe.plans import model_jobs, pipeline_jobs
from factorframe.plans import normalize_jobs as nj
from factorframe.plans.context import PanelContext


def test_scoring_steps_give_training_rows_their_training_features(spark, sf_dir):
    ctx = PanelContext(spark, sf_dir)
    medians = nz.collected(nz.group_medians(ctx.train(nj.A, with_target=False), nj.A))
    expected, lookup = nj.normalized_training(ctx, medians)
    columns = ["timestamp", "id", *nj.A]
    found = nj.prepare_scoring(ctx.train(nj.A), medians, lookup)
    assert_same_rows(found.select(*columns), expected.select(*columns).toPandas(), rel=1e-9, abs_tol=1e-12)


def test_every_sign_segment_has_a_beta_row(spark, sf_dir):
    """The short panel has no complete row of one class to fit a model on."""
    rows = model_jobs.beta_model(spark, sf_dir).toPandas()
    assert set(rows.segment) == {"neg", "zero", "pos"}
    alone = rows.groupby("segment").filter(lambda of: len(of) == 1)
    assert list(alone.term) == ["(intercept)"] * len(alone) and alone.weight.isna().all()
    assert len(alone) and len(rows) == 35 * (3 - len(alone)) + len(alone)


def test_ensemble_reports_agree(spark, sf_dir):
    terms = pipeline_jobs.class_ensemble_train(spark, sf_dir).toPandas()
    report = pipeline_jobs.class_ensemble_diagnostics(spark, sf_dir).toPandas().set_index(["segment", "stage"])
    assert len(report) == 21 and (report.n > 0).all()
    assert (terms[terms.stage == "stack"].weight >= 0).all()
    features = terms[terms.term != "(intercept)"]
    counts = features.assign(used=features.weight != 0).groupby(["segment", "stage"]).used.sum()
    assert (report.nonzero.dropna() == counts.reindex(report.nonzero.dropna().index)).all()
    assert set(features[features.term == "technical_22"].segment) == {"pooled"}
    rejected = report[report.nonzero == 0]  # their predictions are constant
    assert rejected.train_correlation.isna().all()
