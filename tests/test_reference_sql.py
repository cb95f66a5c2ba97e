"""Each job with a reference SQL text returns the same rows as DuckDB running
that text over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck_for
from factorframe.plans import model_jobs as mj
from factorframe.plans import normalize_jobs as nj
from factorframe.plans import risk_jobs as rj
from factorframe.plans import score_jobs as sj
from factorframe.plans import panel_jobs as pj

CASES = [
    ("segment_assign", pj.segment_assign, pj.SEGMENT_ASSIGN_SQL),
    ("class_label", pj.class_label, pj.CLASS_LABEL_SQL),
    ("class_returns", pj.class_returns, pj.CLASS_RETURNS_SQL),
    ("class_pivot", pj.class_pivot, pj.CLASS_PIVOT_SQL),
    ("class_correlation", pj.class_correlation, pj.CLASS_CORRELATION_SQL),
    ("equity_curve", pj.equity_curve, pj.EQUITY_CURVE_SQL),
    ("panel_profile", pj.panel_profile, pj.PANEL_PROFILE_SQL),
    ("factor_coverage", pj.factor_coverage, pj.FACTOR_COVERAGE_SQL),
    ("factor_select", pj.factor_select, pj.FACTOR_SELECT_SQL),
    ("time_split", pj.time_split, pj.TIME_SPLIT_SQL),
    ("factor_stack", pj.factor_stack, pj.FACTOR_STACK_SQL),
    ("factor_screen", pj.factor_screen, pj.FACTOR_SCREEN_SQL),
    ("factor_drift", pj.factor_drift, pj.FACTOR_DRIFT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_job_matches_sql(request, spark, name, job, sql, folder):
    root = request.getfixturevalue(folder)
    expected = duck_for(root).execute(sql).df()
    assert_same_rows(job(spark, root), expected)


NORMALIZE_CASES = [
    ("group_median", nj.group_median, nj.GROUP_MEDIAN_SQL),
    ("impute_group_median", nj.impute_group_median, nj.IMPUTE_GROUP_MEDIAN_SQL),
    ("percentile_bucket", nj.percentile_bucket, nj.PERCENTILE_BUCKET_SQL),
    ("rank_gaussianize", nj.rank_gaussianize, nj.RANK_GAUSSIANIZE_SQL),
    ("bucket_ranges", nj.bucket_ranges, nj.BUCKET_RANGES_SQL),
    ("bucket_lookup", nj.bucket_lookup, nj.BUCKET_LOOKUP_SQL),
    ("period_mean", nj.period_mean, nj.PERIOD_MEAN_SQL),
    ("period_std", nj.period_std, nj.PERIOD_STD_SQL),
    ("cross_section_zscore", nj.cross_section_zscore, nj.CROSS_SECTION_ZSCORE_SQL),
    ("square_features", nj.square_features, nj.SQUARE_FEATURES_SQL),
    ("impute_constant", nj.impute_constant, nj.IMPUTE_CONSTANT_SQL),
    ("normalize_panel", nj.normalize_panel, nj.NORMALIZE_PANEL_SQL),
    ("score_prepare", nj.score_prepare, nj.SCORE_PREPARE_SQL),
    ("bundle_roundtrip", nj.bundle_roundtrip, nj.BUNDLE_ROUNDTRIP_SQL),
    ("class_ensemble_prepare", nj.class_ensemble_prepare, nj.CLASS_ENSEMBLE_PREPARE_SQL),
]


@pytest.mark.parametrize("name,job,sql", NORMALIZE_CASES, ids=[c[0] for c in NORMALIZE_CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_normalize_job_matches_sql(request, spark, name, job, sql, folder):
    root = request.getfixturevalue(folder)
    expected = duck_for(root).execute(sql).df()
    assert_same_rows(job(spark, root), expected)


SCORE_CASES = [
    ("entity_cumsum", rj.entity_cumsum, rj.ENTITY_CUMSUM_SQL),
    ("entity_shift", rj.entity_shift, rj.ENTITY_SHIFT_SQL),
    ("forward_zero_beta", rj.forward_zero_beta, rj.FORWARD_ZERO_BETA_SQL),
    ("forward_ols_beta", rj.forward_ols_beta, rj.FORWARD_OLS_BETA_SQL),
    ("residual_alpha", rj.residual_alpha, rj.RESIDUAL_ALPHA_SQL),
    ("period_dispersion", rj.period_dispersion, rj.PERIOD_DISPERSION_SQL),
    ("relative_deviation", rj.relative_deviation, rj.RELATIVE_DEVIATION_SQL),
    ("risk_decomposition", rj.risk_decomposition, rj.RISK_DECOMPOSITION_SQL),
    ("period_attach", rj.period_attach, rj.PERIOD_ATTACH_SQL),
    ("forecast_ledger_upsert", sj.forecast_ledger_upsert, sj.FORECAST_LEDGER_UPSERT_SQL),
    ("forecast_align", sj.forecast_align, sj.FORECAST_ALIGN_SQL),
    ("r_score", sj.r_score, sj.R_SCORE_SQL),
    ("pearson", sj.pearson, sj.PEARSON_SQL),
    ("score_by_period", sj.score_by_period, sj.SCORE_BY_PERIOD_SQL),
    ("backtest_summary", sj.backtest_summary, sj.BACKTEST_SUMMARY_SQL),
    ("first_period_scores", sj.first_period_scores, sj.FIRST_PERIOD_SCORES_SQL),
    ("run_leaderboard", sj.run_leaderboard, sj.RUN_LEADERBOARD_SQL),
    ("score_export", sj.score_export, sj.SCORE_EXPORT_SQL),
    ("class_return_score", sj.class_return_score, sj.CLASS_RETURN_SCORE_SQL),
    ("forecast_reconcile", sj.forecast_reconcile, sj.FORECAST_RECONCILE_SQL),
    ("forecast_portfolio", sj.forecast_portfolio, sj.FORECAST_PORTFOLIO_SQL),
    ("run_blend_forecast", sj.run_blend_forecast, sj.RUN_BLEND_FORECAST_SQL),
    ("center_forecast", sj.center_forecast, sj.CENTER_FORECAST_SQL),
    ("winsorize_mad", sj.winsorize_mad, sj.WINSORIZE_MAD_SQL),
    ("backtest", sj.backtest, sj.BACKTEST_SQL),
    ("constant_forecast_backtest", sj.constant_forecast_backtest, sj.CONSTANT_FORECAST_BACKTEST_SQL),
    ("time_block_folds", mj.time_block_folds, mj.TIME_BLOCK_FOLDS_SQL),
    ("coefficient_report", mj.coefficient_report, mj.COEFFICIENT_REPORT_SQL),
    ("linear_predict", mj.linear_predict, mj.LINEAR_PREDICT_SQL),
]


@pytest.mark.parametrize("name,job,sql", SCORE_CASES, ids=[c[0] for c in SCORE_CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_risk_and_score_job_matches_sql(request, spark, name, job, sql, folder):
    root = request.getfixturevalue(folder)
    expected = duck_for(root).execute(sql).df()
    assert_same_rows(job(spark, root), expected)
