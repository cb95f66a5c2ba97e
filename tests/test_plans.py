"""Physical plans keep the properties the jobs rely on at scale: the time
split and projections reach the Parquet scan, and scoring never pairs every
run with every row through a nested-loop or cartesian join."""

from __future__ import annotations

from factorframe.plans import score_jobs
from factorframe.plans.context import PanelContext
from factorframe.schema import SEGMENTED_FACTORS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_and_projection_reach_the_scan(spark, sf_dir):
    ctx = PanelContext(spark, sf_dir)
    plan = _plan(ctx.train(SEGMENTED_FACTORS))
    assert f"LessThan(timestamp,{ctx.split.cut})" in plan
    assert "derived_0" not in plan and "fundamental_1:" not in plan


def test_scoring_has_no_cartesian_join(spark, sf_dir):
    for job in (score_jobs.score_by_period, score_jobs.backtest_summary):
        plan = _plan(job(spark, sf_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
