"""Saved lookups read back without loss and score test rows identically."""

from __future__ import annotations

import tempfile

from compare import assert_same_rows
from factorframe.operators import normalize as nz
from factorframe.plans import normalize_jobs as nj
from factorframe.plans.context import PanelContext


def test_bundle_roundtrip_scores_identically(spark, sf_dir):
    ctx = PanelContext(spark, sf_dir)
    medians = nz.group_medians(ctx.train(nj.A, with_target=False), nj.A)
    ranges, lookup = nj.training_lookup(ctx)
    path = tempfile.mkdtemp(prefix="run-") + "/bundle"
    nj.write_bundle(medians, ranges, path)
    medians_back, ranges_back = nj.read_bundle(spark, path)
    assert_same_rows(ranges_back, ranges.toPandas(), rel=0, abs_tol=0)
    assert_same_rows(medians_back, medians.toPandas(), rel=0, abs_tol=0)
    lows = [r["lo"] for r in ranges_back.collect()]
    assert float("-inf") in lows
    back = nz.RangeLookup.from_table(ranges_back, ["factor"])
    from_memory = nj.prepare_scoring(ctx.test(nj.A), nz.collected(medians), lookup)
    from_storage = nj.prepare_scoring(ctx.test(nj.A), nz.collected(medians_back), back)
    cols = ["timestamp", "id"] + nj.A
    assert_same_rows(from_storage.select(*cols), from_memory.select(*cols).toPandas(), rel=0, abs_tol=0)


def test_approx_group_median_within_rank_bound(spark, sf_dir):
    from pyspark.sql import functions as F

    from factorframe.operators import ranks
    ctx = PanelContext(spark, sf_dir)
    train = ctx.train(nj.A, with_target=False)
    approx = {(r["technical_22"], r["technical_34"], r["factor"]): r["median"]
              for r in nj.approx_group_median(spark, sf_dir).collect()}
    rows = train.where(F.col("technical_22").isNotNull() & F.col("technical_34").isNotNull())
    long = rows.select("technical_22", "technical_34",
                       *[F.col(f).alias(f"v_{f}") for f in nj.A]).unpivot(
        ["technical_22", "technical_34"], [f"v_{f}" for f in nj.A], "factor", "value")
    long = long.withColumn("factor", F.regexp_replace("factor", "^v_", ""))
    keys = ["technical_22", "technical_34", "factor"]
    for r in ranks.value_ranks(long, keys).collect():
        key = tuple(r[k] for k in keys)
        if approx.get(key) != r["value"]:
            continue
        n, lo, hi = r["n"], r["below"] + 1, r["below"] + r["k"]
        slack = 1 + 0.001 * n
        middle = (n + 1) / 2
        assert lo <= middle + slack and hi >= middle - slack, (key, n, lo, hi)
        approx.pop(key)
    assert all(v is None for v in approx.values())
