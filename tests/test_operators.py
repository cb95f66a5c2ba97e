"""Worked cases of the operators on small frames built by the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from factorframe.functions.normal import NORMAL_SCORES, centred_square
from factorframe.functions.stats import pearson, r_score
from factorframe.operators import normalize as nz
from factorframe.operators import postprocess, ranks, risk, scoring
from factorframe.operators.split import TimeSplit, deal_folds, find_split, time_blocks


def _long(spark, values, factor="f"):
    return spark.createDataFrame([(factor, v) for v in values], "factor string, value double")


def test_percentile_buckets_and_scores(spark):
    table = ranks.bucket_ranges(_long(spark, [10.0, 20.0, 20.0, 30.0, None]), ["factor"])
    rows = {r["bucket"]: r for r in table.collect()}
    assert sorted(rows) == [24, 61, 99]
    assert rows[24]["lo"] == float("-inf") and rows[24]["hi"] == 20.0
    assert rows[61]["lo"] == 20.0 and rows[61]["hi"] == 30.0
    assert rows[99]["lo"] == 30.0 and rows[99]["hi"] == float("inf")
    assert [round(rows[b]["z"], 6) for b in (24, 61, 99)] == [-0.690309, 0.292375, 2.575829]


def test_range_lookup_on_probes(spark):
    table = ranks.bucket_ranges(_long(spark, [10.0, 20.0, 20.0, 30.0, None]), ["factor"])
    lookup = nz.RangeLookup.from_table(table, ["factor"])
    probes = spark.createDataFrame([(v,) for v in [5.0, 20.0, 29.0, 1000.0, None]], "f double")
    got = [r["f_bucket"] for r in nz.bucket_columns(probes, lookup, ["f"]).collect()]
    assert got == [24, 61, 61, 99, None]


@pytest.mark.parametrize("values_per_bin", [40, 10_000])
def test_ranks_are_exact_with_many_bins_and_ties(spark, values_per_bin):
    # made-up values with heavy ties; a small limit ranks them in many bins
    values = [float(v % 37) for v in range(2000)] + [float(v) for v in range(500)]
    long = _long(spark, values)
    ranked = ranks.value_ranks(long, ["factor"], values_per_bin=values_per_bin).collect()
    got = {r["value"]: (r["below"], r["k"]) for r in ranked}
    ordered = sorted(values)
    for v, (below, k) in got.items():
        assert below == sum(1 for x in ordered if x < v)
        assert k == sum(1 for x in ordered if x == v)


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("a", None),
                                ("b", 5.0), ("b", 1.0), ("b", 3.0)], "g string, value double")
    got = {r["g"]: (r["median"], r["n"]) for r in ranks.exact_median(df, ["g"]).collect()}
    assert got == {"a": (2.5, 4), "b": (3.0, 3)}


def test_approx_median_within_rank_bound(spark):
    values = [float(v) for v in range(1001)]
    df = spark.createDataFrame([("a", v) for v in values], "g string, value double")
    med = ranks.approx_median(df, ["g"]).first()["median"]
    rank = sorted(values).index(med) + 1
    assert abs(rank - (len(values) + 1) / 2) <= 1 + 0.001 * len(values)


def test_approx_buckets_within_one(spark):
    values = [float((v * 7919) % 1013) for v in range(3000)] + [0.0] * 1000
    long = _long(spark, values)
    exact = {r["value"]: r for r in ranks.value_ranks(long, ["factor"]).collect()}
    approx = ranks.approx_buckets(long, ["factor"]).collect()
    n = len(values)
    for r in approx:
        e = exact[r["value"]]
        want = math.floor(99.0 * ((e["below"] + (e["k"] + 1) / 2.0) / n))
        assert abs(r["bucket"] - want) <= 1


def test_group_median_imputation(spark):
    df = spark.createDataFrame(
        [(0, i, 0.5, 0.0, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None])]
        + [(0, 9, None, 0.0, None)],
        "timestamp int, id bigint, technical_22 double, technical_34 double, f double")
    med = nz.group_medians(df, ["f"])
    filled = {r["id"]: r["f"] for r in nz.impute_medians(df, med, ["f"]).collect()}
    assert filled[4] == 2.5 and filled[9] is None and filled[0] == 1.0


def test_cross_section_scaling_of_single_rows_and_constants(spark):
    df = spark.createDataFrame([(0, 1, 0.3, 2.0), (1, 1, 0.7, 2.0), (1, 2, 0.9, 2.0)],
                               "timestamp int, id bigint, a double, b double")
    out = nz.scale_cross_sections(df, ["a", "b"]).orderBy("timestamp", "id").collect()
    assert out[0]["a"] == 0.0 and all(r["b"] == 0.0 for r in out)


def test_centred_square(spark):
    got = spark.createDataFrame([(0.0,), (1.0,)], "s double").select(centred_square(F.col("s")).alias("q"))
    assert [round(r["q"], 6) for r in got.collect()] == [-0.707107, 0.0]


def test_forward_betas_on_exact_multiple(spark):
    ms = [0.01 * ((i * 7) % 11 - 5) + 0.001 * i for i in range(22)]
    df = spark.createDataFrame([(t, 1, m, 2 * m) for t, m in enumerate(ms)],
                               "timestamp int, id bigint, m double, y double")
    got = [r for r in risk.forward_betas(df).orderBy("timestamp").collect()]
    betas = [r["beta"] for r in got]
    ols = [r["ols_beta"] for r in got]
    assert betas[0] is None and betas[3:] == [None] * 19
    assert betas[1] == pytest.approx(2.0, abs=1e-12) and betas[2] == pytest.approx(2.0, abs=1e-12)
    assert ols[1] == pytest.approx(2.0, abs=1e-9) and ols[2] == pytest.approx(2.0, abs=1e-9)


def test_winsorize_then_centre(spark):
    vals = [-100.0] + [0.0] * 18 + [100.0]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)], "timestamp int, id bigint, y_hat double")
    out = {r["id"]: r["y_hat"] for r in postprocess.winsorize_mad(df).collect()}
    assert out[19] == pytest.approx(37.599424, abs=1e-6)
    assert out[0] == pytest.approx(-36.426311, abs=1e-6)
    centred = {r["id"]: r["y_hat"] for r in
               postprocess.center_forecast(postprocess.winsorize_mad(df)).collect()}
    assert centred[1] == pytest.approx(-0.058656, abs=1e-6)


@pytest.mark.parametrize("forecast,expected", [
    ([1.0, 2.0, 4.0], 0.707107), ([2.0, 2.0, 2.0], 0.0), ([2.5, 2.5, 2.5], -0.612372),
    ([3.0, 2.0, 1.0], -1.0), ([1.0, 2.0, 3.0], 1.0)])
def test_r_score_cases(spark, forecast, expected):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0], forecast)), "y double, f double")
    assert df.agg(r_score("y", "f")).first()[0] == pytest.approx(expected, abs=1e-6)


def test_r_score_constant_truth(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "y double, f double")
    assert df.agg(r_score("y", "f")).first()[0] == 1.0
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "y double, f double")
    assert df.agg(r_score("y", "f")).first()[0] == 0.0


def test_pearson_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.01), (2.0, 0.01), (3.0, 0.01)], "y double, f double")
    assert df.agg(pearson("f", "y")).first()[0] is None


def test_time_split_and_blocks(spark):
    df = spark.createDataFrame([(t,) for t in [4, 0, 2, 1, 3, 3]], "timestamp int")
    split = find_split(df)
    assert (split.cut, split.train_first, split.train_last) == (2, 0, 1)
    width, _ = time_blocks(TimeSplit(10, 13, 3, 12))
    assert width == 2 and sorted({t // width for t in range(3, 13)}) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("n", [1, 2, 5, 20, 45])
def test_approx_buckets_of_few_values(spark, n):
    long = _long(spark, [float(v) for v in range(n)])
    exact = [min(99, int(99 * (v + 1) / n)) for v in range(n)]
    got = {r["value"]: r["bucket"] for r in ranks.approx_buckets(long, ["factor"]).collect()}
    assert all(abs(got[float(v)] - exact[v]) <= 1 for v in range(n))


def test_folds_without_groups_stay_empty():
    assert deal_folds([(7, 3), (8, 9)], 5, least_groups=2) == {8: 0, 7: 1}


def test_constant_backtest_reads_no_factor(spark, sf_dir):
    from factorframe.plans.score_jobs import backtest
    plan = backtest(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "technical_" not in plan and "fundamental_" not in plan


def test_fold_dealing():
    folds = deal_folds([(0, 5), (1, 9), (2, 9), (3, 1), (4, 3), (5, 2)], 5)
    assert folds[1] == 0 and folds[2] == 1 and folds[0] == 2 and folds[4] == 3
    assert folds[5] == 4 and folds[3] == 4
    with pytest.raises(ValueError):
        deal_folds([(0, 1), (1, 1)], 5)


def test_normal_scores_table():
    assert len(NORMAL_SCORES) == 100
    assert NORMAL_SCORES[0] == pytest.approx(-2.575829, abs=1e-6)
    assert all(a < b for a, b in zip(NORMAL_SCORES, NORMAL_SCORES[1:]))


def test_clean_panel_drops_copies_and_nan(spark):
    from factorframe.sources.panel import clean_panel
    rows = [Row(timestamp=0, id=1, f=float("nan"), y=1.0), Row(timestamp=0, id=1, f=float("nan"), y=1.0),
            Row(timestamp=1, id=1, f=2.0, y=None)]
    df = spark.createDataFrame(rows, "timestamp int, id bigint, f float, y float")
    out = clean_panel(df, ["f"]).orderBy("timestamp").collect()
    assert len(out) == 2 and out[0]["f"] is None and out[1]["f"] == 2.0


def test_panel_sample_laws(spark):
    from factorframe.plans.panel_jobs import sample_panel
    # a made-up complete panel: 10 periods x 20 entities
    rows = [(t, i, float(t * 100 + i)) for t in range(10) for i in range(20)]
    df = spark.createDataFrame(rows, "timestamp int, id bigint, y double")
    out = sample_panel(df, rows=50, seed=42)
    got = out.collect()
    assert len({r["timestamp"] for r in got}) == 5
    assert len({r["id"] for r in got}) == 10
    assert len(got) == 50
    again = sample_panel(df, rows=50, seed=42).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_panel_sample_reads_values_once(spark, tmp_path):
    from factorframe.plans.panel_jobs import sample_panel
    # a made-up panel whose first period is delivered twice, with two rows lacking a key
    rows = [(t, i, float(t * 100 + i)) for t in [0, *range(10)] for i in range(20)]
    rows += [(None, 1, 0.0), (1, None, 0.0)]
    spark.createDataFrame(rows, "timestamp int, id bigint, y double").write.parquet(f"{tmp_path}/panel")
    panel = spark.read.parquet(f"{tmp_path}/panel")
    out = sample_panel(panel, rows=50, seed=42)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("y:double") == 1
    found = {tuple(r) for r in out.select("timestamp", "id", "y").collect()}
    once = sample_panel(panel.dropna().distinct(), rows=50, seed=42).select("timestamp", "id", "y")
    assert len(found) == 50 and found == {tuple(r) for r in once.collect()}
    assert sample_panel(panel, rows=10_000).count() == 220
    assert sample_panel(panel.limit(0)).count() == 0


def test_scores_with_total_of_worked_ledgers(spark):
    rows = [("a", 1, 1.0, 1.0), ("a", 1, 2.0, 2.0), ("a", 1, 3.0, 4.0),  # 1 - 1/2
            ("a", 2, 5.0, 5.0), ("a", 2, 5.0, 5.0),                      # all equal and right
            ("b", 1, 1.0, 0.0), ("b", 1, 1.0, 0.0)]                      # all equal and wrong
    ledger = spark.createDataFrame(rows, "kind string, timestamp int, y double, y_hat double")
    got = {(r.kind, r.timestamp): r for r in scoring.scores_with_total(ledger, ["kind"]).collect()}
    assert got["a", 1].r_score == pytest.approx(0.5 ** 0.5) and got["a", 1].n == 3
    assert got["a", 2].r_score == 1.0 and got["b", 1].r_score == 0.0
    total = 1 - 1 / sum((y - 3.2) ** 2 for y in (1, 2, 3, 5, 5))
    assert got["a", 1].pooled_r_score == got["a", 2].pooled_r_score == pytest.approx(total ** 0.5)
    assert got["a", 1].correlation == pytest.approx(0.969345, abs=1e-6)
    assert got["b", 1].correlation is None


def test_class_scores_of_a_perfect_forecast_and_of_none(spark):
    classes = {"low": -0.5, "high": 0.5}
    truth = [(t, i, 0.1 * i * t, -0.5 if i % 2 else 0.5) for t in (1, 2, 3) for i in (1, 2, 3)]
    truth.append((4, 1, 9.0, 0.5))  # lacks a class: left out
    latest = spark.createDataFrame([(1, t, i, y) for t, i, y, _ in truth],
                                   "run_id bigint, timestamp int, id bigint, y_hat double")
    truth = spark.createDataFrame(truth, "timestamp int, id bigint, y double, class double")
    runs = spark.createDataFrame([(1,), (2,)], "run_id bigint")
    got = {r.run_id: r for r in scoring.class_scores(latest, truth, runs, "class", classes).collect()}
    assert got[1].periods == got[2].periods == 3
    assert got[1].r_score == pytest.approx(1.0) and got[2].r_score == -1.0
    none = scoring.class_scores(latest, truth.where("class > 0"), runs, "class", classes).collect()
    assert [(r.periods, r.r_score) for r in none] == [(0, None)] * 2
