"""A constant series has no correlation, however its rows are dealt to partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from factorframe.operators import scoring


def _pairs(spark):
    rows = spark.range(365).repartition(5)
    return rows.select(F.lit(1).cast("long").alias("run_id"), (F.col("id") % 7).cast("int").alias("timestamp"), "id",
                       (F.sin("id") / 50).alias("y"), F.lit(0.01).alias("y_hat"))


def test_constant_forecasts_and_returns(spark):
    pairs = _pairs(spark)
    assert scoring.pair_scores(pairs, ["run_id"]).first()["correlation"] is None
    truth, latest = pairs.select("timestamp", "id", "y"), pairs.drop("y")
    assert scoring.pooled_scores(latest, truth, [1]).first()["correlation"] is None
    # beside rows without a forecast, which count as 0, the series is not constant
    some = scoring.pooled_scores(latest.where("id < 300"), truth, [1]).first()
    assert some["correlation"] is not None
    # a wrong forecast of equal returns scores 0, a perfect one 1
    same = pairs.withColumn("y", F.lit(0.03))
    assert scoring.pair_scores(same, ["run_id"]).first()["r_score"] == 0.0
    assert scoring.pair_scores(same.withColumn("y_hat", F.col("y")), ["run_id"]).first()["r_score"] == 1.0
    assert scoring.pooled_scores(latest, same.select("timestamp", "id", "y"), [1]).first()["r_score"] == 0.0


def test_merged_parts_equal_the_whole(spark):
    pairs = _pairs(spark).withColumn("y_hat", F.cos("id") / 30)
    whole = scoring.submitted_summary(pairs, ["run_id"]).first().asDict()
    parts = scoring.merged_summary(scoring.submitted_summary(pairs, ["run_id", "timestamp"]), ["run_id"]).first().asDict()
    assert set(whole) == set(parts)
    assert all(abs(whole[name] - parts[name]) < 1e-12 for name in whole)
