"""Jobs over the forecast log: the latest-forecast ledger, alignment with the
truth, per-period and pooled scores, reports and forecast post-processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators import portfolio, postprocess, scoring
from factorframe.plans import sqltext as q
from factorframe.plans.context import PanelContext
from factorframe.schema import CLASS_PRIMARY
from factorframe.sources.ledger import latest_forecasts, read_ledger, upsert_ledger
from factorframe.sources.panel import table_location

CONSTANT_FORECAST = 0.01


class ScoreContext(PanelContext):
    """Panel context plus the forecast log and the run list."""

    def latest(self) -> DataFrame:
        return latest_forecasts(self.tables.forecasts())

    def truth(self) -> DataFrame:
        """Clean test-half rows whose y is known."""
        return self.test([]).where(F.col("y").isNotNull()).select("timestamp", "id", "y")

    def run_ids(self) -> list:
        return scoring.run_ids(self.tables.runs())


def forecast_ledger_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the whole forecast log into a ledger table under the shared root.
    The table location is stable per source, so a rerun merges the same rows
    again and leaves the table unchanged."""
    ctx = ScoreContext(spark, root)
    path = table_location(spark, "forecast_ledger", ctx.tables.path("forecasts"))
    upsert_ledger(ctx.tables.forecasts(), path)
    return read_ledger(spark, path)


def forecast_align(spark: SparkSession, root: str) -> DataFrame:
    ctx = ScoreContext(spark, root)
    return scoring.aligned_ledger(ctx.latest(), ctx.truth(), ctx.run_ids())


def _pairs(ctx: ScoreContext) -> DataFrame:
    """Submitted forecasts matched to any clean labelled row."""
    labelled = ctx.clean([]).where(F.col("y").isNotNull()).select("timestamp", "id", "y")
    return scoring.pair_with_truth(ctx.latest(), labelled)


def r_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.pair_scores(_pairs(ScoreContext(spark, root)), ["run_id"]).select(
        "run_id", "n", "r_score")


def pearson(spark: SparkSession, root: str) -> DataFrame:
    return scoring.pair_scores(_pairs(ScoreContext(spark, root)), ["run_id"]).select(
        "run_id", "n", "correlation")


def score_by_period(spark: SparkSession, root: str) -> DataFrame:
    ctx = ScoreContext(spark, root)
    return scoring.period_scores(ctx.latest(), ctx.truth(), ctx.run_ids())


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    ctx = ScoreContext(spark, root)
    return scoring.pooled_scores(ctx.latest(), ctx.truth(), ctx.run_ids())


def first_period_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.first_periods(score_by_period(spark, root))


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    ctx = ScoreContext(spark, root)
    summary = scoring.pooled_scores(ctx.latest(), ctx.truth(), ctx.run_ids())
    return scoring.leaderboard(summary, ctx.tables.runs())


def export_scores(scores: DataFrame, path: str) -> None:
    """Write a score series as CSV with a header row, replacing earlier output."""
    scores.write.mode("overwrite").option("header", True).csv(path)


def score_export(spark: SparkSession, root: str) -> DataFrame:
    ctx = ScoreContext(spark, root)
    scores = scoring.period_scores(ctx.latest(), ctx.truth(), ctx.run_ids())
    export_scores(scores, table_location(spark, "period_scores_csv", ctx.tables.path("forecasts")))
    return scores


def class_return_score(spark: SparkSession, root: str) -> DataFrame:
    """R-scores of each run for the mean returns of the three classes."""
    ctx = ScoreContext(spark, root)
    truth = ctx.test([CLASS_PRIMARY]).where(F.col("y").isNotNull())
    return scoring.class_scores(ctx.latest(), truth, ctx.tables.runs(), CLASS_PRIMARY,
                                {"neg": -0.5, "zero": 0.0, "pos": 0.5})


def forecast_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Answered, empty, missing and stray forecasts of each run and period."""
    ctx = ScoreContext(spark, root)
    return scoring.reconcile(ctx.latest(), ctx.clean([], with_target=False), ctx.tables.runs(),
                             ctx.split.cut)


def center_forecast(spark: SparkSession, root: str) -> DataFrame:
    ctx = ScoreContext(spark, root)
    ledger = ctx.latest().where(F.col("y_hat").isNotNull()).select("run_id", "timestamp", "id", "y_hat")
    return postprocess.center_forecast(ledger, by=["run_id", "timestamp"])


def winsorize_mad(spark: SparkSession, root: str) -> DataFrame:
    ctx = ScoreContext(spark, root)
    ledger = ctx.latest().where(F.col("y_hat").isNotNull()).select("run_id", "timestamp", "id", "y_hat")
    return postprocess.winsorize_mad(ledger, by=["run_id", "timestamp"])


# ---------------------------------------------------------------- using forecasts

def forecast_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Long-short portfolio of every run over the test periods."""
    ctx = ScoreContext(spark, root)
    return portfolio.trade(scoring.pair_with_truth(ctx.latest(), ctx.truth()),
                           portfolio.numbered_periods(ctx.test([], with_target=False)), ctx.run_ids())


FIRST_DAY = "2024-01-01"  # of period 0; each period is a day


def run_blend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One forecast per test row from all runs, using only what was submitted before the
    period's day ended and errors of earlier periods."""
    ctx = ScoreContext(spark, root)
    ends = F.unix_micros(F.to_timestamp(F.lit(f"{FIRST_DAY}T00:00:00Z"))) + (
        F.col("timestamp").cast("long") + 1) * 86_400_000_000
    in_time = ctx.tables.forecasts().where(F.unix_micros("submitted_at") < ends)
    return portfolio.blend_runs(latest_forecasts(in_time), ctx.test([]))


# ---------------------------------------------------------------- replay

Forecaster = Callable[[DataFrame], DataFrame]


def constant_forecaster(value: float = CONSTANT_FORECAST) -> Forecaster:
    def forecast(features: DataFrame) -> DataFrame:
        return features.select("timestamp", "id", F.lit(float(value)).alias("y_hat"))
    return forecast


def run_backtest(ctx: PanelContext, forecaster: Forecaster,
                 factors: Sequence[str] | None = None) -> DataFrame:
    """Replay the test half: the forecaster sees every test period's features
    with y withheld; its forecasts are lined up with the truth afterwards.
    All periods are forecast in one plan instead of a loop over periods.  Only
    the ``factors`` that the forecaster uses are read (all by default)."""
    features = ctx.test(factors, with_target=False)
    forecasts = forecaster(features).select("timestamp", "id", "y_hat")
    truth = ctx.test([]).where(F.col("y").isNotNull()).select("timestamp", "id", "y")
    return (truth.join(forecasts, ["timestamp", "id"], "left")
            .select("timestamp", "id", "y", F.coalesce(F.col("y_hat"), F.lit(0.0)).alias("y_hat")))


def backtest(spark: SparkSession, root: str) -> DataFrame:
    return run_backtest(PanelContext(spark, root), constant_forecaster(), factors=[])


def ledger_scores(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-period scores, pooled score and correlation) of one ledger."""
    per_period = scoring.pair_scores(ledger, ["timestamp"]).select("timestamp", "n", "r_score")
    pooled = scoring.pair_scores(ledger, [])
    return per_period, pooled


def constant_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and pooled score of the constant 0.01 replay; the per-period score
    series is written alongside as CSV."""
    ctx = PanelContext(spark, root)
    ledger = run_backtest(ctx, constant_forecaster(), factors=[])
    per_period, pooled = ledger_scores(ledger)
    export_scores(per_period, table_location(spark, "constant_backtest_scores", ctx.tables.path("panel")))
    train_rows = ctx.train([]).count()
    first = ctx.clean([]).where(F.col("timestamp") == F.lit(ctx.split.cut)).count()
    test_periods = ctx.split.periods - ctx.split.periods // 2
    return pooled.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.lit(first).cast("bigint").alias("first_test_entities"),
        F.lit(test_periods).cast("bigint").alias("test_periods"),
        "r_score", "correlation")


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what the jobs above return.

_LEDGER_CTES = f"""dist AS (SELECT DISTINCT * FROM forecasts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, timestamp, id
                                        ORDER BY submitted_at DESC, submission_id DESC) AS rn,
                  count(*) OVER (PARTITION BY run_id, timestamp, id) AS versions FROM dist),
led AS (SELECT run_id, timestamp, id,
               CASE WHEN {q.is_nan('y_hat')} THEN NULL ELSE y_hat END AS y_hat,
               timezone('UTC', submitted_at) AS submitted_at, submission_id,
               CAST(versions AS INTEGER) AS versions
        FROM ranked WHERE rn = 1)"""

_TRUTH_CTES = f"""{q.clean_cte([])}, {q.SPLIT_CTE}, {q.test_cte()},
truth AS (SELECT timestamp, id, y FROM test WHERE y IS NOT NULL),
aligned AS (SELECT r.run_id, t.timestamp, t.id, t.y, coalesce(l.y_hat, 0.0) AS y_hat,
                   l.y_hat IS NOT NULL AS submitted
            FROM (SELECT DISTINCT run_id FROM runs) r CROSS JOIN truth t
            LEFT JOIN led l ON l.run_id = r.run_id AND l.timestamp = t.timestamp AND l.id = t.id),
pairs AS (SELECT l.run_id, c.y, l.y_hat FROM led l JOIN clean c USING (timestamp, id)
          WHERE l.y_hat IS NOT NULL AND c.y IS NOT NULL)"""

FORECAST_LEDGER_UPSERT_SQL = f"WITH {_LEDGER_CTES}\nSELECT * FROM led"
STREAM_LEDGER_INGEST_SQL = FORECAST_LEDGER_UPSERT_SQL

FORECAST_ALIGN_SQL = f"WITH {_LEDGER_CTES}, {_TRUTH_CTES}\nSELECT * FROM aligned"

R_SCORE_SQL = f"""WITH {_LEDGER_CTES}, {_TRUTH_CTES}
SELECT run_id, count(*) AS n, {q.r_score_sql('y', 'y_hat')} AS r_score FROM pairs GROUP BY run_id"""

PEARSON_SQL = f"""WITH {_LEDGER_CTES}, {_TRUTH_CTES}
SELECT run_id, count(*) AS n, {q.pearson_sql('y_hat', 'y')} AS correlation FROM pairs GROUP BY run_id"""

_PERIOD_SCORES = (f"ps AS (SELECT run_id, timestamp, count(*) AS n, {q.r_score_sql('y', 'y_hat')} "
                  "AS r_score FROM aligned GROUP BY run_id, timestamp)")

SCORE_BY_PERIOD_SQL = f"WITH {_LEDGER_CTES}, {_TRUTH_CTES}, {_PERIOD_SCORES}\nSELECT * FROM ps"
STREAM_PERIOD_SCORE_SQL = SCORE_BY_PERIOD_SQL
SCORE_EXPORT_SQL = SCORE_BY_PERIOD_SQL

FIRST_PERIOD_SCORES_SQL = f"""WITH {_LEDGER_CTES}, {_TRUTH_CTES}, {_PERIOD_SCORES},
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY timestamp) AS INTEGER) AS position
      FROM ps)
SELECT run_id, position, timestamp, n, r_score FROM o WHERE position <= 15"""

_SUMMARY = (f"bs AS (SELECT run_id, count(*) AS n, {q.r_score_sql('y', 'y_hat')} AS r_score, "
            f"{q.pearson_sql('y_hat', 'y')} AS correlation FROM aligned GROUP BY run_id)")

BACKTEST_SUMMARY_SQL = f"WITH {_LEDGER_CTES}, {_TRUTH_CTES}, {_SUMMARY}\nSELECT * FROM bs"
STREAM_RUNNING_SCORE_SQL = BACKTEST_SUMMARY_SQL

RUN_LEADERBOARD_SQL = f"""WITH {_LEDGER_CTES}, {_TRUTH_CTES}, {_SUMMARY}
SELECT r.run_id, r.name, r.kind, bs.r_score, bs.correlation,
       CAST(rank() OVER (ORDER BY bs.r_score DESC NULLS LAST) AS INTEGER) AS rank
FROM runs r LEFT JOIN bs USING (run_id)"""

_CLASSES = {"neg": -0.5, "zero": 0, "pos": 0.5}
CLASS_RETURN_SCORE_SQL = f"""WITH {_LEDGER_CTES}, {_TRUTH_CTES}, {q.clean_cte([CLASS_PRIMARY], 'labels')},
c AS (SELECT run_id, timestamp, {CLASS_PRIMARY} AS class, avg(a.y) AS t, avg(y_hat) AS f, count(*) AS n
      FROM aligned a JOIN labels USING (timestamp, id)
      WHERE {CLASS_PRIMARY} IN (-0.5, 0, 0.5) GROUP BY ALL),
p AS (SELECT *, sum(n) OVER (PARTITION BY run_id, timestamp) AS w FROM c
      QUALIFY count(*) OVER (PARTITION BY run_id, timestamp) = 3),
m AS (SELECT *, sum(w * t) OVER k / sum(w) OVER k AS mean FROM p WINDOW k AS (PARTITION BY run_id, class)),
r AS (SELECT run_id, class, count(*) AS periods,
             CASE WHEN max(t) > min(t) THEN 1 - sum(w * (t - f) ** 2) / sum(w * (t - mean) ** 2)
                  WHEN sum(w * (t - f) ** 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
      FROM m GROUP BY ALL)
SELECT run_id, coalesce(max(periods), 0) AS periods,
       {', '.join(f'max(r2) FILTER (class = {v}) AS r2_{c}' for c, v in _CLASSES.items())},
       CASE WHEN count(r2) > 0 THEN greatest(-1.0, sign(avg(r2)) * sqrt(abs(avg(r2)))) END AS r_score
FROM (SELECT DISTINCT run_id FROM runs) LEFT JOIN r USING (run_id) GROUP BY run_id"""

FORECAST_RECONCILE_SQL = f"""WITH {_LEDGER_CTES}, {q.SPLIT_CTE},
due AS (SELECT DISTINCT run_id, timestamp, id, TRUE AS known
        FROM (SELECT DISTINCT timestamp, id FROM panel),
             (SELECT run_id, cut AS first FROM runs, cut
              UNION ALL SELECT run_id, NULL FROM forecasts) r
        WHERE timestamp >= first OR (run_id, timestamp) IN (SELECT (run_id, timestamp) FROM led)),
a AS (SELECT run_id, timestamp, known, y_hat, submission_id, versions
      FROM due FULL JOIN led USING (run_id, timestamp, id))
SELECT run_id, timestamp, count(known) AS expected,
       count(*) FILTER (known AND y_hat IS NOT NULL) AS answered,
       count(*) FILTER (known AND submission_id IS NOT NULL AND y_hat IS NULL) AS empty,
       count(*) FILTER (submission_id IS NULL) AS missing,
       count(*) FILTER (known IS NULL) AS stray,
       count(*) FILTER (versions > 1) AS resubmitted,
       bool_and(known IS NOT NULL AND y_hat IS NOT NULL) AS complete
FROM a GROUP BY run_id, timestamp"""

CENTER_FORECAST_SQL = f"""WITH {_LEDGER_CTES},
v AS (SELECT run_id, timestamp, id, y_hat FROM led WHERE y_hat IS NOT NULL)
SELECT run_id, timestamp, id, y_hat - avg(y_hat) OVER (PARTITION BY run_id, timestamp) + 0 AS y_hat
FROM v"""

_K = "3 * sqrt(pi() / 2)"
WINSORIZE_MAD_SQL = f"""WITH {_LEDGER_CTES},
v AS (SELECT run_id, timestamp, id, y_hat FROM led WHERE y_hat IS NOT NULL),
m1 AS (SELECT run_id, timestamp, avg(y_hat) AS mu FROM v GROUP BY ALL),
s1 AS (SELECT v.run_id, v.timestamp, median(v.y_hat) AS med, avg(abs(v.y_hat - m1.mu)) AS mad
       FROM v JOIN m1 USING (run_id, timestamp) GROUP BY ALL),
c1 AS (SELECT v.run_id, v.timestamp, v.id,
              CASE WHEN v.y_hat > s1.med + {_K} * s1.mad THEN s1.med + {_K} * s1.mad ELSE v.y_hat END AS y_hat
       FROM v JOIN s1 USING (run_id, timestamp)),
m2 AS (SELECT run_id, timestamp, avg(y_hat) AS mu FROM c1 GROUP BY ALL),
s2 AS (SELECT c1.run_id, c1.timestamp, median(c1.y_hat) AS med, avg(abs(c1.y_hat - m2.mu)) AS mad
       FROM c1 JOIN m2 USING (run_id, timestamp) GROUP BY ALL)
SELECT c1.run_id, c1.timestamp, c1.id,
       CASE WHEN c1.y_hat < s2.med - {_K} * s2.mad THEN s2.med - {_K} * s2.mad ELSE c1.y_hat END AS y_hat
FROM c1 JOIN s2 USING (run_id, timestamp)"""

BACKTEST_SQL = f"""WITH {q.clean_cte([])}, {q.SPLIT_CTE}, {q.test_cte()}
SELECT timestamp, id, y, 0.01 AS y_hat FROM test WHERE y IS NOT NULL"""

CONSTANT_FORECAST_BACKTEST_SQL = f"""WITH {q.clean_cte([])}, {q.SPLIT_CTE}, {q.train_cte()}, {q.test_cte()},
led AS (SELECT timestamp, id, y, 0.01 AS y_hat FROM test WHERE y IS NOT NULL)
SELECT (SELECT count(*) FROM train) AS train_rows,
       (SELECT count(*) FROM clean WHERE timestamp = (SELECT cut FROM cut)) AS first_test_entities,
       (SELECT count(DISTINCT timestamp) FROM test) AS test_periods,
       {q.r_score_sql('y', 'y_hat')} AS r_score,
       {q.pearson_sql('y_hat', 'y')} AS correlation
FROM led"""

FORECAST_PORTFOLIO_SQL = f"""WITH {_LEDGER_CTES}, {_TRUTH_CTES},
t AS (SELECT timestamp, row_number() OVER (ORDER BY timestamp) AS pos FROM
      (SELECT DISTINCT timestamp FROM panel WHERE id IS NOT NULL AND timestamp >= (SELECT cut FROM cut))),
p AS (SELECT run_id, timestamp, id, y, CASE WHEN min(y_hat) OVER k < max(y_hat) OVER k THEN y_hat - avg(y_hat) OVER k ELSE 0 END AS d
      FROM aligned WHERE submitted WINDOW k AS (PARTITION BY run_id, timestamp)),
w AS (SELECT run_id, pos, id, y, CASE WHEN d = 0 THEN 0 ELSE d / sum(abs(d)) OVER (PARTITION BY run_id, timestamp) END AS w
      FROM p JOIN t USING (timestamp)),
g AS (SELECT run_id, timestamp, pos FROM (SELECT DISTINCT run_id FROM runs) CROSS JOIN t),
r AS (SELECT run_id, pos, count(*) AS positions, sum(w * y) AS ret FROM w GROUP BY ALL),
m AS (SELECT run_id, pos, id, w FROM w UNION ALL SELECT run_id, pos + 1, id, -w FROM w),
n AS (SELECT run_id, pos, sum(abs(w)) AS turnover FROM (SELECT run_id, pos, id, sum(w) AS w FROM m GROUP BY ALL) GROUP BY ALL),
e AS (SELECT g.run_id, g.timestamp, coalesce(positions, 0) AS positions, coalesce(ret, 0) AS period_return,
             coalesce(turnover, 0) AS turnover,
             sum(coalesce(ret, 0)) OVER (PARTITION BY g.run_id ORDER BY g.timestamp) AS equity
      FROM g LEFT JOIN r USING (run_id, pos) LEFT JOIN n USING (run_id, pos))
SELECT *, greatest(0, max(equity) OVER (PARTITION BY run_id ORDER BY timestamp)) - equity AS drawdown FROM e"""

RUN_BLEND_FORECAST_SQL = f"""WITH {q.clean_cte([])}, {q.SPLIT_CTE}, {q.test_cte()},
s AS (SELECT run_id, timestamp, id, {q.clean('y_hat')} FROM forecasts
      WHERE submitted_at < TIMESTAMP '2024-01-01' + to_days(CAST(timestamp + 1 AS INTEGER))
      QUALIFY row_number() OVER (PARTITION BY run_id, timestamp, id ORDER BY submitted_at DESC, submission_id DESC) = 1),
f AS (SELECT s.*, test.y FROM s JOIN test USING (timestamp, id) WHERE y_hat IS NOT NULL),
e AS (SELECT now.run_id, now.timestamp, avg((f.y - f.y_hat) ** 2) AS e
      FROM (SELECT DISTINCT run_id, timestamp FROM f) now JOIN f ON f.run_id = now.run_id AND f.timestamp < now.timestamp
      WHERE f.y IS NOT NULL GROUP BY ALL),
b AS (SELECT timestamp, id, count(*) FILTER (WHERE e = 0) AS exact, avg(y_hat) FILTER (WHERE e = 0) AS mean, count(*) AS n,
             sum(y_hat / e) FILTER (WHERE e > 0) / sum(1 / e) FILTER (WHERE e > 0) AS blend
      FROM f JOIN e USING (run_id, timestamp) GROUP BY ALL)
SELECT timestamp, id, y, CAST(coalesce(CASE WHEN exact > 0 THEN exact ELSE n END, 0) AS INTEGER) AS runs,
       CASE WHEN exact > 0 THEN mean ELSE blend END AS y_hat FROM test LEFT JOIN b USING (timestamp, id)"""
