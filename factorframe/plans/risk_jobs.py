"""Jobs of the return decomposition on the training half."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators import risk
from factorframe.operators.normalize import small_table
from factorframe.plans import sqltext as q
from factorframe.plans.context import PanelContext


def _labelled(ctx: PanelContext) -> DataFrame:
    return risk.attach_market(ctx.labelled_train([]))


def entity_cumsum(spark: SparkSession, root: str) -> DataFrame:
    return risk.entity_cumsum(_labelled(PanelContext(spark, root)))


def entity_shift(spark: SparkSession, root: str) -> DataFrame:
    return risk.entity_shift(_labelled(PanelContext(spark, root)))


def forward_zero_beta(spark: SparkSession, root: str) -> DataFrame:
    rows = risk.forward_betas(_labelled(PanelContext(spark, root)))
    return rows.select("timestamp", "id", "m", "beta")


def forward_ols_beta(spark: SparkSession, root: str) -> DataFrame:
    rows = risk.forward_betas(_labelled(PanelContext(spark, root)))
    return rows.select("timestamp", "id", "m", F.col("ols_beta").alias("beta"))


def residual_alpha(spark: SparkSession, root: str) -> DataFrame:
    rows = risk.residual_alpha(risk.forward_betas(_labelled(PanelContext(spark, root))))
    return rows.select("timestamp", "id", "y", "m", "beta", "alpha")


def period_dispersion(spark: SparkSession, root: str) -> DataFrame:
    rows = risk.residual_alpha(risk.forward_betas(_labelled(PanelContext(spark, root))))
    return risk.period_dispersion(rows)


def decomposition(ctx: PanelContext) -> DataFrame:
    return risk.decompose(ctx.labelled_train([]))


def relative_deviation(spark: SparkSession, root: str) -> DataFrame:
    return decomposition(PanelContext(spark, root)).select("timestamp", "id", "rel_dev")


def risk_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return decomposition(PanelContext(spark, root)).select(
        "timestamp", "id", "y", "m", "beta", "alpha", "dispersion", "rel_dev")


def period_attach(spark: SparkSession, root: str) -> DataFrame:
    """Every clean row with its period's mean y and, for training periods, the
    residual dispersion."""
    ctx = PanelContext(spark, root)
    clean = ctx.clean([])
    market = small_table(clean.groupBy("timestamp").agg(F.avg("y").alias("y_market")))
    rows = risk.residual_alpha(risk.forward_betas(_labelled(ctx)))
    disp = small_table(risk.period_dispersion(rows).select("timestamp", "dispersion"))
    return (clean.join(market, "timestamp", "left").join(disp, "timestamp", "left")
            .select("timestamp", "id", "y", "y_market", "dispersion"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what the jobs above return.

_ENTITY = "PARTITION BY id ORDER BY timestamp"
_AHEAD = f"({_ENTITY} ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)"
_SO_FAR = f"({_ENTITY} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

_RISK_CTES = f"""{q.clean_cte([])}, {q.SPLIT_CTE}, {q.train_cte()},
lab AS (SELECT * FROM train WHERE y IS NOT NULL),
mk AS (SELECT timestamp, avg(y) AS m FROM lab GROUP BY timestamp),
r AS (SELECT l.timestamp, l.id, l.y, mk.m FROM lab l JOIN mk USING (timestamp)),
w AS (SELECT *,
        sum(m) OVER {_SO_FAR} AS cum_m, sum(y) OVER {_SO_FAR} AS cum_y,
        sum(m * y) OVER {_SO_FAR} AS cum_my, sum(m * m) OVER {_SO_FAR} AS cum_mm,
        lead(y, 19) OVER ({_ENTITY}) AS y_lead19, lag(y, 1) OVER ({_ENTITY}) AS y_lag1,
        sum(m * y) OVER {_AHEAD} AS smy, sum(m * m) OVER {_AHEAD} AS smm,
        sum(m) OVER {_AHEAD} AS sm, sum(y) OVER {_AHEAD} AS sy, count(*) OVER {_AHEAD} AS cnt,
        row_number() OVER ({_ENTITY}) AS pos
      FROM r),
b AS (SELECT *,
        CASE WHEN cnt = 20 AND pos > 1 AND smm <> 0 THEN smy / smm END AS beta,
        CASE WHEN cnt = 20 AND pos > 1 AND 20 * smm - sm * sm <> 0
             THEN (20 * smy - sm * sy) / (20 * smm - sm * sm) END AS ols_beta
      FROM w),
a AS (SELECT *, y - m * beta AS alpha FROM b),
d AS (SELECT timestamp, avg(sqrt(pi() / 2) * abs(alpha)) AS dispersion, count(alpha) AS n
      FROM a GROUP BY timestamp),
rd AS (SELECT a.*, d.dispersion,
         CASE WHEN d.dispersion <> 0 THEN sqrt(pi() / 2) * abs(a.alpha) / d.dispersion END AS rel_dev
       FROM a JOIN d USING (timestamp))"""

ENTITY_CUMSUM_SQL = f"WITH {_RISK_CTES}\nSELECT timestamp, id, m, cum_m, cum_y, cum_my, cum_mm FROM w"
ENTITY_SHIFT_SQL = f"WITH {_RISK_CTES}\nSELECT timestamp, id, y_lead19, y_lag1 FROM w"
FORWARD_ZERO_BETA_SQL = f"WITH {_RISK_CTES}\nSELECT timestamp, id, m, beta FROM b"
FORWARD_OLS_BETA_SQL = f"WITH {_RISK_CTES}\nSELECT timestamp, id, m, ols_beta AS beta FROM b"
RESIDUAL_ALPHA_SQL = f"WITH {_RISK_CTES}\nSELECT timestamp, id, y, m, beta, alpha FROM a"
PERIOD_DISPERSION_SQL = f"WITH {_RISK_CTES}\nSELECT timestamp, dispersion, n FROM d"
RELATIVE_DEVIATION_SQL = f"WITH {_RISK_CTES}\nSELECT timestamp, id, rel_dev FROM rd"
RISK_DECOMPOSITION_SQL = (f"WITH {_RISK_CTES}\n"
                          "SELECT timestamp, id, y, m, beta, alpha, dispersion, rel_dev FROM rd")
PERIOD_ATTACH_SQL = f"""WITH {_RISK_CTES},
ym AS (SELECT timestamp, avg(y) AS y_market FROM clean GROUP BY timestamp)
SELECT c.timestamp, c.id, c.y, ym.y_market, d.dispersion
FROM clean c JOIN ym USING (timestamp) LEFT JOIN d USING (timestamp)"""
