"""Model-fitting jobs: cross-validation groups, the class-ensemble elastic net
(fixed penalties, penalty search, out-of-fold predictions, diagnostics,
sign-segmented fits) and the five stages of the segmented factor model."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorframe.functions.labels import sign_label
from factorframe.functions.stats import pearson, r_score
from factorframe.operators import elastic_net as en
from factorframe.operators import normalize as nz
from factorframe.operators import risk
from factorframe.operators.split import block_column, time_blocks
from factorframe.plans import normalize_jobs as nj
from factorframe.plans import sqltext as q
from factorframe.plans.context import PanelContext
from factorframe.schema import (CLASS_PRIMARY, ENSEMBLE_FACTORS, FACTORS as FACTORS_ALL,
                                INTERCEPT, SEGMENTED_FACTORS, squared_name)
from factorframe.session import cut_lineage

A = SEGMENTED_FACTORS
A_WITH_SQUARES = A + [squared_name(f) for f in A]
B = ENSEMBLE_FACTORS
FIXED_ALPHA = 1e-4
FIXED_L1_RATIO = 0.5
SIGN_SEGMENTS = ["neg", "zero", "pos"]


# ---------------------------------------------------------------- folds

def time_block_folds(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    width, _ = time_blocks(ctx.split)
    periods = ctx.train([], with_target=False).select("timestamp").distinct()
    return periods.select("timestamp", block_column(width).alias("block"))


def group_kfold(spark: SparkSession, root: str) -> DataFrame:
    from factorframe.operators.split import group_kfold as deal
    ctx = PanelContext(spark, root)
    return deal(ctx.labelled_train([]), "timestamp")


# ---------------------------------------------------------------- class-ensemble net

class EnsembleData:
    """Labelled training rows with the 16 zero-filled normal scores."""

    def __init__(self, ctx: PanelContext):
        self.ctx = ctx

    @cached_property
    def all_rows(self) -> DataFrame:
        z = nj.gaussianized_training(self.ctx, B)
        raw = self.ctx.train([CLASS_PRIMARY], with_target=False).select(
            "timestamp", "id", F.col(CLASS_PRIMARY).alias("raw_" + CLASS_PRIMARY))
        return cut_lineage(z.fillna(0.0, subset=B).join(raw, ["timestamp", "id"]))

    @cached_property
    def labelled(self) -> DataFrame:
        return self.all_rows.where(F.col("y").isNotNull())

    @cached_property
    def cv(self) -> en.FittedCV:
        return en.fit_cv(self.labelled, B, "y", "timestamp")


def elastic_net_fit(spark: SparkSession, root: str) -> DataFrame:
    data = EnsembleData(PanelContext(spark, root))
    fit = en.fit_cv(data.labelled, B, "y", "timestamp", fixed=(FIXED_ALPHA, FIXED_L1_RATIO))
    rows = [(t, w) for _, _, _, t, w in en.coefficient_rows(fit.result)]
    return spark.createDataFrame(rows, "term string, weight double")


def _coefficients(spark: SparkSession, fit: en.FittedCV, with_segment: bool = True) -> DataFrame:
    df = spark.createDataFrame(en.coefficient_rows(fit.result), en.COEFFICIENT_SCHEMA)
    return df if with_segment else df.drop("segment")


def elastic_net_cv(spark: SparkSession, root: str) -> DataFrame:
    data = EnsembleData(PanelContext(spark, root))
    return _coefficients(spark, data.cv, with_segment=False)


def oof_predict(spark: SparkSession, root: str) -> DataFrame:
    fit = EnsembleData(PanelContext(spark, root)).cv
    return fit.rows.select("timestamp", "id", "fold", fit.predict_oof().alias("oof"))


def oof_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    data = EnsembleData(PanelContext(spark, root))
    fit = data.cv
    oof = fit.rows.select("timestamp", "id", fit.predict_oof().alias("_oof"))
    rows = data.all_rows.withColumn("_segment", F.lit(en.POOLED_KEY))
    return (rows.join(oof, ["timestamp", "id"], "left")
            .select("timestamp", "id",
                    F.when(F.col("y").isNotNull(), F.col("_oof"))
                    .otherwise(fit.predict_full()).alias("prediction"),
                    F.when(F.col("y").isNotNull(), F.lit("oof")).otherwise(F.lit("full"))
                    .alias("source")))


def diagnostics(fit: en.FittedCV, target: str = "y") -> DataFrame:
    """Penalties, sparsity and training / out-of-fold fit quality of a pooled model."""
    seg_fit = next(iter(fit.result.segments.values()))
    nonzero = int((seg_fit.full.weights != 0).sum())
    rows = fit.rows.select(F.col(target).alias("y"), fit.predict_full().alias("train"),
                           fit.predict_oof().alias("cv"))
    return rows.agg(
        pearson("train", "y").alias("train_correlation"),
        r_score("y", "train").alias("train_r_score"),
        pearson("cv", "y").alias("cv_correlation"),
        r_score("y", "cv").alias("cv_r_score")).select(
        F.lit(float(seg_fit.full.l1_ratio)).alias("l1_ratio"),
        F.lit(float(seg_fit.full.alpha)).alias("alpha"),
        F.lit(nonzero).cast("int").alias("nonzero"),
        F.lit(nonzero == 0).alias("rejected"),
        "train_correlation", "train_r_score", "cv_correlation", "cv_r_score")


def segment_diagnostics(fit: en.FittedCV, target: str) -> DataFrame:
    """Per segment: penalties, sparsity and training / out-of-fold fit quality."""
    spark = fit.rows.sparkSession
    meta = spark.createDataFrame(
        [(str(seg), float(sf.full.l1_ratio), float(sf.full.alpha), int((sf.full.weights != 0).sum()))
         for seg, sf in fit.result.segments.items()],
        "segment string, l1_ratio double, alpha double, nonzero int")
    rows = fit.rows.select(F.col(fit.segment_col).cast("string").alias("segment"),
                           F.col(target).alias("y"), fit.predict_full().alias("train"),
                           fit.predict_oof().alias("cv"))
    quality = rows.groupBy("segment").agg(
        pearson("train", "y").alias("train_correlation"),
        r_score("y", "train").alias("train_r_score"),
        pearson("cv", "y").alias("cv_correlation"),
        r_score("y", "cv").alias("cv_r_score"))
    return (F.broadcast(meta).join(quality, "segment", "left")
            .withColumn("rejected", F.col("nonzero") == 0))


def fit_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(EnsembleData(PanelContext(spark, root)).cv)


def segmented_model(spark: SparkSession, root: str) -> DataFrame:
    data = EnsembleData(PanelContext(spark, root))
    rows = data.all_rows.withColumn("sign_segment", sign_label("raw_" + CLASS_PRIMARY))
    fit = en.fit_cv(rows.where(F.col("y").isNotNull()), B, "y", "timestamp",
                    segment_col="sign_segment")
    return rows.select("timestamp", "id", F.col("sign_segment").alias("segment"),
                       fit.predict_full().alias("prediction"))


# ---------------------------------------------------------------- stored models

def coefficient_report(spark: SparkSession, root: str) -> DataFrame:
    """Each stored model's intercept, then its non-zero terms by magnitude."""
    from factorframe.sources.tables import Tables
    terms = Tables(spark, root).model_terms().dropDuplicates(["run_id", "stage", "segment", "term"])
    model = ["run_id", "stage", "segment"]
    intercepts = terms.where(F.col("term") == INTERCEPT).withColumn("position", F.lit(0))
    others = terms.where((F.col("term") != INTERCEPT) & (F.col("weight") != 0))
    w = Window.partitionBy(*model).orderBy(F.abs("weight"), "term")
    others = others.withColumn("position", F.row_number().over(w))
    return (intercepts.unionByName(others)
            .select(*model, "term", "weight", F.col("position").cast("int")))


def linear_predict(spark: SparkSession, root: str) -> DataFrame:
    """Each run's stored pooled alpha-stage model applied to every clean test
    row; the (small, fixed-size) coefficient table becomes one expression per run."""
    from factorframe.operators.scoring import with_runs
    from factorframe.schema import FACTORS
    from factorframe.functions.normal import double_sql
    ctx = PanelContext(spark, root)
    terms = (ctx.tables.model_terms()
             .where((F.col("stage") == "alpha") & F.col("segment").isNull())
             .dropDuplicates(["run_id", "term"]).select("run_id", "term", "weight")
             .limit(nz.MAX_LOOKUP_ROWS + 1).collect())
    if len(terms) > nz.MAX_LOOKUP_ROWS:
        raise ValueError("too many stored terms")
    models: dict = {}
    for r in terms:
        models.setdefault(r["run_id"], []).append((r["term"], r["weight"]))
    known = set(FACTORS)
    used = sorted({t for ts in models.values() for t, _ in ts if t in known})
    test = ctx.test(used, with_target=False)
    if not models:
        return test.select(F.lit(None).cast("bigint").alias("run_id"), "timestamp", "id",
                           F.lit(None).cast("double").alias("prediction")).limit(0)
    branches = []
    for run, ts in sorted(models.items()):
        expr = ["0D"]
        for t, w in ts:
            if t == INTERCEPT:
                expr.append(double_sql(float(w)))
            elif t in known and w != 0:
                expr.append(f"{double_sql(float(w))} * coalesce(`{t}`, 0D)")
        branches.append(f"WHEN run_id = {int(run)} THEN {' + '.join(expr)}")
    rows = with_runs(test, sorted(models))
    return rows.select("run_id", "timestamp", "id",
                       F.expr("CASE " + " ".join(branches) + " END").alias("prediction"))


# ---------------------------------------------------------------- segmented factor model

class SegmentedFactorModel:
    """The five-stage segmented factor model fitted on the training half.

    Stages are fitted lazily and each keeps its fitted rows, so a job that
    needs only the market stage never fits the others.  Stage labels that
    need twenty rows ahead can leave a short training history with fewer than
    five time blocks; some of the five folds are then empty.
    """

    def __init__(self, ctx: PanelContext):
        self.ctx = ctx
        self.width, _ = time_blocks(ctx.split)

    def _fit(self, rows: DataFrame, features, target: str, segment_col: str | None = None):
        return en.fit_cv(self._blocks(rows), features, target, "block", segment_col=segment_col,
                         least_groups=2)

    def _blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn("block", block_column(self.width))

    @cached_property
    def medians(self) -> DataFrame:
        return nz.collected(nz.group_medians(self.ctx.train(A, with_target=False), A))

    @cached_property
    def _normalized(self):
        return nj.normalized_training(self.ctx, self.medians)

    @cached_property
    def features(self) -> DataFrame:
        """Training rows: 34 features, raw class, sign segment and y."""
        wide, _ = self._normalized
        return cut_lineage(wide.withColumn("sign_segment", sign_label("raw_" + CLASS_PRIMARY)))

    @property
    def lookup(self) -> nz.RangeLookup:
        return self._normalized[1]

    @cached_property
    def period_features(self) -> DataFrame:
        """Per training period: mean normal score of each imputed factor (before
        period scaling, 0 when none) and the mean y (0 when none)."""
        train = self.ctx.train(A)
        imputed = nz.impute_medians(train, self.medians, A)
        z = nz.gaussianize(imputed, self.lookup, A)
        means = z.groupBy("timestamp").agg(
            *[F.coalesce(F.avg(f), F.lit(0.0)).alias(f) for f in A],
            F.coalesce(F.avg("y"), F.lit(0.0)).alias("y"))
        return nz.collected(means)

    @cached_property
    def decomposition(self) -> DataFrame:
        return cut_lineage(risk.decompose(self.ctx.labelled_train([])))

    @cached_property
    def dispersion_by_period(self) -> DataFrame:
        rows = self.decomposition
        return nz.collected(risk.period_dispersion(rows).select("timestamp", "dispersion"))

    # stage fits
    @cached_property
    def market(self) -> en.FittedCV:
        return self._fit(self.period_features, A, "y")

    @cached_property
    def labelled_features(self) -> DataFrame:
        d = self.decomposition.select("timestamp", "id", "y", "m", "beta", "alpha", "dispersion", "rel_dev")
        return self.features.drop("y").join(d, ["timestamp", "id"])

    @cached_property
    def beta(self) -> en.FittedCV:
        return self._fit(self.labelled_features, A_WITH_SQUARES, "beta", "sign_segment")

    @cached_property
    def dispersion(self) -> en.FittedCV:
        rows = self.period_features.drop("y").join(self.dispersion_by_period, "timestamp")
        return self._fit(rows, A, "dispersion")

    @cached_property
    def volatility(self) -> en.FittedCV:
        return self._fit(self.labelled_features, A_WITH_SQUARES, "rel_dev", "sign_segment")

    def kept_prediction(self, fit: en.FittedCV, rows: DataFrame, target: str, name: str,
                        keys=("timestamp", "id")) -> DataFrame:
        """Out-of-fold prediction where the target is known (and the row was
        fitted), the segment's refit model elsewhere."""
        keys = list(keys)
        oof = fit.rows.select(*keys, fit.predict_oof().alias("_oof"))
        seg = fit.segment_col
        if seg not in rows.columns:
            rows = rows.withColumn(seg, F.lit(en.POOLED_KEY))
        return (rows.join(oof, keys, "left")
                .withColumn(name, F.when(F.col("_oof").isNotNull(), F.col("_oof"))
                            .otherwise(fit.predict_full()))
                .drop("_oof"))

    @cached_property
    def relative_alpha_rows(self) -> DataFrame:
        rows = self.kept_prediction(self.volatility, self.labelled_features, "rel_dev", "rel_vol")
        return cut_lineage(risk.relative_alpha(rows, "rel_vol"))

    @cached_property
    def alpha(self) -> en.FittedCV:
        return self._fit(self.relative_alpha_rows, A, "rel_alpha")


def _model_table(spark: SparkSession, fit: en.FittedCV) -> DataFrame:
    return spark.createDataFrame(en.coefficient_rows(fit.result), en.COEFFICIENT_SCHEMA)


def market_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_table(spark, SegmentedFactorModel(PanelContext(spark, root)).market)


def beta_model(spark: SparkSession, root: str) -> DataFrame:
    """Beta models per sign segment.  A segment with too few rows for a model has one
    row, an intercept without a weight."""
    result = SegmentedFactorModel(PanelContext(spark, root)).beta.result
    missing = [(s, None, None, INTERCEPT, None) for s in SIGN_SEGMENTS if s not in result.segments]
    return spark.createDataFrame(en.coefficient_rows(result) + missing, en.COEFFICIENT_SCHEMA)


def dispersion_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_table(spark, SegmentedFactorModel(PanelContext(spark, root)).dispersion)


def volatility_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_table(spark, SegmentedFactorModel(PanelContext(spark, root)).volatility)


def relative_alpha(spark: SparkSession, root: str) -> DataFrame:
    model = SegmentedFactorModel(PanelContext(spark, root))
    return model.relative_alpha_rows.select("timestamp", "id", "rel_vol", "rel_alpha")


def alpha_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_table(spark, SegmentedFactorModel(PanelContext(spark, root)).alpha)


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what the jobs above return.

TIME_BLOCK_FOLDS_SQL = f"""WITH {q.clean_cte([], with_target=False)}, {q.SPLIT_CTE}, {q.train_cte()},
t AS (SELECT DISTINCT timestamp FROM train),
w AS (SELECT CAST(ceil((max(timestamp) - min(timestamp) + 1) / 5.0) AS INTEGER) AS width FROM t)
SELECT timestamp, CAST(floor(timestamp / width) AS INTEGER) AS block FROM t, w"""

COEFFICIENT_REPORT_SQL = """WITH t AS (SELECT DISTINCT run_id, stage, segment, term, weight FROM model_terms)
SELECT run_id, stage, segment, term, weight, 0 AS position FROM t WHERE term = '(intercept)'
UNION ALL
SELECT run_id, stage, segment, term, weight,
       CAST(row_number() OVER (PARTITION BY run_id, stage, segment ORDER BY abs(weight), term) AS INTEGER)
FROM t WHERE term <> '(intercept)' AND weight <> 0"""

LINEAR_PREDICT_SQL = f"""WITH {q.clean_cte(FACTORS_ALL, with_target=False)}, {q.SPLIT_CTE}, {q.test_cte()},
m AS (SELECT DISTINCT run_id, term, weight FROM model_terms WHERE stage = 'alpha' AND segment IS NULL),
tl AS ({q.long_union('test', ['timestamp', 'id'], FACTORS_ALL)}),
p AS (SELECT m.run_id, tl.timestamp, tl.id, sum(m.weight * coalesce(tl.value, 0)) AS s
      FROM m JOIN tl ON tl.factor = m.term GROUP BY ALL),
ic AS (SELECT run_id, sum(weight) AS b FROM m WHERE term = '(intercept)' GROUP BY ALL),
g AS (SELECT r.run_id, t.timestamp, t.id FROM (SELECT DISTINCT run_id FROM m) r CROSS JOIN test t)
SELECT g.run_id, g.timestamp, g.id, coalesce(ic.b, 0) + coalesce(p.s, 0) AS prediction
FROM g LEFT JOIN p USING (run_id, timestamp, id) LEFT JOIN ic USING (run_id)"""


def stage_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Fit quality of every stage model of the segmented factor model."""
    model = SegmentedFactorModel(PanelContext(spark, root))
    stages = [("market", model.market, "y"), ("beta", model.beta, "beta"),
              ("dispersion", model.dispersion, "dispersion"),
              ("volatility", model.volatility, "rel_dev"), ("alpha", model.alpha, "rel_alpha")]
    parts = [segment_diagnostics(fit, target).withColumn("stage", F.lit(stage))
             for stage, fit, target in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "segment", "l1_ratio", "alpha", "nonzero", "rejected",
                      "train_correlation", "train_r_score", "cv_correlation", "cv_r_score")
