"""End-to-end forecasting pipelines.

* The segmented factor model normalises the 17 factors globally, fits market,
  beta (per sign class), dispersion, volatility (per sign class) and alpha
  stages on the training half, and forecasts each test row as
  dispersion × relative volatility × relative alpha, clipped and centred per
  period.
* The class ensemble runs one model chain per technical_22 class and a pooled
  one, all segments in the same Spark jobs (``segment`` is part of every key),
  and blends the pooled and class forecasts with non-negative weights.

Both pipelines accept training histories too short for five cross-validation
groups by using one fold per group (at least two).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.functions.labels import sign_label
from factorframe.functions.stats import r_score
from factorframe.operators import elastic_net as en
from factorframe.operators import normalize as nz
from factorframe.operators import forecasting, risk, scoring
from factorframe.operators.classes import POOLED
from factorframe.operators.forecasting import ENSEMBLE, SEGMENTED, ForecastBundle
from factorframe.operators.split import TimeSplit
from factorframe.plans import normalize_jobs as nj
from factorframe.plans.context import PanelContext
from factorframe.plans.model_jobs import A, B, SegmentedFactorModel, segment_diagnostics
from factorframe.schema import CLASS_PRIMARY, CLASS_VALUES
from factorframe.session import cut_lineage
from factorframe.sources.panel import table_location

KEYS = ["timestamp", "id"]
COMPONENTS = ["alpha_component", "market_component", "beta_component",
              "alpha_plus_market", "alpha_plus_beta", "alpha_plus_constant"]


# ---------------------------------------------------------------- segmented factor model

def _period_means(z: DataFrame, factors, by=("timestamp",)) -> DataFrame:
    return nz.small_table(z.groupBy(*by).agg(
        *[F.coalesce(F.avg(f), F.lit(0.0)).alias(f) for f in factors]))


def _components(df: DataFrame, market_intercept: float) -> DataFrame:
    a = F.col("dispersion_pred") * F.col("rel_vol") * F.col("rel_alpha_pred")
    df = df.withColumn("alpha_component", a)
    df = df.withColumn("market_component", F.col("market_pred") * F.col("beta_pred"))
    df = df.withColumn("beta_component", F.lit(market_intercept) * F.col("beta_pred"))
    return df.withColumns({
        "alpha_plus_market": F.col("alpha_component") + F.col("market_component"),
        "alpha_plus_beta": F.col("alpha_component") + F.col("beta_component"),
        "alpha_plus_constant": F.col("alpha_component") + F.lit(market_intercept)})


def _market_intercept(model: SegmentedFactorModel) -> float:
    return float(next(iter(model.market.result.segments.values())).full.intercept)


def training_components(model: SegmentedFactorModel) -> DataFrame:
    """The six component forecasts on training rows from out-of-fold stage
    predictions (the refit model where a stage label is missing)."""
    rows = model.relative_alpha_rows
    market = model.kept_prediction(model.market, model.period_features.select("timestamp", *A),
                                   "y", "market_pred", keys=["timestamp"]).select("timestamp", "market_pred")
    disp_rows = model.period_features.select("timestamp", *A)
    disp = model.kept_prediction(model.dispersion, disp_rows, "dispersion", "dispersion_pred",
                                 keys=["timestamp"]).select("timestamp", "dispersion_pred")
    rows = model.kept_prediction(model.beta, rows, "beta", "beta_pred")
    rows = model.kept_prediction(model.alpha, rows, "rel_alpha", "rel_alpha_pred")
    rows = rows.join(nz.small_table(market), "timestamp", "left").join(nz.small_table(disp), "timestamp", "left")
    return cut_lineage(_components(rows, _market_intercept(model)), "train-components")


def test_components(model: SegmentedFactorModel, test: DataFrame | None = None) -> DataFrame:
    """Stage predictions and the six components on every clean test row (or
    the given clean rows of whole test periods), from training lookups and
    refit models only (test y is never read by them)."""
    if test is None:
        test = model.ctx.test(A)
    imputed = nz.impute_medians(test, model.medians, A).withColumn("sign_segment", sign_label(CLASS_PRIMARY))
    z = cut_lineage(nz.gaussianize(imputed, model.lookup, A), "test-scores")
    period = _period_means(z, A)
    period = en.apply_model(model.dispersion, period, "dispersion_pred")
    period = en.apply_model(model.market, period, "market_pred").select(
        "timestamp", "dispersion_pred", "market_pred")
    rows = nz.add_squares(nz.scale_cross_sections(z, A), A)
    rows = rows.join(nz.small_table(period), "timestamp", "left")
    rows = en.apply_model(model.volatility, rows, "rel_vol")
    rows = en.apply_model(model.alpha, rows, "rel_alpha_pred")
    rows = en.apply_model(model.beta, rows, "beta_pred")
    return cut_lineage(_components(rows, _market_intercept(model)), "test-components")


def segmented_forecasts(model: SegmentedFactorModel) -> DataFrame:
    """Test-half forecasts of a fitted model, with the returns they are for."""
    test = model.ctx.test(A)
    found = fitted_bundle(model.ctx.spark, segmented=model, forecast_only=True).forecast(
        test.drop("y"), SEGMENTED)
    return test.select(*KEYS, "y").join(found, KEYS)


def segmented_factor_forecast(spark: SparkSession, root: str) -> DataFrame:
    return segmented_forecasts(SegmentedFactorModel(PanelContext(spark, root).stored(A)))


def forecast_components(spark: SparkSession, root: str) -> DataFrame:
    model = SegmentedFactorModel(PanelContext(spark, root).stored(A))
    return training_components(model).select("timestamp", "id", "y", *COMPONENTS)


def component_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """R-score of each component forecast, out-of-fold on the training half
    ('cv') and on the held-out test half ('test')."""
    model = SegmentedFactorModel(PanelContext(spark, root).stored(A))
    parts = []
    for sample, rows in (("cv", training_components(model)), ("test", test_components(model))):
        long = (rows.where(F.col("y").isNotNull()).select("y", *COMPONENTS)
                .unpivot(["y"], COMPONENTS, "component", "y_hat")
                .where(F.col("y_hat").isNotNull()))
        parts.append(long.groupBy("component").agg(
            F.count(F.lit(1)).alias("n"), r_score("y", "y_hat").alias("r_score"))
            .withColumn("sample", F.lit(sample)))
    return parts[0].unionByName(parts[1]).select("sample", "component", "n", "r_score")


# ---------------------------------------------------------------- class ensemble

class ClassEnsembleModel:
    """Model chains for the pooled panel and each technical_22 class, fitted
    together with ``segment`` in every key, and their non-negative blend."""

    def __init__(self, ctx: PanelContext):
        self.ctx = ctx

    def _fit(self, rows, features, target, **kw) -> en.FittedCV:
        return en.fit_cv(rows, features, target, "timestamp", segment_col=kw.pop("segment_col", "segment"),
                         least_groups=2, **kw)

    @cached_property
    def lookup(self) -> nz.RangeLookup:
        rows = nj.with_class_segments(self.ctx.train(B, with_target=False))
        return nz.RangeLookup.from_table(nz.fit_ranges(rows, B, segment="segment"), ["segment", "factor"])

    def scores(self, rows: DataFrame) -> DataFrame:
        """Per-segment normal scores; technical_22 is constant (0) inside a class."""
        z = nz.gaussianize(nj.with_class_segments(rows), self.lookup, B, segment="segment")
        return z.withColumn(CLASS_PRIMARY, F.when(F.col("segment") == POOLED, F.col(CLASS_PRIMARY))
                            .otherwise(F.lit(0.0)))

    @cached_property
    def train_scores(self) -> DataFrame:
        return cut_lineage(self.scores(self.ctx.train(B)))

    @cached_property
    def period_features(self) -> DataFrame:
        """Per segment and period: mean score of each factor before zero-filling
        (0 when none) and the mean y (0 when none)."""
        z = self.train_scores
        return nz.collected(z.groupBy("segment", "timestamp").agg(
            *[F.coalesce(F.avg(f), F.lit(0.0)).alias(f) for f in B],
            F.coalesce(F.avg("y"), F.lit(0.0)).alias("y")))

    @cached_property
    def labelled(self) -> DataFrame:
        """Labelled rows with their segment's market return, forward beta,
        alpha, dispersion and relative deviation."""
        rows = self.train_scores.fillna(0.0, subset=B).where(F.col("y").isNotNull())
        return cut_lineage(risk.decompose(rows, by=["segment", "timestamp"], entity=["id"]))

    @cached_property
    def market(self) -> en.FittedCV:
        return self._fit(self.period_features, B, "y")

    @cached_property
    def beta(self) -> en.FittedCV:
        return self._fit(self.labelled, B, "beta")

    @cached_property
    def dispersion_by_period(self) -> DataFrame:
        return nz.collected(risk.period_dispersion(self.labelled, ["segment", "timestamp"])
                            .select("segment", "timestamp", "dispersion"))

    @cached_property
    def dispersion(self) -> en.FittedCV:
        rows = self.period_features.drop("y").join(self.dispersion_by_period, ["segment", "timestamp"])
        return self._fit(rows, B, "dispersion")

    @cached_property
    def volatility(self) -> en.FittedCV:
        return self._fit(self.labelled, B, "rel_dev")

    @cached_property
    def alpha_rows(self) -> DataFrame:
        rows = en.apply_model(self.volatility, self.labelled, "rel_vol")
        return cut_lineage(risk.relative_alpha(rows, "rel_vol"))

    @cached_property
    def alpha(self) -> en.FittedCV:
        return self._fit(self.alpha_rows, B, "rel_alpha")

    @cached_property
    def stack_rows(self) -> DataFrame:
        """Per labelled row: y, the pooled chain's forecast and its class chain's."""
        oof = self.alpha.rows.select("segment", *KEYS, self.alpha.predict_oof().alias("_oof"))
        rows = (self.alpha_rows.join(oof, ["segment"] + KEYS, "left")
                .withColumn("rel_alpha_pred", F.coalesce(F.col("_oof"), self.alpha.predict_full()))
                .withColumn("forecast", F.col("dispersion") * F.col("rel_vol") * F.col("rel_alpha_pred")))
        wide = rows.groupBy(*KEYS).agg(
            F.first("y").alias("y"),
            F.max(F.when(F.col("segment") == POOLED, F.col("forecast"))).alias("pooled"),
            F.max(F.when(F.col("segment") != POOLED, F.col("forecast"))).alias("class"))
        return cut_lineage(wide)

    @cached_property
    def stack(self) -> en.FittedCV:
        return en.fit_cv(self.stack_rows, ["pooled", "class"], "y", "timestamp",
                         fit_intercept=False, positive=True, least_groups=2)

    def stages(self) -> dict[str, tuple[en.FittedCV, str]]:
        """Every stage's fit and its target."""
        return {"market": (self.market, "y"), "beta": (self.beta, "beta"),
                "dispersion": (self.dispersion, "dispersion"), "volatility": (self.volatility, "rel_dev"),
                "alpha": (self.alpha, "rel_alpha"), "stack": (self.stack, "y")}

    def forecasts(self) -> DataFrame:
        """Test-half forecasts, with the returns they are for."""
        test = self.ctx.test(B)
        found = fitted_bundle(self.ctx.spark, ensemble=self, forecast_only=True).forecast(
            test.drop("y"), ENSEMBLE)
        return test.select(*KEYS, "y").join(found, KEYS)


# ---------------------------------------------------------------- saved forecasters

SEGMENT_VALUES = {"neg": -0.5, "zero": 0.0, "pos": 0.5, "-0.5": -0.5, "0": 0.0, "0.5": 0.5, POOLED: None}
FORECAST_STAGES = ("dispersion", "volatility", "alpha", "stack")


def fitted_bundle(spark: SparkSession, segmented: SegmentedFactorModel | None = None,
                  ensemble: ClassEnsembleModel | None = None, forecast_only: bool = False) -> ForecastBundle:
    """Fitted forecasters as the tables that scoring needs.  ``forecast_only`` leaves out
    the stages that forecasts don't use, so that they need not be fitted."""
    def terms(kind: str, model, stages) -> list[tuple]:
        return [(ForecastBundle.KINDS.index(kind), stage, SEGMENT_VALUES[segment], term, weight, ratio, alpha)
                for stage in stages if stage != "stack"
                for segment, ratio, alpha, term, weight in en.coefficient_rows(getattr(model, stage).result)]

    stages = [s for s in ("market", "beta", *FORECAST_STAGES) if s in FORECAST_STAGES or not forecast_only]
    rows, ranges = [], []
    if segmented:
        rows += terms(SEGMENTED, segmented, stages)
        ranges.append(segmented.lookup.table(spark).withColumn("segment", F.lit(None).cast("string")))
    if ensemble:
        rows += terms(ENSEMBLE, ensemble, stages)
        ranges.append(ensemble.lookup.table(spark))
        for _, ratio, alpha, term, weight in en.coefficient_rows(ensemble.stack.result):
            # Rows of no class have the pooled forecast only.
            rows += [(ForecastBundle.KINDS.index(ENSEMBLE), "stack", value, term, weight, ratio, alpha)
                     for value in ([None] if term == "pooled" else []) + CLASS_VALUES]
    medians = segmented.medians if segmented else spark.createDataFrame(
        [], "technical_22 double, technical_34 double, factor string, median double, n long")
    columns = ["segment", "factor", "bucket", "lo", "hi", "z"]
    found = ranges[0].select(columns)
    for more in ranges[1:]:
        found = found.union(more.select(columns))
    return ForecastBundle(medians, found, spark.createDataFrame(
        rows, f"{forecasting.TERMS}, l1_ratio double, alpha double"))


def fit_bundle(ctx: PanelContext) -> ForecastBundle:
    """Fit both forecasters on the training half."""
    return fitted_bundle(ctx.spark, SegmentedFactorModel(ctx), ClassEnsembleModel(ctx))


def forecast_bundle_restore(spark: SparkSession, root: str) -> DataFrame:
    """Save both fitted forecasters, read them back, and forecast the test half from
    the saved tables and the test features alone."""
    ctx = PanelContext(spark, root).stored(A + B)
    path = table_location(spark, "forecast_bundle", ctx.tables.path("panel"))
    bundle = ForecastBundle.load(spark, path, fit_bundle(ctx).save(path))
    parts = [bundle.forecast(ctx.test(factors, with_target=False), kind).select(F.lit(kind).alias("kind"), "*")
             for kind, factors in ((SEGMENTED, A), (ENSEMBLE, B))]
    return parts[0].union(parts[1])


def stored_run_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Test-half forecasts of every stored run, from raw factors to the final forecast.
    Medians and value ranges come from the training half; nothing is fitted to returns."""
    ctx = PanelContext(spark, root).stored(A + B)
    kinds = ctx.tables.runs().select("run_id", "kind")

    def models(kind: str) -> forecasting.StoredModels:
        return forecasting.StoredModels(ctx.tables.model_terms().join(
            kinds.where(F.col("kind") == kind), "run_id", "left_semi"))

    medians = nz.collected(nz.group_medians(ctx.train(A, with_target=False), A))
    imputed = nz.impute_medians(ctx.train(A, with_target=False), medians, A)
    ranges = nz.RangeLookup.from_table(nz.fit_ranges(imputed, A), ["factor"])
    segmented = forecasting.segmented_forecasts(ctx.test(A, with_target=False), medians, ranges, models(SEGMENTED))
    ensemble = forecasting.ensemble_forecasts(ctx.test(B, with_target=False), ClassEnsembleModel(ctx).lookup,
                                              models(ENSEMBLE))
    columns = ["run_id", *KEYS, "y_hat"]
    return segmented.select(columns).union(ensemble.select(columns))


def walk_forward_forecast(spark: SparkSession, root: str, blocks: int = 5) -> DataFrame:
    """Forecast the test half in consecutive blocks of periods, each with a segmented
    model fitted anew on everything before it.  Blocks don't need each other, so they are
    worked on at the same time."""
    ctx = PanelContext(spark, root).stored(A)
    periods = sorted(row[0] for row in ctx.clean([], with_target=False).select("timestamp").distinct().collect())
    start = periods.index(ctx.split.cut)
    test = periods[start:]

    def forecast(block: int) -> DataFrame | None:
        own = [p for at, p in enumerate(test) if at * blocks // len(test) == block]
        if not own:
            return None
        earlier = periods[:periods.index(own[0])]
        split = TimeSplit(len(earlier) + len(own), own[0], earlier[0], earlier[-1])
        rows = segmented_forecasts(SegmentedFactorModel(PanelContext(spark, root, split, own[-1], ctx.written)))
        return cut_lineage(rows.select(
            *KEYS, F.lit(block).alias("block"), F.lit(earlier[-1]).alias("trained_through"), "y", "y_hat"),
            "walk-forward")

    with ThreadPoolExecutor(blocks) as at_once:
        running = [at_once.submit(inheritable_thread_target(spark)(forecast), block) for block in range(blocks)]
        parts = [block.result() for block in running]
    return reduce(DataFrame.union, [part for part in parts if part is not None])


# ---------------------------------------------------------------- class-ensemble reports

def class_ensemble_train(spark: SparkSession, root: str) -> DataFrame:
    """All models of the class ensemble: one row per segment, stage and term.  The class
    column is the same for all rows of a class and no term of its models."""
    stages = ClassEnsembleModel(PanelContext(spark, root).stored(B)).stages()
    rows = [(segment, stage, *row) for stage, (fit, _) in stages.items()
            for segment, *row in en.coefficient_rows(fit.result)
            if segment == POOLED or row[2] != CLASS_PRIMARY]
    return spark.createDataFrame(rows, "segment string, stage string, l1_ratio double, alpha double, "
                                       "term string, weight double")


def class_ensemble_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Penalties, sparsity and fit quality of each of the ensemble's models; a model that
    could not be fitted has its row count only."""
    stages = ClassEnsembleModel(PanelContext(spark, root).stored(B)).stages()
    sizes = [(segment, stage, fit.sizes.get(segment, 0)) for stage, (fit, _) in stages.items()
             for segment in (nj.CLASS_SEGMENTS if stage != "stack" else [POOLED])]
    found = reduce(DataFrame.unionByName, [
        segment_diagnostics(fit, target).withColumn("stage", F.lit(stage)) for stage, (fit, target) in stages.items()])
    return (spark.createDataFrame(sizes, "segment string, stage string, n long")
            .join(found, ["segment", "stage"], "left")
            .select("segment", "stage", "n", "l1_ratio", "alpha", "nonzero", "rejected", "train_correlation",
                    "train_r_score", "cv_correlation", "cv_r_score"))


def class_ensemble_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ClassEnsembleModel(PanelContext(spark, root).stored(B)).forecasts()


def fitted_forecast_score(spark: SparkSession, root: str) -> DataFrame:
    """Scores of both fitted forecasts per test period and over the whole half.
    Rows without a forecast count as a forecast of 0."""
    ctx = PanelContext(spark, root).stored(A + B)
    forecasts = {"segmented_factor": segmented_forecasts(SegmentedFactorModel(ctx)),
                 "class_ensemble": ClassEnsembleModel(ctx).forecasts()}
    ledgers = [rows.where(F.col("y").isNotNull()).select(
        F.lit(kind).alias("kind"), "timestamp", F.col("y").cast("double").alias("y"),
        F.coalesce("y_hat", F.lit(0.0)).alias("y_hat")) for kind, rows in forecasts.items()]
    return scoring.scores_with_total(cut_lineage(ledgers[0].union(ledgers[1]), "fitted-ledgers"), ["kind"])


def stack_nonnegative(spark: SparkSession, root: str) -> DataFrame:
    """Blend weights of the pooled and class forecasts (non-negative, no
    intercept), with the chosen penalties."""
    model = ClassEnsembleModel(PanelContext(spark, root).stored(B))
    rows = [(l1, a, t, w) for _, l1, a, t, w in en.coefficient_rows(model.stack.result)]
    names = {"pooled": "pooled", "class": "class"}
    rows = [(l1, a, names.get(t, t), w) for l1, a, t, w in rows]
    return spark.createDataFrame(rows, "l1_ratio double, alpha double, term string, weight double")
