"""Streaming jobs over the panel and the forecast log.

Each job reads its table as a file stream with the declared schema, processes
every available micro-batch with a checkpoint under the shared checkpoint
root, and returns the table it keeps current.  Locations are stable per
source, so running a job again resumes from its checkpoint instead of
re-applying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators.forecasting import SEGMENTED, ForecastBundle
from factorframe.plans.context import PanelContext
from factorframe.plans.model_jobs import A, B
from factorframe.plans.pipeline_jobs import fit_bundle
from factorframe.plans.score_jobs import ScoreContext
from factorframe.schema import PANEL_SCHEMA
from factorframe.sources.panel import as_mapped_panel, table_location
from factorframe.sources.versions import VersionedTable, publish, published
from factorframe.streaming.ledger_stream import (ingest_ledger_stream, running_score_stream,
                                                 score_period_stream)
from factorframe.streaming.panel_stream import ingest_panel_stream, merge_panel_batch
from factorframe.streaming.sources import read_stream, run_available


def _where(spark: SparkSession, name: str, source: str) -> str:
    return table_location(spark, name, source)


def stream_panel_ingest(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    source = ctx.tables.path("panel")
    base = _where(spark, "panel_stream", source)
    table = ingest_panel_stream(spark, source, f"{base}/table", f"{base}/quarantine",
                                f"{base}/checkpoint")
    return as_mapped_panel(table)


def stream_ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    ctx = ScoreContext(spark, root)
    source = ctx.tables.path("forecasts")
    base = _where(spark, "ledger_stream", source)
    return ingest_ledger_stream(spark, source, f"{base}/ledger", f"{base}/checkpoint")


def stream_period_score(spark: SparkSession, root: str) -> DataFrame:
    ctx = ScoreContext(spark, root)
    source = ctx.tables.path("forecasts")
    base = _where(spark, "period_score_stream", source)
    return score_period_stream(spark, source, ctx.truth(), ctx.run_ids(), f"{base}/ledger",
                               f"{base}/summaries", f"{base}/checkpoint")


def stream_running_score(spark: SparkSession, root: str) -> DataFrame:
    ctx = ScoreContext(spark, root)
    source = ctx.tables.path("forecasts")
    base = _where(spark, "running_score_stream", source)
    return running_score_stream(spark, source, ctx.truth(), ctx.run_ids(), f"{base}/ledger",
                                f"{base}/summaries", f"{base}/checkpoint")


def forecast_stream(spark: SparkSession, bundle: ForecastBundle, cut: int, source: str, base: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Forecast periods from ``cut`` on as their cross-sections arrive.

    Arriving rows are merged into a panel table.  Every period that a batch
    touches is then forecast whole from that table and the bundle, without any
    fitting, and replaced, so a late row renews its own period's forecasts.
    """
    panel, forecasts = f"{base}/panel", VersionedTable(spark, f"{base}/forecasts")

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.where(F.col("timestamp") >= F.lit(cut))
        if rows.isEmpty():  # training periods only: nothing to forecast
            return
        merge_panel_batch(rows, panel, f"{base}/quarantine", epoch)
        periods = VersionedTable(spark, panel).parts_of(rows).select("timestamp", "id", *A)
        forecasts.replace(bundle.forecast(periods, SEGMENTED))

    run_available(read_stream(spark, source, PANEL_SCHEMA, max_files_per_trigger), handle,
                  f"{base}/checkpoint")
    found = forecasts.read()
    if found is None:
        return spark.createDataFrame([], "timestamp int, id bigint, y_hat double")
    return found.select("timestamp", "id", "y_hat")


def stream_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast test periods as they arrive, with the saved forecasters.  The stream keeps
    to the version it began with; forecasters are only fitted where none are saved."""
    ctx = PanelContext(spark, root)
    source = ctx.tables.path("panel")
    base, models = _where(spark, "forecast_stream", source), _where(spark, "forecast_bundle", source)
    version = published(spark, base)
    if version is None:
        version = published(spark, models) or fit_bundle(ctx.stored(A + B)).save(models)
        publish(spark, base, version)
    return forecast_stream(spark, ForecastBundle.load(spark, models, version), ctx.split.cut, source, base)
