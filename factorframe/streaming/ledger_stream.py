"""Streaming maintenance of the forecast ledger and of backtest scores.

Every micro-batch is merged into the latest-forecast ledger.  For scores, the
moments of each run's submitted forecasts are kept per period: those of the
periods that a batch touches are computed anew from the ledger and replaced.
Scores by period follow from them directly, and a run's pooled score by merging
its periods.  The state has one row per run and period, however many forecasts
arrive.  Nothing is added up from batch to batch, so stops, replays and late
submissions leave exact scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators import scoring
from factorframe.schema import FORECASTS_SCHEMA
from factorframe.session import cut_lineage
from factorframe.sources.ledger import read_ledger, upsert_ledger
from factorframe.sources.versions import VersionedTable
from factorframe.streaming.sources import read_stream, run_available


def ingest_ledger_stream(spark: SparkSession, source: str, ledger: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, FORECASTS_SCHEMA, max_files_per_trigger)
    run_available(stream, lambda df, epoch: upsert_ledger(df, ledger), checkpoint)
    return read_ledger(spark, ledger)


def _keep_summaries(spark: SparkSession, source: str, truth: DataFrame, ledger: str, summaries: str,
                    checkpoint: str, max_files_per_trigger: int | None) -> DataFrame:
    """Moments of the submitted forecasts per run and period, after all that has arrived."""
    table, by = VersionedTable(spark, summaries), ["run_id", "timestamp"]

    def summarize(latest: DataFrame) -> DataFrame:
        return scoring.submitted_summary(scoring.pair_with_truth(latest, truth), by)

    def handle(batch: DataFrame, epoch: int) -> None:
        upsert_ledger(batch, ledger)
        periods = table.list_parts(batch)
        table.replace(summarize(read_ledger(spark, ledger).where(F.col("timestamp").isin(periods))), periods)

    run_available(read_stream(spark, source, FORECASTS_SCHEMA, max_files_per_trigger), handle, checkpoint)
    found = table.read()
    return summarize(read_ledger(spark, ledger).limit(0)) if found is None else found


def score_period_stream(spark: SparkSession, source: str, truth: DataFrame, ids: Sequence,
                        ledger: str, summaries: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every run's R-score per period current as submissions arrive."""
    truth = cut_lineage(truth.select("timestamp", "id", "y"))
    kept = _keep_summaries(spark, source, truth, ledger, summaries, checkpoint, max_files_per_trigger)
    return scoring.periods_from_summary(kept, truth, ids)


def running_score_stream(spark: SparkSession, source: str, truth: DataFrame, ids: Sequence,
                         ledger: str, summaries: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every run's pooled R-score and correlation current as submissions arrive."""
    truth = cut_lineage(truth.select("timestamp", "id", "y"))
    kept = _keep_summaries(spark, source, truth, ledger, summaries, checkpoint, max_files_per_trigger)
    return scoring.pooled_from_summary(scoring.merged_summary(kept, ["run_id"]), truth, ids)
