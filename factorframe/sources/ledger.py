"""The forecast ledger: the latest forecast per run, period and entity.

Submissions arrive as an append-only log with exact repeats (same
submission_id) and later resubmissions.  The ledger keeps, per key, the
submission with the latest ``submitted_at`` (ties: larger submission_id) and
the set of submission ids seen, so replays and reruns change nothing.

Upserts rewrite only the periods a batch touches, and readers see the new periods
all at once, so a stop at any point neither loses nor doubles a submission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.schema import FORECASTS_SCHEMA
from factorframe.session import cut_lineage
from factorframe.sources.versions import VersionedTable

LEDGER_KEY = ["run_id", "timestamp", "id"]


def _winner() -> Column:
    # struct ordering compares fields left to right: latest time, then larger id
    return F.struct("submitted_at", "submission_id", "y_hat")


def ledger_state(forecasts: DataFrame) -> DataFrame:
    """Per key: the winning submission and the set of submission ids seen.

    One aggregation, combined map-side; repeated deliveries of one
    submission_id collapse inside the max and the set.
    """
    return (forecasts.groupBy(*LEDGER_KEY)
            .agg(F.max(_winner()).alias("w"),
                 F.array_sort(F.collect_set("submission_id")).alias("submission_ids")))


def merge_states(states: DataFrame) -> DataFrame:
    return (states.groupBy(*LEDGER_KEY)
            .agg(F.max("w").alias("w"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("submission_ids"))))
                 .alias("submission_ids")))


def ledger_view(state: DataFrame) -> DataFrame:
    """The ledger columns from a state table (NaN forecasts read as NULL)."""
    return state.select(
        *LEDGER_KEY,
        F.nanvl(F.col("w.y_hat"), F.lit(None).cast("double")).alias("y_hat"),
        F.col("w.submitted_at").alias("submitted_at"),
        F.col("w.submission_id").alias("submission_id"),
        F.size("submission_ids").cast("int").alias("versions"))


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """The ledger of a forecasts log in one pass."""
    return ledger_view(ledger_state(forecasts))


def upsert_ledger(batch: DataFrame, path: str) -> None:
    """Merge a batch of submissions into the ledger table at ``path``.

    Only the periods present in the batch are read, merged and rewritten.
    Newer submissions replace older ones, never the reverse, and applying the
    same rows again leaves the table unchanged.
    """
    incoming = cut_lineage(ledger_state(batch), "submissions")
    table = VersionedTable(batch.sparkSession, path)
    current = table.parts_of(incoming)
    table.replace(incoming if current is None else merge_states(current.unionByName(incoming)))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    state = VersionedTable(spark, path).read()
    if state is None:
        state = ledger_state(spark.createDataFrame([], FORECASTS_SCHEMA))
    return ledger_view(state)
