"""Streaming ingest of panel cross-sections into the clean panel table.

Each micro-batch is cleaned (declared schema, NaN as null, one row per key)
and merged into a table in parts of one period: only the periods the batch
touches are read, merged and rewritten, and they change all at once.  A late row
lands in its own period, and a row seen before is not added again, so stops and
replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorframe.schema import KEYS, PANEL_SCHEMA
from factorframe.session import cut_lineage
from factorframe.sources.panel import clean_panel, quarantined_rows
from factorframe.sources.versions import VersionedTable
from factorframe.streaming.sources import read_stream, run_available


def merge_panel_batch(batch: DataFrame, table: str, quarantine: str, epoch: int) -> None:
    quarantined_rows(batch).write.mode("overwrite").parquet(f"{quarantine}/epoch={epoch}")
    incoming = cut_lineage(clean_panel(batch, copies_only=False), "arrivals")
    panel = VersionedTable(batch.sparkSession, table)
    current = panel.parts_of(incoming)
    panel.replace(incoming if current is None
                  else current.unionByName(incoming).dropDuplicates(KEYS))


def ingest_panel_stream(spark: SparkSession, source: str, table: str, quarantine: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, PANEL_SCHEMA, max_files_per_trigger)
    run_available(stream, lambda df, epoch: merge_panel_batch(df, table, quarantine, epoch),
                  checkpoint)
    panel = VersionedTable(spark, table).read()
    return clean_panel(spark.createDataFrame([], PANEL_SCHEMA)) if panel is None else panel
