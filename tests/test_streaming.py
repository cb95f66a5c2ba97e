"""Streaming jobs reach the batch result after several micro-batches, a stop
and a restart, with late and repeated rows.  All rows are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from factorframe.operators import scoring
from factorframe.schema import FACTORS, FORECASTS_SCHEMA, PANEL_SCHEMA
from factorframe.sources.ledger import latest_forecasts
from factorframe.sources.panel import clean_panel
from factorframe.streaming.ledger_stream import (ingest_ledger_stream, running_score_stream,
                                                 score_period_stream)
from factorframe.streaming.panel_stream import ingest_panel_stream


def _panel_row(ts, ident, y, f0=None):
    values = {f: None for f in FACTORS}
    values["derived_0"] = f0
    return (ident, ts, *[values[f] for f in FACTORS], y)


def _write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _files_source(spark, batches, schema):
    folder = tempfile.mkdtemp(prefix="run-")
    for i, rows in enumerate(batches):
        # one Parquet file per arrival, all directly inside the watched folder
        tmp = tempfile.mkdtemp(prefix="run-")
        _write(spark, rows, schema, tmp, "part")
        import glob
        import shutil
        for path in glob.glob(f"{tmp}/part/*.parquet"):
            shutil.copy(path, f"{folder}/arrival-{i:03d}.parquet")
    return folder


def test_panel_stream_restart_matches_batch(spark):
    first = [_panel_row(0, 1, 0.01, 1.0), _panel_row(0, 2, float("nan"), 2.0), _panel_row(1, 1, 0.02)]
    second = [_panel_row(1, 2, 0.03), _panel_row(0, 1, 0.01, 1.0)]  # a repeated row
    third = [_panel_row(2, 1, 0.04), _panel_row(0, 3, 0.05, float("nan"))]  # a late row for period 0
    source = _files_source(spark, [first, second], PANEL_SCHEMA)
    base = tempfile.mkdtemp(prefix="run-")
    ingest_panel_stream(spark, source, f"{base}/t", f"{base}/q", f"{base}/c", max_files_per_trigger=1)
    extra = _files_source(spark, [third], PANEL_SCHEMA)
    import glob
    import shutil
    for path in glob.glob(f"{extra}/*.parquet"):
        shutil.copy(path, f"{source}/arrival-009.parquet")
    table = ingest_panel_stream(spark, source, f"{base}/t", f"{base}/q", f"{base}/c", max_files_per_trigger=1)
    expected = clean_panel(spark.createDataFrame(first + second + third, PANEL_SCHEMA))
    got = table.select(*expected.columns)
    assert got.count() == expected.count() == 6
    assert sorted(map(tuple, got.select("timestamp", "id", "y", "derived_0").collect()),
                  key=str) == sorted(map(tuple, expected.select("timestamp", "id", "y", "derived_0").collect()),
                                     key=str)


def _forecast_rows():
    t = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = []
    sid = 100
    for run in (1, 2):
        for ts in (2, 3):
            for ident in (1, 2, 3):
                sid += 1
                rows.append((sid, run, ts, ident, 0.01 * ident + 0.001 * run, t))
    late = [(900, 1, 2, 1, 0.5, t + dt.timedelta(days=3)),         # resubmission, later
            (901, 1, 2, 2, 0.7, t - dt.timedelta(days=1)),         # resubmission, earlier: ignored
            (902, 2, 3, 3, float("nan"), t + dt.timedelta(days=1)),  # newer but NaN
            (101, 1, 2, 1, 0.011, t)]                               # a repeated delivery
    return rows, late


def _truth(spark):
    rows = [(ts, ident, 0.02 * ident - 0.01 * ts) for ts in (2, 3) for ident in (1, 2, 3)]
    return spark.createDataFrame(rows, "timestamp int, id bigint, y double")


def test_ledger_stream_matches_batch(spark):
    rows, late = _forecast_rows()
    source = _files_source(spark, [rows[:6], rows[6:], late], FORECASTS_SCHEMA)
    base = tempfile.mkdtemp(prefix="run-")
    got = ingest_ledger_stream(spark, source, f"{base}/l", f"{base}/c", max_files_per_trigger=1)
    expected = latest_forecasts(spark.createDataFrame(rows + late, FORECASTS_SCHEMA))
    assert_same_rows(got.select(*expected.columns), expected.toPandas())


@pytest.mark.parametrize("kind", ["period", "running"])
def test_score_streams_match_batch(spark, kind):
    rows, late = _forecast_rows()
    source = _files_source(spark, [rows[:5], rows[5:], late], FORECASTS_SCHEMA)
    base = tempfile.mkdtemp(prefix="run-")
    truth = _truth(spark)
    latest = latest_forecasts(spark.createDataFrame(rows + late, FORECASTS_SCHEMA))
    ids = [1, 2, 3]
    if kind == "period":
        got = score_period_stream(spark, source, truth, ids, f"{base}/l", f"{base}/s", f"{base}/c", 1)
        expected = scoring.period_scores(latest, truth, ids)
    else:
        got = running_score_stream(spark, source, truth, ids, f"{base}/l", f"{base}/s", f"{base}/c", 1)
        expected = scoring.pooled_scores(latest, truth, ids)
        # a restart with nothing new leaves the state as it is
        again = running_score_stream(spark, source, truth, ids, f"{base}/l", f"{base}/s", f"{base}/c", 1)
        assert_same_rows(again.select(*expected.columns), expected.toPandas())
    assert_same_rows(got.select(*expected.columns), expected.toPandas())


def test_ledger_upsert_is_idempotent(spark):
    from factorframe.sources.ledger import read_ledger, upsert_ledger
    rows, late = _forecast_rows()
    base = tempfile.mkdtemp(prefix="run-")
    df_all = spark.createDataFrame(rows + late, FORECASTS_SCHEMA)
    upsert_ledger(spark.createDataFrame(late, FORECASTS_SCHEMA), f"{base}/l")
    upsert_ledger(spark.createDataFrame(rows, FORECASTS_SCHEMA), f"{base}/l")
    upsert_ledger(df_all, f"{base}/l")
    got = read_ledger(spark, f"{base}/l")
    expected = latest_forecasts(df_all)
    assert_same_rows(got.select(*expected.columns), expected.toPandas())
    winner = got.where((F.col("run_id") == 1) & (F.col("timestamp") == 2) & (F.col("id") == 1)).first()
    assert winner["y_hat"] == 0.5 and winner["versions"] == 2


@pytest.mark.parametrize("kind", ["panel", "ledger"])
def test_a_stop_before_publication_loses_nothing(spark, monkeypatch, kind):
    """The second batch's new files are written, but the job stops before they count."""
    from factorframe.sources import versions
    rows, late = _forecast_rows()
    batches, schema = [rows, late], FORECASTS_SCHEMA
    if kind == "panel":
        schema = PANEL_SCHEMA
        batches = [[_panel_row(0, 1, 0.01), _panel_row(0, 2, 0.02), _panel_row(1, 1, 0.03)],
                   [_panel_row(0, 3, 0.04), _panel_row(0, 1, 0.01)]]
    source, base = _files_source(spark, batches, schema), tempfile.mkdtemp(prefix="run-")

    def run():
        if kind == "panel":
            return ingest_panel_stream(spark, source, f"{base}/t", f"{base}/q", f"{base}/c", 1)
        return ingest_ledger_stream(spark, source, f"{base}/t", f"{base}/c", 1)

    publish, calls = versions.publish, []

    def stopped(*arguments):
        calls.append(arguments)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        publish(*arguments)

    monkeypatch.setattr(versions, "publish", stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    left = versions.VersionedTable(spark, f"{base}/t").read()
    assert left.count() == (3 if kind == "panel" else 12)
    everything = spark.createDataFrame([row for batch in batches for row in batch], schema)
    expected = clean_panel(everything) if kind == "panel" else latest_forecasts(everything)
    assert_same_rows(run().select(*expected.columns), expected.toPandas())
