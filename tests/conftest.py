"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(REPO)] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])

TABLES = ["panel", "forecasts", "runs", "model_terms"]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from factorframe.session import build_session
    checkpoints = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[8]", "factorframe-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = data_root()
    odd = root / "odd"
    if not odd.exists():
        odd = root.parent / "odd"
    if not odd.exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(odd)


def duck_for(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
