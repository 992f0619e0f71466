"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from fareline.schemas import TABLES
from fareline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fareline-tests-")
    session = build_session(
        "fareline-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="fareline-test-")


def data_sets(root: Path) -> list[Path]:
    """The smallest generated data set and the one with nulls, repeats and repeated keys."""
    return [p for p in (root / "sf0.001", root / "odd") if p.exists()]


def duck_for(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``location``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (n for n in TABLES if Path(location, f"{n}.parquet").exists()):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con
