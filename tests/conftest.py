"""Shared fixtures: one local session for the whole test run.

The input tables come from the folder named by TEST_DATA_DIR, which holds
the load folders sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers started by the session import the package from here too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def load_folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    from lendwise.session import build_session
    session = build_session("local[*]", "lendwise-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return load_folder("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return load_folder("sf0.01")


@pytest.fixture()
def warehouse(spark):
    from lendwise.sources.warehouse import Warehouse
    return Warehouse.fresh(spark, "test")
