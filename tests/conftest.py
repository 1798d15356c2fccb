"""Shared fixtures: a local Spark session, the test tables and a DuckDB view of them.

The folder holding the generated tables (sf0.001, sf0.01, sf0.1 and the small
``odd`` copy with nulls and repeated rows) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[4]")
        .appName("casetrends-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{_data_root()}/sf0.001"


def _sibling_or(name: str, fallback: str) -> str:
    root = _data_root()
    for cand in (f"{root}/{name}", f"{os.path.dirname(root)}/{name}"):
        if os.path.isdir(cand):
            return cand
    return fallback


@pytest.fixture(scope="session")
def odd_dir(small_dir) -> str:
    """The copy with nulls, repeated rows and repeated keys; sf0.001 when absent."""
    return _sibling_or("odd", small_dir)


@pytest.fixture(scope="session", params=["small", "odd"])
def tables_dir(request, small_dir, odd_dir) -> str:
    return small_dir if request.param == "small" else odd_dir
