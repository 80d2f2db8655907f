"""Shared pytest fixtures for the Spark session and test data directories."""

import os
import pickle
from pathlib import Path

import pytest
from pyspark import RDD

from cohortlab.runtime.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    options = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size thresholds so that small inputs trigger salting, bucketing and tiling."""
    limits = {
        "runtime.joins.BROADCAST_BYTES": -1,
        "operators.assembly.MAX_STRIP_COLUMNS": 7,
        "operators.assembly.PARSE_CELLS": 200,
        "operators.catalogs.LINES_PER_STRETCH": 10,
        "operators.gene_statistics.GATHER_LIMIT": 3,
        "operators.gene_statistics.NARROWING_BINS": 4,
        "operators.sampling.BUCKET_ROWS": 2,
        "geometry.spaces.MAX_TILE": 12,
        "geometry.cells.CELL_POINTS": 4,
        "geometry.cells.MAX_CHILDREN": 5,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"cohortlab.{name}", value)


@pytest.fixture
def fetched(monkeypatch):
    """Record the pickled size in bytes of each ``RDD.collect`` result during the test."""

    def collect_spy(rdd, original_collect=RDD.collect):
        sizes.append(len(pickle.dumps(values := original_collect(rdd))))
        return values

    sizes = []
    monkeypatch.setattr(RDD, "collect", collect_spy)
    return sizes
