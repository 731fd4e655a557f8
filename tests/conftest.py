"""Shared fixtures for the Spark session, input tables and an empty warehouse."""

import os

import numpy as np
import pytest

from tests.awkward import write_edge_case_tables
from tillsift.clustering.model import FeatureSpace, KMeansModel
from tillsift.retail.segmentation import FEATURES
from tillsift.session import build_session
from tillsift.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # Keep parallelism low: extra tasks and files only add overhead on tables this small.
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample tables"
    )


@pytest.fixture(scope="session")
def sample(samples) -> str:
    """Return the path to the smallest sample dataset."""
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small tables with worst-case permitted input: dirty values, duplicates and skew."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset with saved models but no transactions."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def model() -> KMeansModel:
    """Return a model with centroids 1-4 at amounts 10, 20, 30, 40 and equal category weights."""
    space = FeatureSpace(
        FEATURES, mean=20.0, stddev=10.0, categories=("Garden", "Tools")
    )
    centroids = np.array([[z, 0.5, 0.5] for z in (-1.0, 0.0, 1.0, 2.0)])
    return KMeansModel(space, (1, 2, 3, 4), centroids, version=1)
