"""Fixtures for edge-case document tables and for detecting leaked shuffle files."""

import time
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Return documents with nulls in each column, empty and long texts, ties and duplicates."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    make_docs_df(spark, EDGE_CASE_DOCS).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_docs_df(spark, [])


@pytest.fixture
def shuffle_files_left(spark) -> Callable[[], set[Path]]:
    """Return a function that waits for cleanup, then lists this test's remaining shuffle files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def find_leaked_files() -> set[Path]:
        deadline = time.monotonic() + 10
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.1)
        return list_shuffle_files() - existing_files

    existing_files = list_shuffle_files()
    return find_leaked_files
