"""Queries that validate CSV files and ingest them into Bronze."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.plans.bronze import append_landing, load_snapshot
from tillsift.queries.inputs import (
    simulate_landing_runs,
    new_warehouse,
    run_streaming_job,
    table,
)
from tillsift.retail.tables import LANDED, MANIFEST, RAW, SOURCE_COLUMN_NAMES
from tillsift.sources.csv import check_csv_header, inspect_csv
from tillsift.streaming.bronze import load_files


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each landing file is readable and starts with the exact expected header."""
    return check_csv_header(table(spark, folder, "landing_files"), RAW.schema)


def csv_structure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each landing file's size, line endings, record counts and first malformed line."""
    files_df = table(spark, folder, "landing_files").select("file_name", "content")
    return inspect_csv(files_df, RAW.schema).drop("checksum", "status")


def bronze_load_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full extract as raw strings and return the published Bronze table."""
    warehouse = new_warehouse(spark)
    load_snapshot(warehouse, table(spark, folder, "snapshot_files"))
    return warehouse.read(RAW)


def landing_load_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files and return the manifest of checksums and load statuses."""
    warehouse = new_warehouse(spark)
    append_landing(warehouse, table(spark, folder, "landing_files"))
    return warehouse.read(MANIFEST)


def bronze_append_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files in two runs and return Bronze, with each valid file loaded once.

    The first run sees files received by the approximate median arrival time. The second sees
    all files, including those already processed.
    """
    warehouse = new_warehouse(spark)
    for files_df in simulate_landing_runs(spark, folder, runs=2):
        append_landing(warehouse, files_df)
    return warehouse.read(LANDED).select("file_name", *SOURCE_COLUMN_NAMES)


def stream_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing files into Bronze and return the records of each distinct valid file."""
    warehouse = new_warehouse(spark)
    run_streaming_job(warehouse, folder, "landing_files", load_files)
    return warehouse.read(LANDED).select(*SOURCE_COLUMN_NAMES)
