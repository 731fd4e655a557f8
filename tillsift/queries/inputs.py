"""Helpers for reading input tables and creating temporary warehouses."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tillsift.clustering.model import KMeansModel
from tillsift.retail.segmentation import (
    CENTROID_SCHEMA,
    MODEL_SCHEMA,
    Version,
    read_model,
)
from tillsift.retail.tables import CLEAN, FEED_SCHEMA, FILES_SCHEMA
from tillsift.sources.scratch import ScratchDirectory
from tillsift.sources.warehouse import Warehouse
from tillsift.streaming.backfill import backfill

_STREAM_SCHEMAS = {
    "landing_files": FILES_SCHEMA,
    "transaction_feed": FEED_SCHEMA,
    "cleaned_transactions": CLEAN.schema,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(folder, name))


def run_streaming_job(
    warehouse: Warehouse,
    folder: str,
    name: str,
    job: Callable[..., StreamingQuery],
    *job_args,
) -> None:
    """Run or resume `job(warehouse, *job_args, stream_df)`, streaming an entire input table."""
    start_query = partial(job, warehouse, *job_args)
    backfill(warehouse, table_path(folder, name), _STREAM_SCHEMAS[name], start_query)


def simulate_landing_runs(
    spark: SparkSession, folder: str, runs: int
) -> list[DataFrame]:
    """Return one cumulative DataFrame per run, containing all files received by its cutoff.

    Cutoffs are evenly spaced approximate percentiles of `received_at`.
    """
    files_df = table(spark, folder, "landing_files")
    quantiles = [run / runs for run in range(1, runs)]
    cutoffs_df = files_df.agg(
        *(percentile_approx("received_at", q).cast("string") for q in quantiles)
    )
    cutoffs = (lit(value).cast("timestamp_ntz") for value in cutoffs_df.first())
    return [
        *(files_df.filter(col("received_at") <= cutoff) for cutoff in cutoffs),
        files_df,
    ]


def read_legacy_tables(
    spark: SparkSession, folder: str, *layers: str
) -> list[DataFrame]:
    """Read the given layers of a legacy load for auditing: raw, cleaned, rejected or segments."""
    return [table(spark, folder, f"legacy_{layer}") for layer in layers]


def read_model_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the saved model versions and their centroids."""
    return (
        spark.read.schema(MODEL_SCHEMA).parquet(table_path(folder, "segment_models")),
        spark.read.schema(CENTROID_SCHEMA).parquet(
            table_path(folder, "model_centroids")
        ),
    )


def load_saved_model(
    spark: SparkSession, folder: str, version: Version = "highest"
) -> KMeansModel:
    """Load a saved model, defaulting to the latest version."""
    return read_model(*read_model_tables(spark, folder), version)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that lasts until the application exits."""
    return Warehouse(spark, ScratchDirectory.until_exit(spark).new_path())
