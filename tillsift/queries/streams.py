"""Queries that run each streaming job over a full stored table in several micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsift.operators.cleanse import REASONS_COLUMN
from tillsift.operators.frames import union_all
from tillsift.queries.inputs import (
    read_model_tables,
    new_warehouse,
    load_saved_model,
    run_streaming_job,
    table_path,
)
from tillsift.retail.cleansing import TRANSACTION_SPEC
from tillsift.retail.segmentation import (
    FEATURES,
    TRANSACTION_MODEL,
    build_centroid_rows,
)
from tillsift.retail.tables import CLEAN, CLEAN_COLUMN_NAMES, KEY
from tillsift.streaming import bronze, gold, silver, tables
from tillsift.streaming.backfill import backfill


def stream_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate feed records, regardless of how late a redelivery arrives."""
    warehouse = new_warehouse(spark)
    run_streaming_job(warehouse, folder, "transaction_feed", bronze.store_records)
    return warehouse.read(tables.FEED_RECORDS)


def stream_silver_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route feed rows to the clean or rejected table and return their union, tagged by `route`."""
    warehouse = new_warehouse(spark)
    run_streaming_job(warehouse, folder, "transaction_feed", silver.route_records)
    clean = warehouse.read(tables.ROUTED_CLEAN).selectExpr(
        "record_id",
        "'clean' AS route",
        *CLEAN_COLUMN_NAMES,
        f"array()::array<string> AS {REASONS_COLUMN}",
    )
    rejected = warehouse.read(tables.ROUTED_REJECTED).selectExpr(
        "record_id",
        "'rejected' AS route",
        KEY,
        *TRANSACTION_SPEC.flag_names,
        REASONS_COLUMN,
    )
    return union_all([clean, rejected])


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert an out-of-order feed and return the latest valid version of each transaction."""
    warehouse = new_warehouse(spark)
    run_streaming_job(warehouse, folder, "transaction_feed", silver.keep_current)
    return warehouse.read(tables.CURRENT)


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals per purchase date and category, including late arrivals and corrections."""
    warehouse = new_warehouse(spark)
    run_streaming_job(warehouse, folder, "transaction_feed", silver.keep_daily_totals)
    return warehouse.read(tables.DAILY_TOTALS)


def stream_rejection_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of each rejection reason per daily ingestion window."""
    warehouse = new_warehouse(spark)
    run_streaming_job(warehouse, folder, "transaction_feed", silver.count_rejections)
    return warehouse.read(tables.REJECTION_WINDOWS)


def stream_segment_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and cleanse the feed, then assign clusters using the current model."""
    warehouse = new_warehouse(spark)
    model = load_saved_model(spark, folder)
    run_streaming_job(warehouse, folder, "transaction_feed", gold.score_records, model)
    return warehouse.read(tables.SCORED)


def stream_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's running profile after processing all clean transactions."""
    warehouse = new_warehouse(spark)
    model = load_saved_model(spark, folder)
    run_streaming_job(
        warehouse, folder, "cleaned_transactions", gold.profile_clusters, model
    )
    return warehouse.read(tables.RUNNING_PROFILE)


def stream_centroid_update(spark: SparkSession, folder: str) -> DataFrame:
    """Update the centroids with each micro-batch of clean transactions and return the result."""
    warehouse = new_warehouse(spark)
    if not warehouse.exists(TRANSACTION_MODEL.models):
        TRANSACTION_MODEL.adopt(warehouse, *read_model_tables(spark, folder))
    path = table_path(folder, "cleaned_transactions")
    schema = StructType([CLEAN.schema[name] for name in FEATURES])
    backfill(
        warehouse, path, schema, partial(gold.adapt_centroids, warehouse), shuffle=True
    )
    return build_centroid_rows(spark, [TRANSACTION_MODEL.load(warehouse)]).selectExpr(
        "centroid_id",
        "zeroifnull(row_count) AS absorbed_rows",
        "amount_z",
        "category_weights",
    )
