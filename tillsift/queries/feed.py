"""Reports and incremental merges for the recurring feed (the `transaction_feed` table)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count

from tillsift.operators.frames import nested_literal, combine_summaries
from tillsift.plans.gold import merge_feed_into_gold, publish_segments
from tillsift.plans.silver import merge_feed
from tillsift.queries.inputs import new_warehouse, load_saved_model, table
from tillsift.reports import feed
from tillsift.retail.tables import CLEAN, MERGE_LAYOUT, SEGMENTS


def _read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "transaction_feed")


def feed_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's latest raw record and its version count."""
    return feed.latest_versions(_read_feed(spark, folder))


def feed_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report arrival lag and the number of dates affected by late data, per ingestion day."""
    return feed.late_arrivals(_read_feed(spark, folder))


def feed_load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each load and report its rejection rate and top rejection reason."""
    return feed.load_quality(_read_feed(spark, folder))


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report which rejected records the source later corrected and which remain unresolved."""
    return feed.quarantine_recovery(_read_feed(spark, folder))


def feed_correction_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the feed merge and count the changes to stored transactions per column."""
    clean = table(spark, folder, "cleaned_transactions")
    return feed.correction_profile(_read_feed(spark, folder), clean)


def silver_merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean transactions, merge the feed into them, and return the table."""
    warehouse = new_warehouse(spark)
    warehouse.replace(CLEAN, table(spark, folder, "cleaned_transactions"), MERGE_LAYOUT)
    merge_feed(warehouse, _read_feed(spark, folder))
    return warehouse.read(CLEAN)


def silver_partition_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into Silver and summarise each rewritten date partition before and after."""
    warehouse = new_warehouse(spark)
    initial_clean = table(spark, folder, "cleaned_transactions")
    warehouse.replace(CLEAN, initial_clean, MERGE_LAYOUT)
    dates = merge_feed(warehouse, _read_feed(spark, folder))
    is_rewritten = array_contains(
        nested_literal(dates, "array<date>"), col("purchase_date")
    )
    before = initial_clean.groupBy("purchase_date").agg(count("*").alias("rows_before"))
    rewritten = warehouse.read_partitions(CLEAN, dates).groupBy("purchase_date")
    after = rewritten.agg(
        count("*").alias("rows_after"), F.sum("amount").alias("total_amount")
    )
    return combine_summaries(
        [before.filter(is_rewritten), after], by=["purchase_date"]
    ).fillna(0)


def gold_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Gold, update it incrementally by scoring only the feed, and return the table."""
    warehouse = new_warehouse(spark)
    model = load_saved_model(spark, folder)
    publish_segments(
        warehouse, table(spark, folder, "cleaned_transactions"), model, MERGE_LAYOUT
    )
    merge_feed_into_gold(warehouse, _read_feed(spark, folder), model)
    return warehouse.read(SEGMENTS)
