"""Reports on the recurring feed: record versions, late arrivals, load quality and corrections.

Redelivered records are exact duplicates, so each report can select the columns it needs before
deduplicating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    when,
)

from tillsift.functions.text import normalize_required
from tillsift.operators.cleanse import REASONS_COLUMN, is_valid
from tillsift.operators.frames import filter_without_pushdown, aggregate_to_rows
from tillsift.operators.ordered import add_next_match
from tillsift.operators.versions import get_latest_per_key
from tillsift.retail.cleansing import TRANSACTION_SPEC, cleaned, validated
from tillsift.retail.tables import CLEAN_COLUMN_NAMES, KEY, VERSION_ORDER


def latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest raw record, valid or not, and the `version_count` for each trimmed id."""
    keyed = feed.select(normalize_required(col(KEY)).alias("business_key"), "*")
    records = filter_without_pushdown(keyed, isnotnull("business_key"))
    # Count versions separately from selecting the latest record to avoid shuffling full rows twice.
    version_count = count_distinct("record_id").alias("version_count")
    counts = records.groupBy("business_key").agg(version_count)
    return get_latest_per_key(records, "business_key", VERSION_ORDER).join(
        counts, "business_key"
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Summarize the arrival lag of valid records per ingestion date.

    `reopened_dates` counts the earlier purchase dates that received late records.
    """
    records = cleaned(feed).selectExpr(
        "record_id",
        "date(ingested_at) AS ingestion_date",
        "bigint(datediff(date(ingested_at), purchase_date)) AS lag",
    )
    lags = (
        records.distinct()
        .groupBy("ingestion_date", "lag")
        .agg(count("*").alias("records"))
    )
    return lags.groupBy("ingestion_date").agg(
        expr("sum(records) AS record_count"),
        expr("sum(if(lag > 0, records, 0)) AS late_records"),
        expr("sum(if(lag < 0, records, 0)) AS early_records"),
        expr("max(lag) AS max_lag_days"),
        expr("count_if(lag > 0) AS reopened_dates"),
    )


def load_quality(feed: DataFrame) -> DataFrame:
    """Return each source file's redelivered, valid and rejected counts and top rejection reason."""
    records = (
        validated(feed)
        .groupBy("record_id", "source_file", "ingested_at", REASONS_COLUMN)
        .count()
    )
    reason_counts_sql = ", ".join(
        f"struct(-count_if(array_contains({REASONS_COLUMN}, '{rule.code}')), '{rule.code}' AS code)"
        for rule in TRANSACTION_SPEC.rules
    )
    rejected_count = count_if(~is_valid())
    return records.groupBy("source_file").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.sum("count").alias("delivered_rows"),
        expr("sum(count) - count(*) AS redelivered_rows"),
        count_if(is_valid()).alias("valid_records"),
        rejected_count.alias("rejected_records"),
        (rejected_count / count("*")).alias("rejected_share"),
        when(rejected_count > 0, expr(f"least({reason_counts_sql}).code")).alias(
            "top_reason"
        ),
    )


def quarantine_recovery(feed: DataFrame) -> DataFrame:
    """Match each rejected record to the next valid record with the same transaction id, if any."""
    records = validated(feed).select(KEY, *VERSION_ORDER, REASONS_COLUMN).distinct()
    with_next_valid = add_next_match(records, KEY, VERSION_ORDER, is_valid())
    return with_next_valid.filter(~is_valid()).selectExpr(
        "record_id",
        KEY,
        REASONS_COLUMN,
        "next_record_id AS corrected_by",
        "next_ingested_at AS corrected_at",
    )


def correction_profile(feed: DataFrame, clean: DataFrame) -> DataFrame:
    """Count, per clean column, the stored transactions that merging the feed would change."""
    latest = get_latest_per_key(cleaned(feed).drop("source_file"), KEY, VERSION_ORDER)
    joined = clean.alias("old").join(latest.alias("new"), KEY)

    def build_metrics(name: str) -> list[Column]:
        changed = expr(f"count_if(old.{name} IS DISTINCT FROM new.{name})")
        return [
            count("*").alias("resent_transactions"),
            changed.alias("changed_transactions"),
        ]

    non_key_columns = [name for name in CLEAN_COLUMN_NAMES if name != KEY]
    return aggregate_to_rows(
        joined, "column_name", {name: build_metrics(name) for name in non_key_columns}
    )
