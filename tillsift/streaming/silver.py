"""Streaming jobs for the Silver layer, daily totals and rejection counts."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tillsift.operators.checks import check_row_count, enforce
from tillsift.operators.cleanse import REASONS_COLUMN
from tillsift.operators.versions import get_latest_per_key, build_signed_changelog
from tillsift.plans.publishing import upsert
from tillsift.plans.silver import get_latest_transactions, quarantine_once
from tillsift.retail.cleansing import cleaned, validate_and_split, validated
from tillsift.retail.tables import MERGE_LAYOUT, KEY, VERSION_ORDER
from tillsift.session import run_concurrently
from tillsift.sources.scratch import ScratchDirectory
from tillsift.sources.tables import PartitionLayout
from tillsift.sources.warehouse import Draft, Warehouse
from tillsift.streaming.bronze import deduplicate_records
from tillsift.streaming.runner import start_stream
from tillsift.streaming.tables import (
    CURRENT,
    CURRENT_REJECTED,
    DAILY_TOTALS,
    REJECTION_WINDOWS,
    ROUTED_CLEAN,
    ROUTED_REJECTED,
    TOTALS_LEDGER,
)


def route_records(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append every feed row to either the clean or the rejected table."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with ScratchDirectory(warehouse.spark) as scratch:
            validated_df, clean_df, rejected_df = validate_and_split(batch_df, scratch)
            enforce(
                "routing_gate",
                check_row_count("rows_routed", validated_df, [clean_df, rejected_df]),
            )
            clean_df = clean_df.select(ROUTED_CLEAN.schema.names)
            draft.append_each({ROUTED_REJECTED: rejected_df, ROUTED_CLEAN: clean_df})

    return start_stream(feed, warehouse, ROUTED_CLEAN.group, write_batch, every)


def keep_current(
    warehouse: Warehouse,
    feed: DataFrame,
    every: str | None = None,
    layout: PartitionLayout = MERGE_LAYOUT,
) -> StreamingQuery:
    """Upsert the latest version of each transaction.

    A late-arriving older version never overwrites a newer one. Each micro-batch rewrites only the
    affected partitions. The partition layout is fixed on the first run.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with ScratchDirectory(warehouse.spark) as scratch:
            _, clean_df, rejected_df = validate_and_split(batch_df, scratch)
            upsert_latest = partial(
                upsert,
                draft,
                CURRENT,
                get_latest_transactions(clean_df),
                KEY,
                VERSION_ORDER,
            )
            quarantine_rejected = partial(
                quarantine_once, draft, CURRENT_REJECTED, rejected_df
            )
            run_concurrently(warehouse.spark, [upsert_latest, quarantine_rejected])

    warehouse.create(CURRENT, layout=layout)
    return start_stream(feed, warehouse, CURRENT.group, write_batch, every)


def keep_daily_totals(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain totals by purchase date and category using the latest version of each transaction.

    A correction can change a transaction's date or category, and a streaming aggregation cannot
    retract the earlier version. Each micro-batch therefore appends additions and retractions to a
    signed changelog (the ledger) and applies only those deltas to the totals. The ledger is sorted
    by transaction ID, and each batch looks up its IDs without shuffling or rewriting the ledger.
    """
    input_cols = [name for name in TOTALS_LEDGER.schema.names if name != "sign"]
    group_cols = DAILY_TOTALS.schema.names[:2]
    measure_cols = DAILY_TOTALS.schema.names[2:]

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with ScratchDirectory(warehouse.spark) as scratch:
            updates_df = get_latest_per_key(
                cleaned(batch_df).select(input_cols), KEY, VERSION_ORDER
            )
            history_df = draft.read(TOTALS_LEDGER).filter("sign = 1")
            changelog_df = build_signed_changelog(
                history_df, scratch.snapshot(updates_df), KEY, VERSION_ORDER
            )
            draft.append(TOTALS_LEDGER, changelog_df.sortWithinPartitions(KEY))
        deltas_df = draft.written(TOTALS_LEDGER).selectExpr(
            *group_cols,
            "sign AS transaction_count",
            "if(sign = 1, amount, -amount) AS total_amount",
            "if(is_returned, sign, 0) AS returned_count",
        )
        grouped = draft.read(DAILY_TOTALS).unionByName(deltas_df).groupBy(group_cols)
        totals_df = grouped.agg(*(F.sum(name).alias(name) for name in measure_cols))
        draft.replace(DAILY_TOTALS, totals_df.filter("transaction_count > 0"))

    return start_stream(feed, warehouse, DAILY_TOTALS.group, write_batch, every)


def count_rejections(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count rejections by reason and ingestion date. A spike indicates a change in the source."""
    records_df = deduplicate_records(
        validated(feed).select("record_id", "ingested_at", REASONS_COLUMN)
    )
    # Add a null reason to every record so that the null group holds the daily total.
    counts_df = (
        records_df.selectExpr(
            "cast(date(ingested_at) AS timestamp_ntz) AS window_start",
            f"explode(concat({REASONS_COLUMN}, array(string(NULL)))) AS rejection_reason",
        )
        .groupBy("window_start", "rejection_reason")
        .agg(count("*").alias("rejected_records"))
    )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        daily_total = F.max("rejected_records").over(Window.partitionBy("window_start"))
        rejection_rates_df = batch_df.withColumns(
            {
                "window_records": daily_total,
                "rejected_share": col("rejected_records") / daily_total,
            }
        )
        draft.replace(
            REJECTION_WINDOWS, rejection_rates_df.filter(isnotnull("rejection_reason"))
        )

    return start_stream(
        counts_df, warehouse, REJECTION_WINDOWS.group, write_batch, every, "complete"
    )
