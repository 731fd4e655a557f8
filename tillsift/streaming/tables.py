"""Streaming table definitions. Each job has its own table group, so jobs can run concurrently."""

from pyspark.sql.types import IntegerType, StructType

from tillsift.functions.parsing import MONEY
from tillsift.retail.tables import (
    BRONZE,
    CLEAN,
    CLEAN_COLUMNS,
    CLUSTER_ID,
    FEED_REJECTED_SCHEMA,
    FEED_SCHEMA,
    GOLD,
    INGESTED_AT,
    INTEGER,
    KEY,
    REAL,
    RECORD_ID,
    REPORTS,
    SILVER,
    TEXT,
    TIME,
)
from tillsift.sources.tables import Table, define_column

_TRANSACTION_COUNT = define_column(
    "transaction_count", INTEGER, "Number of transactions."
)
_TOTAL_AMOUNT = define_column(
    "total_amount", MONEY, "Their exact sum, returned ones included."
)
_TOTALS_INPUT_COLUMN_NAMES = (
    KEY,
    "purchase_date",
    "amount",
    "item_category",
    "is_returned",
)


def _define_rejected_table(group: str) -> Table:
    description = (
        f"Feed records that the {group} stream rejected, with their text and reasons."
    )
    return Table(
        SILVER, f"{group}_rejected_records", description, FEED_REJECTED_SCHEMA, group
    )


FEED_RECORDS = Table(
    BRONZE, "feed_records", "Every feed record once, as delivered.", FEED_SCHEMA
)

ROUTED_CLEAN = Table(
    SILVER,
    "routed_clean_records",
    "Every valid feed row in clean form, redeliveries and superseded versions included.",
    StructType([RECORD_ID, *CLEAN_COLUMNS]),
    group="routing",
)
ROUTED_REJECTED = _define_rejected_table("routing")

CURRENT = Table(
    SILVER,
    "current_transactions",
    "The latest valid version of each transaction in the feed.",
    StructType([*CLEAN_COLUMNS, RECORD_ID, INGESTED_AT]),
    group="upsert",
)
CURRENT_REJECTED = _define_rejected_table("upsert")

SCORED = Table(
    GOLD,
    "scored_records",
    "Every valid feed record once, with the cluster that it falls in.",
    StructType([RECORD_ID, *CLEAN_COLUMNS, CLUSTER_ID]),
    group="scoring",
)
SCORED_REJECTED = _define_rejected_table("scoring")

TOTALS_LEDGER = Table(
    SILVER,
    "totals_ledger",
    "Every version of a transaction that the daily totals have counted, and every one withdrawn.",
    StructType(
        [
            *(CLEAN.schema[name] for name in _TOTALS_INPUT_COLUMN_NAMES),
            RECORD_ID,
            INGESTED_AT,
            define_column(
                "sign",
                IntegerType(),
                "1 when the version was counted, -1 when withdrawn.",
            ),
        ]
    ),
    group="totals",
)
DAILY_TOTALS = Table(
    REPORTS,
    "daily_totals",
    "Totals per purchase date and category, each transaction counted in its latest version.",
    StructType(
        [
            CLEAN.schema["purchase_date"],
            CLEAN.schema["item_category"],
            _TRANSACTION_COUNT,
            _TOTAL_AMOUNT,
            define_column("returned_count", INTEGER, "How many of them were returned."),
        ]
    ),
    group="totals",
)

REJECTION_WINDOWS = Table(
    REPORTS,
    "rejection_windows",
    "How often each rejection reason applied, per day of ingestion.",
    StructType(
        [
            define_column("window_start", TIME, "Midnight at the start of the day."),
            define_column("rejection_reason", TEXT, "The rule that was broken."),
            define_column(
                "rejected_records", INTEGER, "The day's records that break it."
            ),
            define_column("window_records", INTEGER, "All the day's records."),
            define_column("rejected_share", REAL, "The first count over the second."),
        ]
    ),
)

RUNNING_PROFILE = Table(
    REPORTS,
    "running_cluster_profile",
    "Each cluster's transactions so far.",
    StructType(
        [
            CLUSTER_ID,
            _TRANSACTION_COUNT,
            _TOTAL_AMOUNT,
            define_column(
                "return_rate_when_known", REAL, "Share returned, where the source said."
            ),
            define_column(
                "approx_customers", INTEGER, "Estimated number of distinct customers."
            ),
        ]
    ),
)
