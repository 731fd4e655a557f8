"""Retail table definitions for the Bronze (raw), Silver (cleansed) and Gold (segmented) layers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillsift.functions.parsing import MONEY
from tillsift.sources.tables import PartitionLayout, Table, define_column

BRONZE = "retail_bronze"
SILVER = "retail_silver"
GOLD = "retail_gold"
REPORTS = "retail_reports"

TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
INTEGER = LongType()
REAL = DoubleType()
TIME = TimestampNTZType()

KEY = "transaction_id"

# Sort columns that order a transaction's versions in the feed from oldest to latest.
VERSION_ORDER = ("ingested_at", "record_id")

# Optimized for reads by date. The id is the last clustering column so that even one customer's
# rows for a single day can be split across files.
DAILY_LAYOUT = PartitionLayout(
    "purchase_date", "day", cluster_by=("customer_id", "item_category", KEY)
)

# Optimized for merges: only partitions with a changed id are rewritten; id lookups skip the rest.
MERGE_LAYOUT = PartitionLayout("purchase_date", "day", cluster_by=(KEY,))

# For tables where daily partitions would produce small files.
MONTHLY_LAYOUT = PartitionLayout("purchase_date", "month")

# Hidden column that stores a merged row's version. Null for rows loaded from a full extract.
VERSION_STAMP = "version_stamp"
_VERSION_STAMP_TYPE = (
    StructType().add("time", TIME).add("file", TEXT).add("position", INTEGER)
)
_VERSION_STAMP_SCHEMA = StructType(
    [
        define_column(
            VERSION_STAMP,
            _VERSION_STAMP_TYPE,
            "When and where the row's version arrived.",
        )
    ]
)


def version_stamp(timestamp: str, position: str, file: str = "string(NULL)") -> Column:
    """Build a sortable version struct for a record. Later versions compare greater."""
    return expr(
        f"struct({timestamp} AS time, {file} AS file, {position} AS position) AS {VERSION_STAMP}"
    )


SOURCE_COLUMNS = [
    define_column("transaction_id", TEXT, "Transaction id, as the source wrote it."),
    define_column("customer_id", TEXT, "Customer id, as the source wrote it."),
    define_column(
        "signup_date", TEXT, "Signup date as text; NULL where the source has none."
    ),
    define_column("purchase_date", TEXT, "Purchase date as text."),
    define_column("amount", TEXT, "Amount of money as text."),
    define_column(
        "item_category", TEXT, "Category of the item, as the source wrote it."
    ),
    define_column(
        "is_returned", TEXT, "TRUE or FALSE as text; NULL where the source has neither."
    ),
]
FLAG_COLUMNS = [
    define_column("signup_date_was_missing", FLAG, "The source gave no signup date."),
    define_column(
        "is_returned_was_missing", FLAG, "The source did not say if the item came back."
    ),
]
CLEAN_COLUMNS = [
    define_column("transaction_id", TEXT, "Trimmed transaction id."),
    define_column(
        "customer_id", TEXT, "Trimmed id of the buyer, who may appear in many rows."
    ),
    define_column(
        "signup_date",
        DATE,
        "Day of signup; the day of purchase if the source gave none.",
    ),
    define_column("purchase_date", DATE, "Day of purchase."),
    define_column("amount", MONEY, "Exact amount paid, above zero."),
    define_column(
        "item_category", TEXT, "Category of the item, trimmed, with its case kept."
    ),
    define_column(
        "is_returned", FLAG, "The item came back; false if the source did not say."
    ),
    define_column(
        "days_to_first_purchase",
        INTEGER,
        "Days from this row's signup to its purchase.",
    ),
    *FLAG_COLUMNS,
]
REJECTED_COLUMNS = [
    *SOURCE_COLUMNS,
    *FLAG_COLUMNS,
    define_column(
        "rejection_reasons",
        ArrayType(TEXT),
        "Every rule the row breaks, in rule order.",
    ),
]
CLUSTER_ID = define_column(
    "cluster_id",
    INTEGER,
    "Nearest centroid. The number means nothing outside its model version.",
)
FILE_NAME = define_column("file_name", TEXT, "Name of the landed file.")
RECEIVED_AT = define_column("received_at", TIME, "When the file landed, in UTC.")
CONTENT = define_column(
    "content", BinaryType(), "The bytes of the file; null if it was unreadable."
)
RECORD_ID = define_column(
    "record_id", INTEGER, "Number given to the feed record at ingestion."
)
SOURCE_FILE = define_column("source_file", TEXT, "Delivery in which the record came.")
INGESTED_AT = define_column(
    "ingested_at", TIME, "When the record was ingested, in UTC."
)
LANDING_COLUMNS = [
    FILE_NAME,
    RECEIVED_AT,
    define_column(
        "record_position", INTEGER, "Rises with the record's line within its file."
    ),
    define_column("landing_run", INTEGER, "Number of the run that loaded the file."),
]

SOURCE_COLUMN_NAMES = [column.name for column in SOURCE_COLUMNS]
CLEAN_COLUMN_NAMES = [column.name for column in CLEAN_COLUMNS]
FILES_SCHEMA = StructType([FILE_NAME, RECEIVED_AT, CONTENT])
FEED_SCHEMA = StructType([RECORD_ID, SOURCE_FILE, INGESTED_AT, *SOURCE_COLUMNS])
FEED_REJECTED_SCHEMA = StructType(
    [RECORD_ID, SOURCE_FILE, INGESTED_AT, *REJECTED_COLUMNS]
)

RAW = Table(
    BRONZE,
    "raw_transactions",
    "The latest full extract, one row per CSV record, with its text untouched.",
    StructType(SOURCE_COLUMNS),
)
LANDED = Table(
    BRONZE,
    "landed_transactions",
    "The records of every sound file that has landed, with their text untouched.",
    StructType([*LANDING_COLUMNS, *SOURCE_COLUMNS]),
    group="landing",
)
MANIFEST = Table(
    BRONZE,
    "load_manifest",
    "Every file that has landed, and what became of it.",
    StructType(
        [
            FILE_NAME,
            RECEIVED_AT,
            define_column("checksum", TEXT, "SHA-256 of the bytes, in hexadecimal."),
            define_column(
                "status", TEXT, "loaded, replay, unreadable, bad_header or malformed."
            ),
            define_column(
                "replay_of", TEXT, "For a replay, the first file with the same bytes."
            ),
            define_column("loaded_rows", INTEGER, "Records that the file added."),
        ]
    ),
    group="landing",
)
QUARANTINED_FILES = Table(
    BRONZE,
    "quarantined_files",
    "Landed files that could not be loaded, kept for repair. A large one has several rows.",
    StructType(
        [
            FILE_NAME,
            RECEIVED_AT,
            define_column("cause", TEXT, "unreadable, bad_header or malformed."),
            define_column(
                "piece_position", INTEGER, "Orders the pieces of one file, from 0."
            ),
            define_column(
                "content", BinaryType(), "Whole lines of the file; null if unreadable."
            ),
        ]
    ),
    group="landing",
)
CLEAN = Table(
    SILVER,
    "cleaned_transactions",
    "Transactions that break no rule, typed and with their defaults applied.",
    StructType(CLEAN_COLUMNS),
    group="silver",
    hidden=_VERSION_STAMP_SCHEMA,
)
REJECTED = Table(
    SILVER,
    "rejected_transactions",
    "Source rows that break a rule, with their original text and every reason.",
    StructType(REJECTED_COLUMNS),
    group="silver",
)
FEED_REJECTED = Table(
    SILVER,
    "rejected_feed_records",
    "Feed records that a merge passed over, each once, with their text and reasons.",
    FEED_REJECTED_SCHEMA,
    group="silver",
)
LANDED_REJECTED = Table(
    SILVER,
    "rejected_landed_records",
    "Landed records that a merge passed over, with their text and reasons.",
    StructType([*LANDING_COLUMNS, *REJECTED_COLUMNS]),
    group="silver",
)
SEGMENTS = Table(
    GOLD,
    "analytics_customer_segments",
    "One row per clean transaction, not per customer, with the cluster that it falls in.",
    StructType([*CLEAN_COLUMNS, CLUSTER_ID]),
    hidden=_VERSION_STAMP_SCHEMA,
)
CUSTOMER_SEGMENTS = Table(
    GOLD,
    "customer_clusters",
    "One row per customer, with the cluster of their average transaction.",
    StructType(
        [
            define_column("customer_id", TEXT, "The customer."),
            define_column(
                "transaction_count", INTEGER, "How many transactions they made."
            ),
            define_column("mean_amount", REAL, "Their mean amount."),
            CLUSTER_ID,
        ]
    ),
)
