"""Streaming ingestion into the Bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillsift.operators.skew import deduplicate_stream
from tillsift.plans.bronze import append_landing, write_landing
from tillsift.retail.tables import LANDED
from tillsift.sources.warehouse import Draft, Warehouse
from tillsift.streaming.runner import start_stream
from tillsift.streaming.tables import FEED_RECORDS


def load_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of CSV files. The manifest detects replayed files regardless of delay."""
    return start_stream(files, warehouse, LANDED.group, write_landing, every)


def watch_folder(warehouse: Warehouse, folder: str, every: str) -> StreamingQuery:
    """Poll a landing folder at the interval `every` and ingest new files.

    Spark's file source would miss empty files and corrected files that reuse a name, so this
    stream only triggers each poll and the manifest tracks which files have been processed.
    """
    trigger_df = warehouse.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    return (
        trigger_df.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/_streams/landing_clock"
        )
        .trigger(processingTime=every)
        .foreachBatch(lambda *_: append_landing(warehouse, folder))
        .start()
    )


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by `record_id`.

    No watermark is used because duplicates can arrive at any time and late records must not be
    dropped. The state holds the record IDs, evenly distributed across partitions.
    """
    return deduplicate_stream(feed, "record_id")


def store_records(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated feed records to Bronze."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(FEED_RECORDS, batch_df)

    return start_stream(
        deduplicate_records(feed), warehouse, FEED_RECORDS.group, write_batch, every
    )
