"""Exactly-once micro-batch writes to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillsift.session import set_defaults
from tillsift.sources.warehouse import Draft, Warehouse

# Use RocksDB because deduplication state holds every record ID and can outgrow the JVM heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking state row counts for progress metrics costs an extra lookup per key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each stateful operator has one store per partition; even an empty one would preallocate 4 MiB.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    group: str,
    write_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch to a table group using `write_batch`.

    Each batch's writes are published atomically in one release along with its batch ID. If Spark
    replays the last batch after a restart, that ID shows whether it was already committed.

    `every` is the trigger interval, such as "1 minute". If omitted, the query processes the
    available data and stops, which suits scheduled jobs. Both modes resume from the query's own
    checkpoint. State is stored in RocksDB unless the session configures another provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Track batch IDs per query ID: a new checkpoint resets batch IDs and gets a new query ID.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch_of_{query_id}"
        with warehouse.draft() as draft:
            if batch_id <= draft.base(group).marks.get(last_batch_key, -1):
                # Already committed, but upstream stateful operators only save their state if the
                # batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(draft, batch_df)
                draft.publish(marks={last_batch_key: batch_id})

    set_defaults(stream_df.sparkSession, _STATE_STORE_CONFIG)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{group}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
