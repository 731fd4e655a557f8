"""Backfill historical data by running a streaming job over a stored table."""

import json
from collections.abc import Callable
from hashlib import sha256
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillsift.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 1 << 36

_MIN_BATCHES = 3
_STAGED_FILE_BYTES = 1 << 27


def backfill(
    warehouse: Warehouse,
    path: str,
    schema: StructType,
    start_query: Callable[[DataFrame], StreamingQuery],
    shuffle: bool = False,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Stream a whole Parquet table through the query from `start_query`, resuming if interrupted.

    The input is split into several micro-batches of at most `batch_bytes`, unless a single file is
    larger. Files are read in place, except in two cases that need a staging copy. A table with too
    few files is split into more, since a batch cannot be smaller than one file. And `shuffle` makes
    each batch representative of the whole table, for online learning that sorted input would bias.

    The query's checkpoint records the paths it has read, so the staging copy is created only once,
    alongside the checkpoint. A manifest written afterwards points later runs to the same files.
    """
    spark, fs = warehouse.spark, warehouse.files
    backfill_key = repr((path, schema.names, shuffle)).encode()
    folder = f"{warehouse.root}/_backfills/{sha256(backfill_key).hexdigest()[:16]}"
    source_stats = _summarize_table_files(spark, path)
    if not fs.exists(f"{folder}/input.json"):
        staging_path = f"{folder}/{uuid4().hex}"
        needs_copy = shuffle or source_stats.files < _MIN_BATCHES
        if needs_copy:
            _copy(
                spark.read.schema(schema).parquet(path),
                staging_path,
                source_stats.bytes,
                shuffle,
            )
        manifest = {
            "folder": staging_path if needs_copy else path,
            "source": source_stats.digest,
        }
        fs.publish_text(f"{folder}/input.json", json.dumps(manifest))

    manifest = json.loads(fs.read_text(f"{folder}/input.json"))
    if manifest["folder"] != path and manifest["source"] != source_stats.digest:
        raise ValueError(f"{path} has changed since it was copied for this backfill")
    target_batch_bytes = ceil(
        _summarize_table_files(spark, manifest["folder"]).bytes / (_MIN_BATCHES - 0.5)
    )
    reader = spark.readStream.option(
        "maxBytesPerTrigger", max(min(target_batch_bytes, batch_bytes), 1)
    )
    start_query(reader.schema(schema).parquet(manifest["folder"])).awaitTermination()


def _summarize_table_files(spark: SparkSession, path: str) -> Row:
    """Return a table's total `files` and `bytes`, and a `digest` of its file paths and sizes."""
    return (
        spark.read.load(path, "binaryFile")
        .selectExpr(
            "count(*) AS files",
            "zeroifnull(sum(length)) AS bytes",
            "bit_xor(xxhash64(path, length)) AS digest",
        )
        .first()
    )


def _copy(df: DataFrame, path: str, size_bytes: int, shuffle: bool) -> None:
    min_files = _MIN_BATCHES * df.sparkSession.sparkContext.defaultParallelism
    num_files = max(min_files, ceil(size_bytes / _STAGED_FILE_BYTES))
    if shuffle:
        df.repartition(num_files).write.parquet(path)
    else:
        df.write.option("maxRecordsPerFile", ceil(df.count() / num_files)).parquet(path)
