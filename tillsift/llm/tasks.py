"""Helpers for running vectorized functions on text columns and adding the results to rows."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tillsift.llm.texts import BATCH_BYTES, bounded_slices, plain
from tillsift.operators.frames import get_unused_column_name
from tillsift.sources.filesystem import FileSystem
from tillsift.sources.scratch import ScratchDirectory, snapshot

_BROADCAST_BYTES = 16 << 20
_MAX_SIEVE_CELLS = 1 << 21
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class BloomFilter:
    """A Bloom filter over a column of 64-bit hashes, capped in size so it can be broadcast.

    There are no false negatives. False positives must be removed by a downstream join.
    """

    def __init__(self, materialized_df: DataFrame, column: str):
        self._cells = np.zeros(
            min(1 << materialized_df.count().bit_length(), _MAX_SIEVE_CELLS), np.int64
        )
        cell_idx = expr(f"shiftright({column}, 12) & {len(self._cells) - 1}")
        bits = [
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in (0, 6)
        ]
        bitmasks = (
            materialized_df.groupBy(cell_idx)
            .agg(expr(f"bit_or({' | '.join(bits)})"))
            .toArrow()
        )
        self._cells[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed hashes that may be in the column."""
        cells = self._cells[(hashes >> 12) & (len(self._cells) - 1)]
        return ((cells >> (hashes & 63)) & (cells >> ((hashes >> 6) & 63)) & 1).astype(
            bool
        )


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so it does not need to be installed on them."""

    def add_sources(
        archive: zipfile.ZipFile, directory: Traversable, prefix: str
    ) -> None:
        for entry in directory.iterdir():
            if entry.is_dir():
                add_sources(archive, entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        add_sources(archive, files("tillsift"), "tillsift")
    path = f"{ScratchDirectory.until_exit(spark).new_path()}.zip"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(path))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action finishes.

    Otherwise they remain until garbage collection and accumulate on disk across steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is wrapped in a generator (`explode`) so downstream filters do not recompute it.
    """
    temp_col = get_unused_column_name(df, "_record")
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    return (
        exploded_df.drop(*exploded_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_text_results(
    docs: DataFrame,
    func: Callable[[pa.StringArray], pa.StructArray],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to size-limited batches of texts."""
    ship_library(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    @arrow_udf(spark_schema)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in bounded_slices(texts, batch_bytes):
                yield func(plain(texts[chunk])).cast(arrow_type)
            pa.default_memory_pool().release_unused()

    return with_struct_fields(docs, process_texts("text"))


def flat_map_texts(
    docs: DataFrame,
    func: Callable[..., Iterable[dict]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each size-limited batch of documents to zero or more rows, such as partial counts.

    `func` receives the texts followed by the remaining columns, and yields dicts of arrays.
    """
    ship_library(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["text"], batch_bytes):
                other_cols = batch[chunk].drop_columns("text").columns
                for columns in func(plain(batch["text"][chunk]), *other_cols):
                    yield pa.record_batch(columns).cast(arrow_schema)
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(process_batches, spark_schema)


def materialize_with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` with a unique ID for every row, including duplicates."""
    return snapshot(df.withColumn(name, monotonically_increasing_id()))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`.

    The key sorts by `doc_id`, nulls last.
    """
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(is_null_id, "doc_id", xxhash64("text").alias("digest"))


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Check whether a materialized table's estimated size is within the 16 MiB broadcast limit.

    Broadcasting it avoids shuffling the texts in a join.
    """
    size_bytes = materialized_df.agg(
        F.sum(octet_length(struct("*").cast("string")))
    ).first()[0]
    return (size_bytes or 0) <= _BROADCAST_BYTES
