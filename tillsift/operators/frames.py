"""Small general-purpose DataFrame operators."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline_outer,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Map literal lookups are linear scans, so larger lookups use a join instead.
MAX_INLINE_LOOKUP = 128

_MAX_BROADCAST_LOOKUP_BYTES = 64 << 20
_LOOKUP_SALTS = 256
_COPIES_PER_CHUNK = 100_000


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal from nested lists and dicts, sent to Spark in one call, not one per item."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(
    summaries: Iterable[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Combine the columns of several summary DataFrames without a join.

    Each summary must have one row per `by` key (including null), or a single row if `by` is empty.
    """
    unioned = union_all(summaries)
    return unioned.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in by)
    )


def group_by_columns(
    df: DataFrame, columns: Sequence[str], *measures: Column
) -> DataFrame:
    """Group by `columns` and return them followed by the aggregate `measures`.

    Multiple columns are packed into one struct key, which each aggregation step can copy as bytes
    instead of decoding field by field.
    """
    if len(columns) == 1:
        return df.groupBy(*columns).agg(*measures)
    aggregated = df.groupBy(struct(*columns).alias("_row")).agg(*measures)
    return aggregated.select("_row.*", *aggregated.columns[1:])


def aggregate_to_rows(
    df: DataFrame, label_col: str, measures: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return one row per entry of `measures`: its name in `label_col`, then its aggregates.

    All aggregates share one scan, and every row is returned even if `df` is empty.
    """
    rows = [
        struct(lit(name).alias(label_col), *columns)
        for name, columns in measures.items()
    ]
    return df.agg(array(*rows).alias("rows")).select(inline_outer("rows"))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, to avoid recomputing expensive columns.

    Catalyst pushes an ordinary filter below a projection by inlining each column's expression once
    per reference. It cannot push down a generator, so the filter is implemented with `explode`.
    """
    match_array = when(condition, array(lit(1)))
    return df.withColumn("_kept", explode(match_array)).drop("_kept")


def add_lookup_column(
    df: DataFrame,
    key: str,
    values: Mapping[str, Any],
    default: Any,
    name: str,
    data_type: str,
) -> DataFrame:
    """Add column `name` by looking up string column `key` in `values`, falling back to `default`.

    Small lookups are inlined as a map literal, and larger ones use a broadcast join. Above the
    broadcast size limit, the join is salted to handle key skew.
    """
    fallback = nested_literal([default], f"array<{data_type}>")[0]
    if len(values) <= MAX_INLINE_LOOKUP:
        lookup_map = map_from_arrays(
            nested_literal(list(values), "array<string>"),
            nested_literal(list(values.values()), f"array<{data_type}>"),
        )
        return df.withColumn(
            name, coalesce(try_element_at(lookup_map, col(key)), fallback)
        )
    lookup_df = create_small_dataframe(
        df.sparkSession, values.items(), f"{key} string, {name} {data_type}"
    )
    if len(json.dumps(values)) <= _MAX_BROADCAST_LOOKUP_BYTES:
        joined = df.join(broadcast(lookup_df), key, "left")
    else:
        salted_df = df.withColumn("_salt", spark_partition_id() % _LOOKUP_SALTS)
        salted_lookup = lookup_df.withColumn(
            "_salt", expr(f"explode(sequence(0, {_LOOKUP_SALTS - 1}))")
        )
        joined = salted_df.join(salted_lookup, [key, "_salt"], "left")
    return joined.select(*df.columns, coalesce(name, fallback).alias(name))


def top_n_per_group(
    df: DataFrame,
    group: str,
    order_by: Sequence[Column | str],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `size` rows per group, with a one-based row number in `rank_col`.

    Spark applies the limit within each input partition before the shuffle, so a skewed group
    shuffles only `size` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= size).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in `count_col`, which must be positive, then drop that column.

    The work is chunked and repartitioned first, so no single task writes a large group of copies.
    """
    count = col(count_col)
    chunk_starts = sequence(lit(0), count - 1, lit(_COPIES_PER_CHUNK))
    chunks = df.withColumn("_start", explode(chunk_starts)).repartition(
        *df.columns, "_start"
    )
    chunk_size = least(count - col("_start"), lit(_COPIES_PER_CHUNK)).cast("int")
    repeated = chunks.withColumn("_copy", explode(array_repeat(lit(0), chunk_size)))
    return repeated.drop(count_col, "_start", "_copy")
