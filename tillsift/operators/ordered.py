"""Operators on globally ordered data that avoid sorting an entire table or key in a single task.

Each operator range-partitions the data into blocks, runs a window function within each block in
parallel, and combines the results using a summary with one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    last,
    lead,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillsift.operators.frames import union_all
from tillsift.sources.scratch import snapshot

BLOCK_COLUMN = "_block"

# Low-order bits dropped at each level of gap detection. No level sorts over 2^24 rows per block.
_GAP_LEVEL_BITS = (16, 40, 63)


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into balanced, ascending blocks identified by `BLOCK_COLUMN`.

    Rows must be unique on `order_by`. Spark resamples the range boundaries on every evaluation, so
    the result is materialized to keep the block ids stable.
    """
    return snapshot(
        df.repartitionByRange(*order_by).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def add_running_totals(
    blocks: DataFrame, order_by: str, weight_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `running_<weight>` (inclusive cumulative sum) and `total_<weight>` per `by` group.

    `blocks` must be unique on `by` and `order_by`, with a `BLOCK_COLUMN` that is non-decreasing in
    `order_by`, such as the one added by `assign_range_blocks`.
    """
    group_window = Window.partitionBy(*by)
    preceding = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy(*by, BLOCK_COLUMN).orderBy(order_by)

    block_sums = blocks.groupBy(*by, BLOCK_COLUMN).agg(
        *(F.sum(w).alias(w) for w in weight_cols)
    )
    offsets = block_sums.select(
        *by,
        BLOCK_COLUMN,
        *(
            zeroifnull(F.sum(w).over(preceding)).alias(f"running_{w}")
            for w in weight_cols
        ),
        *(F.sum(w).over(group_window).alias(f"total_{w}") for w in weight_cols),
    )
    running = {
        f"running_{w}": col(f"running_{w}") + F.sum(w).over(block_window)
        for w in weight_cols
    }
    return (
        blocks.join(offsets, [*by, BLOCK_COLUMN])
        .withColumns(running)
        .drop(BLOCK_COLUMN)
    )


def exact_quantile(value: Column, weight_col: str, quantile: float) -> Column:
    """Build an exact weighted quantile aggregate over the output of `add_running_totals`.

    The result is the smallest value whose cumulative weight is at least `quantile` of the total.
    """
    meets_threshold = col(f"running_{weight_col}") >= col(f"total_{weight_col}") * expr(
        f"{quantile}BD"
    )
    return F.min(when(meets_threshold, value))


def add_next_match(
    df: DataFrame, key: str, order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Add the `order_by` values of the next row with the same key that satisfies `condition`.

    The new columns are named `next_<column>`, and are null if there is no later match or the key is
    null. Rows must be unique on `order_by`. Skewed keys are split across multiple blocks.
    """
    blocks = assign_range_blocks(df, [key, *order_by])
    match_position = when(condition, struct(key, *order_by))

    def next_non_null(
        candidate: Column, window: Window, columns: Sequence[str]
    ) -> Column:
        desc_window = window.orderBy(*map(desc, columns)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return last(candidate, ignorenulls=True).over(desc_window)

    first_matches = blocks.groupBy(BLOCK_COLUMN).agg(
        F.min(match_position).alias("_head")
    )
    later_block_match = next_non_null(
        col("_head"), Window.partitionBy(), [BLOCK_COLUMN]
    )
    same_block_match = next_non_null(
        match_position, Window.partitionBy(BLOCK_COLUMN), [key, *order_by]
    )
    joined = blocks.join(
        first_matches.select(BLOCK_COLUMN, later_block_match.alias("_beyond")),
        BLOCK_COLUMN,
    ).withColumn("_next", coalesce(same_block_match, "_beyond"))
    same_key = col(f"_next.{key}") == col(key)
    next_cols = [
        when(same_key, col(f"_next.{name}")).alias(f"next_{name}") for name in order_by
    ]
    return joined.select(*df.columns, *next_cols)


def find_sequence_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return the maximal ranges of missing integers between a column's minimum and maximum.

    Values must be non-negative integers; nulls and duplicates are ignored. The first level finds
    gaps within small blocks, and each later level finds gaps between the previous level's blocks.
    """
    ranges = _find_consecutive_ranges(df, column)
    levels = []
    for bits in _GAP_LEVEL_BITS:
        blocks = ranges.withColumn(BLOCK_COLUMN, shiftright("low", bits))
        next_low = lead("low").over(Window.partitionBy(BLOCK_COLUMN).orderBy("low"))
        levels.append(blocks.select("high", next_low.alias("next_low")))
        ranges = blocks.groupBy(BLOCK_COLUMN).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        union_all(levels)
        .filter("next_low - high > 1")
        .selectExpr(
            "high + 1 AS first_missing",
            "next_low - 1 AS last_missing",
            "next_low - high - 1 AS missing_count",
        )
    )


def _find_consecutive_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return ranges of consecutive integers, `low` to `high`, within aligned 64-value buckets.

    Values are shuffled as bitmaps, so a nearly dense sequence takes about one bit per value.
    """
    bitmap = expr(f"bit_or(shiftleft(1L, int({column} % 64))) AS bits")
    buckets = df.groupBy(expr(f"{column} - {column} % 64 AS base")).agg(bitmap)
    bit_positions = buckets.selectExpr("*", "explode(sequence(0, 63)) AS place")
    run_starts = bit_positions.filter(
        "getbit(bits & ~shiftleft(bits, 1), place) = 1"
    ).selectExpr(
        "base + place AS low", "bin(shiftrightunsigned(bits, place)) AS onward"
    )
    run_length = "length(onward) - length(trim(TRAILING '1' FROM onward))"
    return run_starts.selectExpr("low", f"low + {run_length} - 1 AS high")
