"""Approximate statistics from fixed-size sketches, built in one scan. Only sketches are shuffled."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline_outer,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillsift.functions.aggregates import (
    approx_median,
    distinct_sketch,
    merged_distinct_count,
    merged_quantiles,
    quantile_sketch,
)
from tillsift.operators.frames import filter_without_pushdown, aggregate_to_rows

LANES = 256

# Number of significant decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15


def group_by_with_salt(df: DataFrame, *by: Column | str) -> GroupedData:
    """Group by `by` plus one of `LANES` salt values, as the first step of a two-stage aggregation.

    Each task emits a full sketch per group. With one task per input split of a very large table,
    merging all of a group's sketches in a single task would take longer than the scan.
    """
    return df.withColumn("_lane", spark_partition_id() % LANES).groupBy(*by, "_lane")


def profile_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the non-null row count and approximate distinct count of each column."""

    def build_partial_agg(name: str) -> Column:
        sketch = distinct_sketch(col(name)).alias("sketch")
        return struct(count(name).alias("rows"), sketch).alias(name)

    def build_metrics(name: str) -> list[Column]:
        return [
            zeroifnull(F.sum(f"{name}.rows")).alias("non_null_rows"),
            merged_distinct_count(f"{name}.sketch").alias("approx_distinct"),
        ]

    partial_df = group_by_with_salt(df).agg(*map(build_partial_agg, df.columns))
    return aggregate_to_rows(
        partial_df, "column_name", {name: build_metrics(name) for name in df.columns}
    )


def approx_medians(df: DataFrame, value_col: str, *by: str) -> DataFrame:
    """Compute a column's approximate `median` as a double, per group or over all rows."""
    partial_df = group_by_with_salt(df, *by).agg(
        quantile_sketch(col(value_col)).alias("sketch")
    )
    return partial_df.groupBy(*by).agg(approx_median("sketch").alias("median"))


def approx_quantile_boundaries(
    df: DataFrame, group: str, value_col: str, num_buckets: int = 100
) -> DataFrame:
    """Compute approximate quantile boundaries of a decimal column for each group.

    Returns `approx_<value_col>` and the group's `row_count` for each `boundary` from 0 to
    `num_buckets`. The minimum and maximum are exact. The other boundaries are actual values from
    the group, with a rank error of up to about 0.15%.
    """
    estimate_col = f"approx_{value_col}"
    probabilities_sql = ", ".join(
        f"{boundary / num_buckets}D" for boundary in range(1, num_buckets)
    )
    partial_df = group_by_with_salt(df, group).agg(
        count("*").alias("rows"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        quantile_sketch(col(value_col)).alias("sketch"),
    )
    merged_df = partial_df.groupBy(group).agg(
        F.sum("rows").alias("row_count"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        merged_quantiles("sketch", expr(f"array({probabilities_sql})")).alias("inner"),
    )
    explode_sql = (
        f"posexplode(concat(array(low), inner, array(high))) AS (place, {estimate_col})"
    )
    boundaries_df = restore_decimal_precision(
        merged_df.selectExpr("*", explode_sql), estimate_col, df, group, value_col
    )
    return boundaries_df.selectExpr(
        group,
        "bigint(place) AS boundary",
        "row_count",
        f"CASE place WHEN 0 THEN low WHEN {num_buckets} THEN high ELSE {estimate_col} END AS {estimate_col}",
    )


def restore_decimal_precision(
    estimates_df: DataFrame,
    estimate_col: str,
    df: DataFrame,
    group: str,
    value_col: str,
) -> DataFrame:
    """Map each estimate in `estimate_col` back to an actual decimal value from its group.

    Quantile sketches store doubles, which lose precision beyond 15 digits. Such values are rare,
    and Parquet statistics let the lookup skip every row group that contains none.
    """
    decimal_type = df.schema[value_col].dataType
    precision_limit = 10 ** max(_DOUBLE_DIGITS - decimal_type.scale, 0)
    originals_df = (
        df.filter(
            f"{value_col} >= {precision_limit} OR {value_col} <= -{precision_limit}"
        )
        .groupBy(
            col(group).alias("_group"), col(value_col).cast("double").alias("_rounded")
        )
        .agg(F.min(value_col).alias("_original"))
    )
    join_condition = expr(f"{group} <=> _group AND {estimate_col} = _rounded")
    joined_df = estimates_df.join(originals_df, join_condition, "left")
    restored_value = coalesce("_original", col(estimate_col).try_cast(decimal_type))
    return joined_df.withColumn(estimate_col, restored_value).select(
        estimates_df.columns
    )


def find_heavy_hitters(df: DataFrame, column: str, support: float) -> DataFrame:
    """Find values that make up a large fraction of a column's non-null rows, with `approx_rows`.

    Every value with a relative frequency of at least `support` is reported, and none below
    `support / 2`. Frequencies are overestimated by at most `support / 5`.
    """
    # The frequent-items sketch has a maximum count error of 3.5 * total rows / items tracked.
    max_items_tracked = round(20 / support)
    partial_df = group_by_with_salt(filter_without_pushdown(df, isnotnull(column))).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS seen"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(seen, {max_items_tracked}), {max_items_tracked // 10}) AS top"
    # Group by a constant so that empty input yields no rows instead of merging zero sketches.
    merged_df = partial_df.groupBy(lit(True)).agg(
        F.sum("rows").alias("total"), expr(top_k_sql)
    )
    candidates_df = merged_df.select(
        "total", inline_outer("top").alias(column, "approx_rows")
    )
    return candidates_df.filter(
        col("approx_rows") >= col("total") * 0.75 * support
    ).drop("total")
