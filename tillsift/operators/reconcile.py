"""Table reconciliation: find common keys and rows, and mismatches on common keys.

Tables are unioned and aggregated rather than joined. Counting uses map-side aggregation, is
null-safe, and scales linearly even when a key or row has billions of duplicates on both sides.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, when

from tillsift.functions.aggregates import checksum
from tillsift.functions.logic import any_of, matching_labels
from tillsift.operators.frames import group_by_columns, repeat_rows, union_all
from tillsift.operators.sieve import prefilter_by_keys
from tillsift.operators.skew import find_hot_key_hashes, salted_join
from tillsift.sources.scratch import snapshot


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check by checksum whether two tables contain the same rows, including duplicates.

    Only the left table's columns are compared, and no rows are shuffled. False is definitive, and
    the false positive rate is about 1 in 2^64, so this is a cheap first check for tables that are
    expected to match.
    """
    checksum_dfs = (
        df.agg(checksum(left.columns).alias("checksum")) for df in (left, right)
    )
    first, second = union_all(checksum_dfs).collect()
    return first == second


def is_key(df: DataFrame, key: Column | str) -> bool:
    """Check whether `key` is unique and non-null across all rows."""
    return df.agg(count("*") == count_distinct(key)).first()[0]


def census(tables: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct value of `columns`, with one count column named after each table."""
    unioned_df = union_all(
        df.selectExpr(*columns, f"{index} AS _table")
        for index, df in enumerate(tables.values())
    )
    count_exprs = [
        expr(f"count_if(_table = {index}) AS {name}")
        for index, name in enumerate(tables)
    ]
    return group_by_columns(unioned_df, columns, *count_exprs)


def find_common_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in both tables. Null counts as a single key."""
    key_counts_df = census({"left_rows": left, "right_rows": right}, [key])
    return key_counts_df.filter("left_rows > 0 AND right_rows > 0").select(key)


def find_missing_keys(
    source: DataFrame, outputs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Return the distinct source keys absent from every output. Null counts as a single key."""
    return (
        _count_source_and_output_rows(source, outputs, key)
        .filter("output_rows = 0")
        .select(key)
    )


def find_unexpected_keys(
    source: DataFrame, outputs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Return the distinct output keys absent from the source. Null counts as a single key."""
    return (
        _count_source_and_output_rows(source, outputs, key)
        .filter("source_rows = 0")
        .select(key)
    )


def _count_source_and_output_rows(
    source: DataFrame, outputs: Sequence[DataFrame], key: str
) -> DataFrame:
    output_keys_df = union_all(output.select(key) for output in outputs)
    return census({"source_rows": source, "output_rows": output_keys_df}, [key])


def diff_rows(
    left: DataFrame, right: DataFrame, columns: Sequence[str], sides: tuple[str, str]
) -> DataFrame:
    """Return the distinct rows present in only one table, identified by a leading `side` column."""
    row_counts_df = census({"left_rows": left, "right_rows": right}, columns)
    side = when(col("right_rows") == 0, sides[0]).otherwise(sides[1])
    return row_counts_df.filter("left_rows = 0 OR right_rows = 0").select(
        side.alias("side"), *columns
    )


def compare_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute per-key comparison metrics over `columns` without joining the tables.

    `left_rows` and `right_rows` are the key's row counts. `lone_versions` counts its distinct rows
    present in only one table. `differing_pairs` counts the mismatched pairs that a join on the key
    would produce: all pairs minus the equal ones. Null keys produce no pairs. `extra_aggs` are
    additional aggregates over the key's distinct rows.
    """
    row_counts_df = census({"_left": left, "_right": right}, [key, *columns])
    key_stats_df = row_counts_df.groupBy(key).agg(
        expr("sum(_left) AS left_rows"),
        expr("sum(_right) AS right_rows"),
        expr("count_if(_left = 0 OR _right = 0) AS lone_versions"),
        F.sum(pair_count("_left", "_right")).alias("_equal_pairs"),
        *extra_aggs,
    )
    mismatch_count = pair_count("left_rows", "right_rows") - col("_equal_pairs")
    differing_pairs = when(isnull(key), 0).otherwise(mismatch_count).cast("decimal(38)")
    return key_stats_df.withColumn("differing_pairs", differing_pairs).drop(
        "_equal_pairs"
    )


def pair_count(left_rows: str, right_rows: str) -> Column:
    """Multiply two counts as decimals, since about three billion rows per side overflows bigint."""
    return expr(f"cast({left_rows} AS decimal(18)) * cast({right_rows} AS decimal(18))")


def total_differing_pairs() -> Column:
    """Sum `differing_pairs` over the output of `compare_by_key`."""
    return expr("zeroifnull(sum(nullif(differing_pairs, 0)))")


def summarize_diff_by_key(
    left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per mismatched key, with `differing_pairs` and `differing_columns`."""
    # For a key in both tables, a column differs in some pair unless it is equal in all the rows.
    mismatch_flags = [
        expr(
            f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)) AS {name}"
        )
        for name in columns
    ]
    mismatched_keys_df = compare_by_key(
        left, right, key, columns, *mismatch_flags
    ).filter("differing_pairs > 0")
    differing_columns = matching_labels({name: col(name) for name in columns})
    return mismatched_keys_df.select(
        key, "differing_pairs", differing_columns.alias("differing_columns")
    )


def diff_by_key(
    left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per mismatched row pair sharing a non-null key, with `differing_columns`.

    Mismatched keys are found first by aggregation, and only their rows are joined. Duplicate rows
    are compared once and hot keys are salted, so the cost is dominated by writing the result. The
    result is large when a key has many mismatched rows in both tables. `summarize_diff_by_key`
    avoids this fan-out.
    """
    mismatched_keys_df = snapshot(
        compare_by_key(left, right, key, columns).filter("differing_pairs > 0")
    )

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        candidates_df = prefilter_by_keys(df, mismatched_keys_df, key)
        row_counts_df = group_by_columns(
            candidates_df, [key, *columns], count("*").alias("copies")
        )
        return row_counts_df.toDF(
            key, *(f"{side}_{name}" for name in columns), f"{side}_copies"
        )

    mismatch_flags = {
        name: expr(f"left_{name} IS DISTINCT FROM right_{name}") for name in columns
    }
    pairs_df = salted_join(
        prepare_join_side(left, "left"),
        prepare_join_side(right, "right"),
        key,
        hot_left=find_hot_key_hashes(mismatched_keys_df, key, "left_rows"),
        hot_right=find_hot_key_hashes(mismatched_keys_df, key, "right_rows"),
    )
    diff_df = pairs_df.filter(any_of(mismatch_flags.values())).select(
        key,
        matching_labels(mismatch_flags).alias("differing_columns"),
        expr("left_copies * right_copies AS copies"),
    )
    return repeat_rows(diff_df, "copies")
