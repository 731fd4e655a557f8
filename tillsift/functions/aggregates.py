"""Aggregates shared by the reports. All combine map-side, so skewed groups add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    nullif,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

# KLL sketches of this size have a rank error below 0.15% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2000

# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
_LOG2_REGISTERS = 14

# Amounts are split into multiples of this unit and a remainder, so neither sum overflows a decimal.
_HIGH_PART_UNIT = 10**14


def rounded_mean(amount: Column, scale: int = 2) -> Column:
    """Return the exact mean of a decimal column, rounded half away from zero, or null if empty.

    `round(avg(...))` rounds twice, and its sum can overflow. This uses long division instead: first
    the high part of the sum, then the rest. The quotient is exact to `scale + 1` decimal places,
    with a trailing sticky digit for any remainder, so it is only rounded once.
    """
    unit = lit(_HIGH_PART_UNIT).cast(DecimalType(15))
    step = expr(f"1e-{scale + 1}BD")
    has_high_part = F.abs(amount) >= unit
    count = nullif(F.count(amount), lit(0))
    high_part = when(
        has_high_part, call_function("div", amount, unit).cast(DecimalType(20))
    )
    high_sum = zeroifnull(F.sum(high_part))
    low_sum = F.sum(when(has_high_part, amount % unit).otherwise(amount))

    residual = ((high_sum % count) * unit).cast(DecimalType(28)) + low_sum.cast(
        DecimalType(37, 9)
    )
    remainder = pmod(residual, count * step)
    low_mean = ((residual - remainder) / count).cast(DecimalType(20 + scale, scale + 1))
    high_mean = (call_function("div", high_sum, count) * unit).cast(DecimalType(30))
    mean = (
        high_mean
        + low_mean
        + when(remainder > 0, expr(f"5e-{scale + 2}BD")).otherwise(0)
    )
    return F.round(mean, scale).cast(DecimalType(38, scale))


def quantile_sketch(value: Column) -> Column:
    """Build a compact, mergeable KLL sketch of the non-null values, cast to double."""
    return kll_sketch_agg_double(value.cast("double"), _QUANTILE_SKETCH_SIZE)


def merged_quantiles(sketch_col: str, probabilities: Column) -> Column:
    """Merge a `quantile_sketch` column and return the quantiles at the given probabilities.

    `probabilities` may be a scalar or an array. Each quantile is one of the input values, to 15
    significant digits. Returns null if there are no values.
    """
    merged = kll_merge_agg_double(sketch_col, _QUANTILE_SKETCH_SIZE)
    has_values = kll_sketch_get_n_double(merged) > 0
    return when(has_values, kll_sketch_get_quantile_double(merged, probabilities))


def approx_median(sketch_col: str) -> Column:
    """Return the approximate median from a `quantile_sketch` column."""
    return merged_quantiles(sketch_col, lit(0.5))


def distinct_sketch(value: Column) -> Column:
    """Build a fixed-size, mergeable HyperLogLog sketch of the distinct non-null values."""
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)


def merged_distinct_count(sketch_col: str) -> Column:
    """Merge a `distinct_sketch` column and estimate the overall distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def approx_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values."""
    return hll_sketch_estimate(distinct_sketch(value))


def flag_rates(flag: Column, was_missing: Column) -> tuple[Column, Column]:
    """Return the rate at which a flag is true over all rows and over non-defaulted rows.

    Defaulting missing flags to false biases the first rate downward, so report the two together.
    """
    is_known = ~was_missing
    return (
        try_divide(count_if(flag), F.count("*")),
        try_divide(count_if(flag & is_known), count_if(is_known)),
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain `xxhash64`, null positions affect it."""
    null_flags = [f"{name} IS NULL" for name in columns]
    return expr(f"xxhash64({', '.join([*columns, *null_flags])})")


def checksum(columns: Sequence[str]) -> Column:
    """Return the row count and sum of row hashes. Duplicates affect it; row order does not."""
    hash_sum = F.sum(row_hash(columns).cast(DecimalType(38, 0)))
    return struct(F.count("*").alias("rows"), hash_sum.alias("hashes"))
