"""Data contracts: named data quality checks, violation reports, and a quality gate.

A report is a DataFrame of `check_name`, `violations` and `passed`, one row per check. All checks
passed to one `run_checks` call share a single scan. Combine reports with `union_all`.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    exists,
    expr,
    greatest,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from tillsift.functions.logic import any_null, any_of
from tillsift.functions.text import MISSING_MARKER, is_blank
from tillsift.operators.frames import union_all

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Check:
    """A named check that passes when its `violations` aggregate is zero.

    Row-level checks also set `offends`, the predicate that identifies violating rows.
    """

    name: str
    violations: Column
    offends: Column | None = None


class GateFailure(Exception):
    """Raised when a check suite fails.

    `report` holds all report rows, and `failed` maps each failed check to its violation count.
    """

    def __init__(self, suite: str, report: list[Row], schema: StructType):
        self.suite = suite
        self.report = report
        self.schema = schema
        self.failed = {
            name: violations for name, violations, passed in report if not passed
        }
        summary = ", ".join(
            f"{name} ({violations})" for name, violations in self.failed.items()
        )
        super().__init__(f"{suite} failed: {summary}")


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Build a report of all checks in one aggregation. A count that overflows bigint raises."""
    totals = df.agg(*(check.violations.alias(check.name) for check in checks))
    counts = totals.unpivot([], [check.name for check in checks], "check_name", "found")
    on_overflow = (
        "raise_error(concat(check_name, ' has too many violations to report: ', found))"
    )
    violations = f"if(found > {2**63 - 1}, {on_overflow}, bigint(found))"
    return counts.selectExpr(
        "check_name", f"{violations} AS violations", "found = 0 AS passed"
    )


def enforce(suite: str, report: DataFrame) -> list[Row]:
    """Collect a report and return its rows, or raise `GateFailure` if any check failed."""
    rows = report.collect()
    if not all(row.passed for row in rows):
        raise GateFailure(suite, rows, report.schema)
    log.info("%s passed %d checks", suite, len(rows))
    return rows


def expect_no_rows(name: str, condition: Column) -> Check:
    """Expect no rows to match `condition`."""
    return Check(name, count_if(condition), condition)


def expect_true(name: str, condition: Column | bool) -> Check:
    """Expect a table-level condition to be true. False or null counts as one violation."""
    return Check(name, when(lit(condition), 0).otherwise(1))


def expect_min_rows(name: str, min_rows: int) -> Check:
    """Expect at least `min_rows` rows. The violation count is the shortfall."""
    return Check(name, greatest(min_rows - count("*"), lit(0)))


def expect_zero_sum(name: str, row_expr: str) -> Check:
    """Expect a SQL expression to sum to zero. The violation count is the sum's absolute value."""
    return Check(name, expr(f"abs(zeroifnull(sum({row_expr})))"))


def expect_not_null(name: str, columns: Iterable[str]) -> Check:
    """Expect no nulls in any of the columns."""
    return expect_no_rows(name, any_null(columns))


def expect_no_sentinel(
    name: str, columns: Iterable[str], sentinel: str = MISSING_MARKER
) -> Check:
    """Expect no value in the columns to equal `sentinel`, compared without trimming."""
    return expect_no_rows(name, any_of(col(column) == sentinel for column in columns))


def expect_not_blank(name: str, columns: Iterable[str]) -> Check:
    """Expect no empty or whitespace-only values in any of the columns."""
    return expect_no_rows(name, any_of(is_blank(col(column)) for column in columns))


def expect_parseable(
    name: str,
    column: str,
    parse: Callable[[Column], Column],
    allow_missing: bool = False,
) -> Check:
    """Expect the untrimmed text to parse. `allow_missing` exempts nulls and the missing marker."""
    text = col(column)
    invalid = parse(text).isNull()
    return expect_no_rows(
        name, (text != MISSING_MARKER) & invalid if allow_missing else invalid
    )


def expect_in(name: str, column: str, allowed_values: Iterable) -> Check:
    """Expect every non-null value to exactly match one of `allowed_values`."""
    return expect_no_rows(name, ~col(column).isin(*allowed_values))


def expect_non_empty_array(name: str, column: str) -> Check:
    """Expect every row to have a non-null, non-empty array with no null elements."""
    return expect_no_rows(
        name, isnull(column) | (size(column) == 0) | exists(column, isnull)
    )


def expect_unique(name: str, key: str, ignore_nulls: bool = False) -> Check:
    """Expect `key` to be unique. Null keys are violations unless `ignore_nulls` is set."""
    return Check(name, count(key if ignore_nulls else "*") - count_distinct(key))


def expect_schema(name: str, df: DataFrame, schema: StructType) -> Check:
    """Expect column names, types and order to match `schema` exactly."""
    return expect_true(name, has_schema(df, schema))


def check_row_count(
    name: str, source: DataFrame, outputs: Iterable[DataFrame]
) -> DataFrame:
    """Return a one-row report reconciling the total row count of `outputs` against `source`."""
    signs = [
        source.selectExpr("1 AS sign"),
        *(df.selectExpr("-1 AS sign") for df in outputs),
    ]
    return run_checks(union_all(signs), [expect_zero_sum(name, "sign")])


def has_schema(df: DataFrame, schema: StructType) -> bool:
    """Return whether column names, types and order match `schema`.

    Nullability is lost in a Parquet round trip, so it is checked at row level instead.
    """
    return df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to `schema`, so row-level checks can run despite a schema mismatch.

    Missing columns and values that cannot be cast become null.
    """
    if has_schema(df, schema):
        return df
    padded = df.withColumns(
        {name: lit(None) for name in schema.names if name not in df.columns}
    )
    return padded.select(
        *(col(f.name).try_cast(f.dataType).alias(f.name) for f in schema)
    )
