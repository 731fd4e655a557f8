"""Helpers for building small tables and comparing results."""

import math
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillsift.operators.frames import create_small_dataframe
from tillsift.queries.index import QUERIES
from tillsift.retail.tables import CLEAN, FEED_SCHEMA, RAW, SOURCE_COLUMN_NAMES
from tillsift.sources.tables import Table
from tillsift.sources.warehouse import Warehouse

HEADER = ",".join(SOURCE_COLUMN_NAMES).encode()


class Stop(Exception):
    """Raised to simulate a job crash."""


def crash_after_publish(warehouse: Warehouse, target_table: Table) -> Warehouse:
    """Return a warehouse with the same root that raises `Stop` after publishing `target_table`."""

    def on_publish(table: Table) -> None:
        if table == target_table:
            raise Stop

    return Warehouse(warehouse.spark, warehouse.root, on_publish)


def raw_row(transaction_id="T1", **changes) -> dict:
    """Build a valid synthetic source row with optional field overrides."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "signup_date": "2024-03-02",
        "purchase_date": "2024-03-09",
        "amount": "12.50",
        "item_category": "Garden",
        "is_returned": "FALSE",
    } | changes


def clean_row(transaction_id="T1", **changes) -> dict:
    """Build the cleansed equivalent of `raw_row` with optional field overrides."""
    row = {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "signup_date": date(2024, 3, 2),
        "purchase_date": date(2024, 3, 9),
        "amount": "12.50",
        "item_category": "Garden",
        "is_returned": False,
        "days_to_first_purchase": 7,
        "signup_date_was_missing": False,
        "is_returned_was_missing": False,
    } | changes
    if changes.get("purchase_date") and "days_to_first_purchase" not in changes:
        row["days_to_first_purchase"] = (row["purchase_date"] - row["signup_date"]).days
    return row | {"amount": None if row["amount"] is None else Decimal(row["amount"])}


def feed_row(record_id: int, transaction_id="T1", hour: int = 0, **changes) -> dict:
    """Build a feed record ingested at the given hour on a fixed date."""
    metadata = {"source_file": "drop.csv", "ingested_at": datetime(2024, 3, 10, hour)}
    return {"record_id": record_id, **metadata, **raw_row(transaction_id, **changes)}


def make_df(spark: SparkSession, schema, rows) -> DataFrame:
    """Create a DataFrame from dict rows."""
    return create_small_dataframe(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, RAW.schema, rows)


def make_clean_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, CLEAN.schema, rows)


def make_feed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, FEED_SCHEMA, rows)


def csv_bytes(*rows: dict) -> bytes:
    """Serialize rows as a well-formed CSV file. Fields must not require quoting."""
    return b"\n".join([HEADER, *(",".join(row.values()).encode() for row in rows), b""])


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted so that their order does not depend on the query plan."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in collect_sorted_rows(df)]


def column_of(df: DataFrame, name: str = "transaction_id") -> list:
    return [value for (value,) in collect_sorted_rows(df.select(name))]


def get_failed_checks(report: DataFrame) -> dict[str, int]:
    """Map each failed check in the report to its observed value."""
    return {name: observed for name, observed, passed in report.collect() if not passed}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    return find_spec(module) and getattr(import_module(module), name.upper(), None)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (df.toArrow(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _is_close(found, expected) -> bool:
    if found == expected or type(found) is not type(expected):
        return found == expected
    if isinstance(found, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, dict):
        return _is_close(tuple(found.items()), tuple(expected.items()))
    if isinstance(found, tuple | list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    return False
