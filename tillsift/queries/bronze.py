"""Data quality checks and profiles for a Bronze load (the `raw_transactions` table)."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators import profiling, sketches
from tillsift.queries.inputs import table
from tillsift.reports import bronze
from tillsift.retail import suites
from tillsift.retail.cleansing import TRANSACTION_SPEC


def _read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "raw_transactions")


def bronze_source_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each of the nine checks that a load must pass before cleansing."""
    return suites.bronze_source_contract(_read_raw(spark, folder))


def source_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that violate the source contract, each with all its failed checks."""
    return suites.find_source_violations(_read_raw(spark, folder))


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, distinct ids, and optional values that are null or the literal string `NULL`."""
    return bronze.bronze_profile(_read_raw(spark, folder))


def text_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, blank, padded and non-ASCII values in each column."""
    return profiling.text_quality_profile(_read_raw(spark, folder))


def cast_outcome_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, null-marker, blank, unparseable and usable values in each column."""
    return profiling.cast_outcome_profile(_read_raw(spark, folder), TRANSACTION_SPEC)


def top_unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent unparseable values in each date, amount and boolean column."""
    return profiling.top_unparseable_values(_read_raw(spark, folder), TRANSACTION_SPEC)


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicate rows and count their occurrences."""
    return profiling.find_duplicate_rows(_read_raw(spark, folder))


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids, distinguishing exact copies, conflicts and collisions after trimming."""
    return bronze.find_duplicate_ids(_read_raw(spark, folder))


def transaction_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find all gaps in the transaction id sequence."""
    return bronze.find_id_gaps(_read_raw(spark, folder))


def customer_grain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers with multiple rows, multiple signup dates and multiple categories."""
    return bronze.customer_grain_profile(_read_raw(spark, folder))


def missingness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing optional values and non-positive amounts, before and after filtering."""
    return bronze.missingness_profile(_read_raw(spark, folder))


def distribution_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact ranges and quartiles for the valid rows' amounts, dates and day gaps."""
    return bronze.distribution_profile(_read_raw(spark, folder))


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, valid row count and mean valid amount per category."""
    return bronze.category_profile(_read_raw(spark, folder))


def negative_amount_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Count negative amounts that offset a purchase (possible refunds), per category."""
    return bronze.negative_amount_matches(_read_raw(spark, folder))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's distinct count without shuffling its values."""
    return sketches.profile_distinct_counts(_read_raw(spark, folder))


def approx_hot_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers with about 0.2% or more of the rows, using a frequent-items sketch."""
    return bronze.find_hot_customers(_read_raw(spark, folder))
