"""Queries that cleanse Bronze data and publish the Silver tables."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tillsift.operators.checks import GateFailure
from tillsift.operators.frames import (
    combine_summaries,
    create_small_dataframe,
    union_all,
)
from tillsift.plans.silver import build_silver, publish_pair, read_silver_tables
from tillsift.queries.inputs import read_legacy_tables, new_warehouse, table
from tillsift.reports.silver import reason_combinations, reason_counts
from tillsift.retail.cleansing import validated
from tillsift.retail.tables import DAILY_LAYOUT, CLEAN, RAW, REJECTED, SEGMENTS
from tillsift.sources.catalog import get_column_metadata


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every Bronze row with its raw text, typed values, flags and rejection reasons."""
    return validated(table(spark, folder, "raw_transactions"))


def silver_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected Bronze rows per rejection reason, most frequent first."""
    return reason_counts(validate_transactions(spark, folder))


def silver_reason_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected Bronze rows per combination of rejection reasons."""
    return reason_combinations(validate_transactions(spark, folder))


def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse Bronze, publish Silver if the quality gate passes, and return the clean table."""
    warehouse = new_warehouse(spark)
    build_silver(warehouse, table(spark, folder, "raw_transactions"))
    return warehouse.read(CLEAN)


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver and return the rejected rows with their raw text and rejection reasons."""
    warehouse = new_warehouse(spark)
    build_silver(warehouse, table(spark, folder, "raw_transactions"))
    return warehouse.read(REJECTED)


def silver_gated_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Try to publish Silver from Bronze, then from the legacy clean and rejected tables.

    Return one row per attempt with the quality gate's violation counts, whether the tables were
    published, and the row counts of both tables afterwards.
    """
    warehouse = new_warehouse(spark)

    def attempt_publish(
        attempt_number: int, publish_fn: Callable[[], list[Row]]
    ) -> DataFrame:
        try:
            report, published = publish_fn(), True
        except GateFailure as error:
            report, published = error.report, False
        violations = {row.check_name: row.violations for row in report}
        counts = (
            violations[name]
            for name in ("rows_routed", "clean_populated", "clean_rules")
        )
        gate_result = create_small_dataframe(
            spark,
            [(attempt_number, *counts, published)],
            "attempt bigint, unrouted_rows bigint, unpopulated_rows bigint, "
            "rule_breaking_rows bigint, published boolean",
        )
        return combine_summaries(
            [gate_result, *_count_silver_rows(*read_silver_tables(warehouse))]
        )

    raw = table(spark, folder, "raw_transactions")
    legacy = read_legacy_tables(spark, folder, "raw", "cleaned", "rejected")
    first_attempt = attempt_publish(1, partial(build_silver, warehouse, raw))
    return first_attempt.union(
        attempt_publish(2, partial(publish_pair, warehouse, *legacy))
    )


def silver_atomic_pair_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Replace both Silver tables atomically and report every state visible to a reader.

    Both tables are read before the job and after each publish. Return one row per observed
    release; `consistent` is true if the tables together hold either all source rows or none.
    """
    warehouse = new_warehouse(spark)
    raw = table(spark, folder, "raw_transactions")
    warehouse.create(REJECTED, CLEAN)
    snapshots = {}

    def capture_snapshot(*_) -> None:
        snapshots[warehouse.release(CLEAN.group).number] = read_silver_tables(warehouse)

    capture_snapshot()
    warehouse.on_publish = capture_snapshot
    build_silver(warehouse, raw, together=True)

    def summarize_release(release: int) -> DataFrame:
        source_count = raw.selectExpr(
            f"bigint({release}) AS release", "count(*) AS source_rows"
        )
        return combine_summaries(
            [source_count, *_count_silver_rows(*snapshots[release])]
        )

    counts = union_all(map(summarize_release, snapshots))
    return counts.withColumn(
        "consistent", expr("clean_rows + rejected_rows IN (0, source_rows)")
    )


def _count_silver_rows(clean: DataFrame, rejected: DataFrame) -> list[DataFrame]:
    return [
        clean.selectExpr("count(*) AS clean_rows"),
        rejected.selectExpr("count(*) AS rejected_rows"),
    ]


def silver_date_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Silver partitioned by purchase date and return daily totals.

    Rows are clustered by customer and category.
    """
    warehouse = new_warehouse(spark)
    warehouse.replace(CLEAN, table(spark, folder, "cleaned_transactions"), DAILY_LAYOUT)
    by_date = warehouse.read(CLEAN).groupBy("purchase_date")
    return by_date.agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("amount").alias("total_amount"),
    )


def published_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw, clean, rejected and segment tables and return their column metadata."""
    warehouse = new_warehouse(spark)
    legacy = replace(REJECTED, name="legacy_rejected"), replace(
        SEGMENTS, name="legacy_segments"
    )
    tables = [RAW, CLEAN, *legacy]
    with warehouse.draft() as draft:
        draft.replace_each({spec: table(spark, folder, spec.name) for spec in tables})
        draft.publish()
    return get_column_metadata(warehouse, tables)
