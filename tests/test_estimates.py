"""Tests that approximate queries stay within their stated error bounds."""

from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests.support import assert_matches, clean_row, connect, make_df
from tillsift.operators import sketches
from tillsift.queries import shared_sql
from tillsift.queries.index import QUERIES
from tillsift.reports.segments import cluster_profile
from tillsift.retail.tables import SEGMENTS


@pytest.fixture(params=["larger_sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_approx_equal(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantile(
    estimate, values: list, probability: float, rank_error: float = 0.005
) -> None:
    if not values:
        assert estimate is None
        return
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (
        probability - rank_error
    ) * len(values)
    assert sum(value < estimate for value in values) <= (
        probability + rank_error
    ) * len(values)


def test_percentiles_are_input_values_within_rank_error(spark, folder):
    exact_sql = (
        "SELECT item_category, list(amount) FROM cleaned_transactions GROUP BY ALL"
    )
    amounts_by_category = dict(connect(folder).sql(exact_sql).fetchall())
    rows = sorted(QUERIES["approx_amount_percentiles"](spark, folder).collect())
    assert len(rows) == 101 * len(amounts_by_category)
    for category, values in amounts_by_category.items():
        category_rows = [row for row in rows if row.item_category == category]
        assert [row[1:3] for row in category_rows] == [
            (percentile, len(values)) for percentile in range(101)
        ]
        estimates = [row.approx_amount for row in category_rows]
        assert estimates == sorted(estimates) and (estimates[0], estimates[-1]) == (
            min(values),
            max(values),
        )
        for percentile, amount in enumerate(estimates):
            assert_quantile(amount, values, percentile / 100)


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    amounts = [Decimal(f"{n}23456789012.123456789") for n in range(1, 8)]
    rows = [clean_row(amount=amount) | {"cluster_id": None} for amount in amounts]
    gold_df = make_df(spark, SEGMENTS.schema, rows)
    assert cluster_profile(gold_df).first().median_amount == amounts[3]
    boundaries = sketches.approx_quantile_boundaries(
        gold_df, "item_category", "amount"
    ).collect()
    assert {row.approx_amount for row in boundaries} == set(amounts)


def test_distinct_profile_estimates_cardinality_per_column(spark, folder):
    raw_pdf = pd.read_parquet(f"{folder}/raw_transactions.parquet")
    rows = QUERIES["approx_distinct_profile"](spark, folder).collect()
    assert {row.column_name: row.non_null_rows for row in rows} == dict(raw_pdf.count())
    for row in rows:
        assert_approx_equal(row.approx_distinct, raw_pdf[row.column_name].nunique())


def test_customer_reach_counts_distinct_customers(spark, folder):
    exact_sql = """SELECT date_trunc('month', purchase_date)::DATE AS month, item_category, count(*),
            count(DISTINCT customer_id)
        FROM cleaned_transactions GROUP BY CUBE (month, item_category)"""
    expected = {row[:3]: row[3] for row in connect(folder).sql(exact_sql).fetchall()}
    rows = QUERIES["approx_customer_reach"](spark, folder).collect()
    assert Counter(row[:3] for row in rows) == Counter(list(expected))
    for row in rows:
        assert_approx_equal(row.approx_customers, expected[row[:3]])


def test_hot_customers_include_all_heavy_hitters(spark, folder):
    exact_sql = f"SELECT {shared_sql.required('customer_id')} AS id FROM raw_transactions WHERE id > ''"
    counts = Counter(
        customer for (customer,) in connect(folder).sql(exact_sql).fetchall()
    )
    estimates = dict(QUERIES["approx_hot_customers"](spark, folder).collect())
    error_bound = counts.total() / 1000
    assert set(estimates) >= {
        customer for customer, count in counts.items() if count >= 2 * error_bound
    }
    for customer, estimate in estimates.items():
        assert counts[customer] >= error_bound >= abs(estimate - counts[customer])


@pytest.mark.parametrize("splits", [1, 200])
def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark, splits):
    value_expr = (
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(0, 1_000_000, numPartitions=splits).selectExpr(value_expr)
    heavy_hitters = dict(sketches.find_heavy_hitters(df, "value", 0.002).collect())
    assert heavy_hitters == {-1: pytest.approx(2000, abs=400)}
    assert_approx_equal(
        sketches.profile_distinct_counts(df).first().approx_distinct,
        df.distinct().count(),
    )


def test_salting_bounds_final_merge_and_preserves_scan_parallelism(spark, monkeypatch):
    monkeypatch.setattr(sketches, "LANES", 4)
    df = spark.range(0, 200_000, numPartitions=40).withColumn(
        "task", spark_partition_id()
    )
    buckets_df = sketches.group_by_with_salt(df).agg(
        count_distinct("task").alias("tasks")
    )
    assert [bucket.tasks for bucket in buckets_df.collect()] == [10] * 4
    assert sketches.approx_medians(df, "id").first().median == pytest.approx(
        100_000, abs=1000
    )


def test_cluster_profile_is_exact_except_for_median(spark, folder):
    profile_df = QUERIES["gold_cluster_profile"](spark, folder)
    conn = connect(folder)
    exact_sql = f"""SELECT cluster_id, count(*) AS transaction_count,
        count(DISTINCT customer_id) AS customer_count,
        {shared_sql.rounded_mean("amount")} AS average_amount, {shared_sql.RETURN_RATES}
        FROM legacy_segments GROUP BY cluster_id"""
    assert_matches(
        profile_df.drop("median_amount"), conn.sql(exact_sql).to_arrow_table()
    )
    clusters_sql = "SELECT cluster_id, list(amount) FROM legacy_segments GROUP BY 1"
    expected = conn.sql(f"{clusters_sql} ORDER BY 1 NULLS FIRST").fetchall()
    for row, (cluster_id, amounts) in zip(profile_df.collect(), expected, strict=True):
        assert row.cluster_id == cluster_id
        assert_quantile(row.median_amount, [a for a in amounts if a is not None], 0.5)


def test_feature_info_is_exact_except_for_median(spark, folder):
    info_df = QUERIES["gold_feature_info"](spark, folder)
    conn = connect(folder)
    amounts_sql = (
        "(SELECT amount::DOUBLE AS x, item_category FROM cleaned_transactions)"
    )
    exact_sql = f"""SELECT 'amount' AS input, min(x) AS min, max(x) AS max, avg(x) AS mean,
            stddev_samp(x) AS stddev, NULL AS category_count, 0::BIGINT AS null_count FROM {amounts_sql}
        UNION ALL SELECT 'item_category', NULL, NULL, NULL, NULL, count(DISTINCT item_category), 0
        FROM {amounts_sql}"""
    assert_matches(info_df.drop("median"), conn.sql(exact_sql).to_arrow_table())
    amount_stats, category_stats = info_df.collect()
    assert category_stats.median is None
    assert_quantile(
        amount_stats.median, [x for x, _ in conn.sql(amounts_sql).fetchall()], 0.5
    )


def test_streaming_profile_is_exact_except_for_customer_count(spark, folder):
    profile_df = QUERIES["stream_cluster_profile"](spark, folder)
    conn = connect(folder)
    clusters_sql = (
        f"FROM {shared_sql.scored('cleaned_transactions')} GROUP BY cluster_id"
    )
    exact_sql = f"""SELECT cluster_id, count(*) AS transaction_count, sum(amount) AS total_amount,
        {shared_sql.RETURN_RATE_WHEN_KNOWN} {clusters_sql}"""
    assert_matches(
        profile_df.drop("approx_customers"), conn.sql(exact_sql).to_arrow_table()
    )
    customer_counts = conn.sql(
        f"SELECT cluster_id, count(DISTINCT customer_id) {clusters_sql}"
    ).fetchall()
    for row in profile_df.collect():
        assert_approx_equal(row.approx_customers, dict(customer_counts)[row.cluster_id])
