"""Test the query plan properties that performance at scale depends on."""

import re

import pytest

from tests.support import get_physical_plan
from tillsift.plans import bronze
from tillsift.queries.index import QUERIES
from tillsift.queries.inputs import table
from tillsift.sources.scratch import ScratchDirectory

ROW_WISE_QUERIES = [
    "centroid_distances",
    "csv_header_check",
    "encode_features",
    "nearest_centroid_audit",
    "quarantine_reason_rows",
    "quarantine_revalidation",
    "validate_transactions",
]
PARSING_QUERIES = [
    "bronze_source_contract",
    "bronze_to_cluster_profile",
    "cast_outcome_profile",
    "category_profile",
    "clean_lineage_diff",
    "customer_grain_profile",
    "duplicate_transaction_ids",
    "feed_late_arrivals",
    "feed_load_quality",
    "missingness_profile",
    "silver_audit",
    "silver_reason_counts",
    "source_violation_rows",
    "text_quality_profile",
    "top_unparseable_values",
    "validate_transactions",
]


@pytest.fixture
def planned(spark, sample, settings):
    """Return a function that builds a named query with AQE disabled, so its plan is static."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return lambda name: QUERIES[name](spark, sample)


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_cleansing_and_scoring_avoid_shuffles_and_python_udfs(planned, name):
    assert not re.search("Exchange|Python|Pandas", get_physical_plan(planned(name)))


@pytest.mark.parametrize("name", PARSING_QUERIES)
def test_codegen_methods_stay_below_jit_size_limit(planned, capsys, name):
    planned(name).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(
        0 < int(size) < 8000 for size in method_sizes
    ), method_sizes


@pytest.mark.parametrize("name", ["bronze_to_cluster_profile", "silver_reason_counts"])
def test_validity_filter_does_not_repeat_parsing(planned, name):
    assert get_physical_plan(planned(name)).count("as date)") == 2


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("transaction_id_gaps", ["transaction_id"]),
        ("approx_hot_customers", ["customer_id"]),
        ("approx_customer_reach", ["customer_id", "purchase_date", "item_category"]),
        ("gold_model_evaluation", ["amount", "item_category"]),
        ("gold_category_mix", ["item_category", "cluster_id"]),
        ("customer_segment_spread", ["customer_id", "amount", "item_category"]),
        ("day_gap_histogram", ["days_to_first_purchase", "signup_date_was_missing"]),
    ],
)
def test_query_uses_single_scan_with_column_pruning(planned, name, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(planned(name))
    )
    assert [re.findall(r"(\w+):", schema) for schema in read_schemas] == [columns]


@pytest.mark.parametrize("name", ["segment_outliers", "top_unparseable_values"])
def test_top_n_limit_is_applied_before_shuffle(planned, name):
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(planned(name)))


def test_silver_audit_reads_bronze_once_and_shuffles_rows_once(planned):
    plan = get_physical_plan(planned("silver_audit"))
    assert plan.count("legacy_raw.parquet") == 1 and plan.count("FileScan") <= 6
    assert plan.count("Exchange hashpartitioning") <= 3


def test_prediction_gate_pushes_row_checks_down_to_parquet(planned):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: \[.*?\]", get_physical_plan(planned("prediction_gate"))
        )
    )
    assert (
        "IsNull(item_category)" in pushed_filters
        and "IsNull(cluster_id)" in pushed_filters
    )


def test_file_contents_are_not_shuffled(spark, sample, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    files_df = table(spark, sample, "landing_files")
    with ScratchDirectory(spark) as scratch:
        chunks_df = bronze._read_new_file_chunks(files_df, files_df.limit(1), scratch)
        plan = spark._jvm.PythonSQLUtils.explainString(
            chunks_df._jdf.queryExecution(), "formatted"
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        "content" in columns for columns in shuffle_inputs
    )


def test_centroid_report_reads_model_tables_in_spark(planned):
    input_files = " ".join(planned("gold_centroid_report").inputFiles())
    assert "segment_models" in input_files and "model_centroids" in input_files
