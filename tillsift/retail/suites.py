"""The six data quality suites that run between the stages of a refresh.

Each suite is read-only and returns a report with one row per check. Pass a report to `enforce` to
use it as a quality gate. Gates run before a table is published; audits run on published data.

Reconciling two layers requires a full shuffle of both. A job that has just derived one layer from
the other expects them to match and passes `by_checksum`. Row-level reconciliation then runs only
if the checksums differ or an id is duplicated, so a successful run shuffles only ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, size

from tillsift.clustering.evaluation import check_model
from tillsift.clustering.model import KMeansModel
from tillsift.functions.logic import any_of, matching_labels
from tillsift.functions.parsing import parse_date, parse_decimal
from tillsift.operators.checks import (
    Check,
    check_row_count,
    conform_to_schema,
    expect_in,
    expect_no_sentinel,
    expect_no_rows,
    expect_not_blank,
    expect_not_null,
    expect_parseable,
    expect_non_empty_array,
    expect_schema,
    expect_true,
    expect_unique,
    expect_zero_sum,
    run_checks,
)
from tillsift.operators.cleanse import REASONS_COLUMN
from tillsift.operators.frames import filter_without_pushdown, union_all
from tillsift.operators.reconcile import compare_by_key, total_differing_pairs
from tillsift.operators.skew import flag_duplicate_keys
from tillsift.retail import lineage
from tillsift.retail.cleansing import TRANSACTION_SPEC, signup_to_purchase
from tillsift.retail.segmentation import NUM_CLUSTERS, FEATURES
from tillsift.retail.tables import (
    CLEAN,
    CLEAN_COLUMN_NAMES,
    KEY,
    RAW,
    REJECTED,
    SEGMENTS,
    SOURCE_COLUMN_NAMES,
)

_HAS_INVALID_FEATURE = "amount IS NULL OR amount <= 0 OR item_category IS NULL"


def bronze_source_contract(raw: DataFrame) -> DataFrame:
    """Validate the raw text of a Bronze load against the source data contract.

    The contract is stricter than cleansing, which would accept or quarantine most rows that fail
    here. A failure indicates that the source has changed its conventions.
    """
    conformed_df = conform_to_schema(raw, RAW.schema)
    completeness_checks, format_checks = _source_row_checks()
    return union_all(
        [
            run_checks(
                conformed_df,
                [
                    expect_schema("schema", raw, RAW.schema),
                    *completeness_checks,
                    *format_checks,
                ],
            ),
            # Run the uniqueness check separately so that only ids are shuffled.
            run_checks(conformed_df, [expect_unique("id_unique", KEY)]),
        ]
    )


def find_source_violations(raw: DataFrame) -> DataFrame:
    """Return rows that violate the source contract, listing every failure in `failed_checks`."""
    completeness_checks, format_checks = _source_row_checks()
    uniqueness_check = expect_no_rows("id_unique", isnull(KEY) | col("is_repeated"))
    checks = [*completeness_checks, uniqueness_check, *format_checks]
    flagged_df = flag_duplicate_keys(raw, KEY, "is_repeated").withColumns(
        {c.name: c.offends for c in checks}
    )
    failed_checks = matching_labels({check.name: col(check.name) for check in checks})
    labeled_df = flagged_df.select(*raw.columns, failed_checks.alias("failed_checks"))
    return filter_without_pushdown(labeled_df, size("failed_checks") > 0)


def _source_row_checks() -> tuple[list[Check], list[Check]]:
    required_columns = [
        field.name for field in TRANSACTION_SPEC.fields if not field.optional
    ]
    completeness_checks = [
        expect_not_null("no_nulls", SOURCE_COLUMN_NAMES),
        expect_no_sentinel("marker_placement", required_columns),
        expect_not_blank("not_blank", [KEY, "customer_id", "item_category"]),
    ]
    format_checks = [
        expect_parseable(
            "signup_parses", "signup_date", parse_date, allow_missing=True
        ),
        expect_parseable("purchase_parses", "purchase_date", parse_date),
        expect_parseable("amount_parses", "amount", parse_decimal),
        expect_in("returned_domain", "is_returned", ["TRUE", "FALSE", "NULL"]),
    ]
    return completeness_checks, format_checks


def silver_gate(
    raw: DataFrame, validated: DataFrame, clean: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Check that row counts reconcile and clean rows are valid before publishing Silver."""
    return union_all(
        [
            check_row_count("rows_kept", raw, [validated]),
            check_row_count("rows_routed", validated, [clean, rejected]),
            run_checks(clean, _clean_row_checks()),
        ]
    )


def silver_merge_gate(merged: DataFrame) -> DataFrame:
    """Check that ids are unique and rows are valid before publishing a clean table merge."""
    uniqueness_report = run_checks(merged, [expect_unique("clean_unique", KEY)])
    return union_all([uniqueness_report, run_checks(merged, _clean_row_checks())])


def _clean_row_checks() -> list[Check]:
    value_columns = [
        name for name in CLEAN_COLUMN_NAMES if name not in TRANSACTION_SPEC.flag_names
    ]
    return [
        expect_not_null("clean_populated", value_columns),
        expect_no_rows("clean_rules", _violates_clean_rule()),
    ]


def _violates_clean_rule() -> Column:
    days_mismatch = col("days_to_first_purchase") != signup_to_purchase()
    return expr("amount <= 0 OR signup_date > purchase_date") | days_mismatch


def silver_audit(
    raw: DataFrame,
    clean: DataFrame,
    rejected: DataFrame,
    by_checksum: bool = False,
    unique_ids: bool = False,
) -> DataFrame:
    """Audit the published clean and rejected tables against Bronze by row count, id and value.

    Set `unique_ids` only if these exact Bronze rows passed the source contract's uniqueness check.
    """
    clean_checks = [
        expect_schema("clean_schema", clean, CLEAN.schema),
        expect_not_null("clean_populated", CLEAN_COLUMN_NAMES),
        expect_no_rows(
            "clean_rules", _violates_clean_rule() | expr("days_to_first_purchase < 0")
        ),
    ]
    rejected_checks = [
        expect_schema("rejected_schema", rejected, REJECTED.schema),
        expect_non_empty_array("reasons_present", REASONS_COLUMN),
    ]
    key_violations = lineage.SILVER_KEY_VIOLATIONS
    id_checks = [
        expect_zero_sum("clean_unique", _excess_rows_sql("clean")),
        expect_zero_sum(
            "rejected_unique", f"if({KEY} IS NULL, 0, {_excess_rows_sql('rejected')})"
        ),
        expect_zero_sum("row_balance", "raw - clean - rejected"),
        expect_no_rows("ids_in_both", expr(key_violations["in_both_outputs"])),
        expect_no_rows("ids_lost", expr(key_violations["lost_in_silver"])),
        expect_no_rows("ids_unknown", expr(key_violations["unknown_in_silver"])),
    ]
    clean_lineage = Check("clean_lineage", total_differing_pairs())
    rejected_lineage = expect_no_rows("rejected_lineage", col("differing_rejects") > 0)

    clean = conform_to_schema(clean, CLEAN.schema)
    rejected = conform_to_schema(rejected, REJECTED.schema)
    id_checks += [clean_lineage, rejected_lineage]
    reconciliation_reports = []
    if by_checksum and lineage.silver_matches_bronze(raw, clean, rejected, unique_ids):
        clean_checks += _mark_checks_passed(*id_checks)
    else:
        reconciliation_reports = [
            run_checks(lineage.reconcile_silver(raw, clean, rejected), id_checks)
        ]
    row_reports = [
        run_checks(clean, clean_checks),
        run_checks(rejected, rejected_checks),
    ]
    return union_all(row_reports + reconciliation_reports)


def training_gate(vectors: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Check that there is enough data for `clusters` clusters and no feature needs imputation.

    Runs before a model is replaced. `vectors` holds the `distinct_vectors` of the training rows,
    which training needs anyway. Two checks are minimum thresholds, so the report has an `observed`
    column instead of `violations`.
    """
    observed_df = vectors.selectExpr(
        "zeroifnull(sum(weight)) AS enough_rows",
        f"zeroifnull(sum(if({_HAS_INVALID_FEATURE}, weight, 0))) AS valid_features",
        "count(*) AS distinct_vectors",
    )
    passed = expr(
        f"if(check_name = 'valid_features', observed = 0, observed >= {clusters})"
    )
    report = observed_df.unpivot([], observed_df.columns, "check_name", "observed")
    return report.withColumn("passed", passed)


def check_scoring_features(source: DataFrame) -> DataFrame:
    """Check that every row has a positive amount and a category before scoring."""
    checks = [expect_no_rows("valid_features", expr(_HAS_INVALID_FEATURE))]
    return run_checks(_filter_violating_rows(source, checks), checks)


def scored_gate(
    source: DataFrame, scored: DataFrame, by_checksum: bool = False
) -> DataFrame:
    """Check that each source row appears exactly once in `scored`, unchanged and with a cluster."""
    row_checks = [expect_not_null("assigned", [KEY, "cluster_id"])]
    id_checks = [expect_zero_sum("values_preserved", "lone_versions")]
    skip_reconciliation = by_checksum and lineage.gold_matches_silver(source, scored)
    return _check_gold(source, scored, row_checks, id_checks, skip_reconciliation)


def prediction_gate(source: DataFrame, scored: DataFrame) -> DataFrame:
    """Run the pre-scoring and post-scoring checks on rows that have already been scored."""
    return union_all([check_scoring_features(source), scored_gate(source, scored)])


def gold_merge_gate(merged: DataFrame) -> DataFrame:
    """Check that ids are unique and every row has a cluster before publishing a Gold merge."""
    return _check_assigned_once(merged, KEY)


def customer_gate(customers: DataFrame) -> DataFrame:
    """Check that each customer has one row and a cluster before publishing customer clusters."""
    return _check_assigned_once(customers, "customer_id")


def _check_assigned_once(df: DataFrame, key: str) -> DataFrame:
    checks = [
        expect_unique("id_unique", key),
        expect_not_null("assigned", [key, "cluster_id"]),
    ]
    return run_checks(df, checks)


def gold_audit(
    clean: DataFrame,
    gold: DataFrame,
    model: KMeansModel,
    clusters: int = NUM_CLUSTERS,
    by_checksum: bool = False,
    gated: bool = False,
) -> DataFrame:
    """Audit the published Gold table against the clean table and the model.

    Set `gated` if these exact rows already passed `scored_gate`, to avoid repeating its comparison.
    """
    row_checks = [
        expect_schema("schema", gold, SEGMENTS.schema),
        expect_not_null("populated", SEGMENTS.schema.names),
    ]
    id_checks = [
        expect_no_rows("ids_lost", col("right_rows") == 0),
        expect_no_rows("ids_unknown", col("left_rows") == 0),
        Check("lineage", total_differing_pairs()),
    ]
    gold = conform_to_schema(gold, SEGMENTS.schema)
    skip_reconciliation = gated or (
        by_checksum and lineage.gold_matches_silver(clean, gold)
    )
    gold_report = _check_gold(clean, gold, row_checks, id_checks, skip_reconciliation)
    return union_all([gold_report, check_model(model, gold, FEATURES, clusters)])


def _check_gold(
    clean: DataFrame,
    gold: DataFrame,
    row_checks: list[Check],
    id_checks: list[Check],
    skip_reconciliation: bool,
) -> DataFrame:
    """Validate Gold's rows and grain, and reconcile it with `clean` using `compare_by_key`."""
    id_checks = [
        expect_zero_sum("row_balance", "left_rows - right_rows"),
        expect_zero_sum("id_unique", _excess_rows_sql("right_rows")),
        *id_checks,
    ]
    violations_df = _filter_violating_rows(gold, row_checks)
    if skip_reconciliation:
        return run_checks(violations_df, row_checks + _mark_checks_passed(*id_checks))
    comparison_df = compare_by_key(clean, gold, KEY, lineage.GOLD_LINEAGE_COLUMNS)
    return union_all(
        [run_checks(violations_df, row_checks), run_checks(comparison_df, id_checks)]
    )


def _filter_violating_rows(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Filter to rows that violate a check, so Parquet can skip row groups using their statistics."""
    return df.filter(
        any_of(check.offends for check in checks if check.offends is not None)
    )


def _mark_checks_passed(*checks: Check) -> list[Check]:
    return [expect_true(check.name, True) for check in checks]


def _excess_rows_sql(count_column: str) -> str:
    """Return SQL counting an id's excess rows. One row is allowed per id, and none for a null id."""
    return f"greatest({count_column} - int({KEY} IS NOT NULL), 0)"
