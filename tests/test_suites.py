"""Test that each data quality suite passes valid data and each check detects injected errors."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    make_clean_df,
    clean_row,
    get_failed_checks,
    make_df,
    make_raw_df,
    raw_row,
)
from tillsift.clustering.encoding import distinct_vectors
from tillsift.operators.checks import GateFailure, enforce
from tillsift.retail import lineage, suites
from tillsift.retail.cleansing import TRANSACTION_SPEC
from tillsift.retail.segmentation import FEATURES
from tillsift.retail.tables import REJECTED, SEGMENTS

NO_FLAGS = dict.fromkeys(TRANSACTION_SPEC.flag_names, False)
ZERO_AMOUNT_ROW = raw_row("T5", amount="0")
RAW_ROWS = [*(raw_row(f"T{n}", amount=f"{n}0") for n in (1, 2, 3, 4)), ZERO_AMOUNT_ROW]
CLEAN_ROWS = [clean_row(f"T{n}", amount=f"{n}0") for n in (1, 2, 3, 4)]
REJECTED_ROW = (
    ZERO_AMOUNT_ROW | NO_FLAGS | {"rejection_reasons": ["amount_not_positive"]}
)
GOLD_ROWS = [row | {"cluster_id": n} for n, row in enumerate(CLEAN_ROWS, start=1)]


def update_first_row(rows: list[dict], **overrides) -> list[dict]:
    return [rows[0] | overrides, *rows[1:]]


@pytest.mark.parametrize(
    ("changes", "failed"),
    [
        ({"signup_date": "NULL", "is_returned": "NULL", "amount": "-1"}, []),
        ({"signup_date": None}, ["no_nulls"]),
        ({"customer_id": "NULL"}, ["marker_placement"]),
        ({"item_category": "\xa0"}, ["not_blank"]),
        ({"transaction_id": "T2"}, ["id_unique"]),
        ({"signup_date": " NULL"}, ["signup_parses"]),
        ({"purchase_date": "2024-03-09 "}, ["purchase_parses"]),
        ({"amount": None}, ["no_nulls", "amount_parses"]),
        ({"is_returned": "False"}, ["returned_domain"]),
    ],
    ids=str,
)
def test_source_contract(spark, changes, failed):
    raw_df = make_raw_df(spark, *update_first_row(RAW_ROWS, **changes))
    assert get_failed_checks(suites.bronze_source_contract(raw_df)) == dict.fromkeys(
        failed, 1
    )


def test_quality_gate_error_includes_full_report(spark):
    raw_df = make_raw_df(spark, *RAW_ROWS).drop("customer_id")
    with pytest.raises(
        GateFailure, match=r"source failed: schema \(1\), no_nulls \(5\)"
    ) as exc_info:
        enforce("source", suites.bronze_source_contract(raw_df))
    assert len(exc_info.value.report) == 9


@pytest.mark.parametrize(
    ("validated", "clean", "failed"),
    [
        (RAW_ROWS, CLEAN_ROWS, []),
        (RAW_ROWS[1:], CLEAN_ROWS[1:], ["rows_kept"]),
        (RAW_ROWS, CLEAN_ROWS + CLEAN_ROWS[:1], ["rows_routed"]),
        (RAW_ROWS, update_first_row(CLEAN_ROWS, customer_id=None), ["clean_populated"]),
        (RAW_ROWS, update_first_row(CLEAN_ROWS, amount=0), ["clean_rules"]),
        (
            RAW_ROWS,
            update_first_row(CLEAN_ROWS, days_to_first_purchase=8),
            ["clean_rules"],
        ),
        (
            RAW_ROWS,
            [clean_row(purchase_date=date(2024, 3, 1)), *CLEAN_ROWS[1:]],
            ["clean_rules"],
        ),
    ],
)
def test_silver_gate(spark, validated, clean, failed):
    report_df = suites.silver_gate(
        make_raw_df(spark, *RAW_ROWS),
        make_raw_df(spark, *validated),
        make_clean_df(spark, *clean),
        make_df(spark, REJECTED.schema, [REJECTED_ROW]),
    )
    assert get_failed_checks(report_df) == dict.fromkeys(failed, 1)


@pytest.mark.parametrize(
    ("damage", "failed"),
    [
        ({}, []),
        (
            {"clean": update_first_row(CLEAN_ROWS, days_to_first_purchase=None)},
            ["clean_populated"],
        ),
        (
            {"clean": update_first_row(CLEAN_ROWS, days_to_first_purchase=-1)},
            ["clean_rules"],
        ),
        ({"clean": update_first_row(CLEAN_ROWS, is_returned=True)}, ["clean_lineage"]),
        (
            {"clean": update_first_row(CLEAN_ROWS, transaction_id="T9")},
            ["ids_lost", "ids_unknown"],
        ),
        (
            {"clean": CLEAN_ROWS + CLEAN_ROWS[:1], "raw": RAW_ROWS + RAW_ROWS[:1]},
            ["clean_unique"],
        ),
        (
            {"raw": update_first_row(RAW_ROWS, transaction_id=" T1")},
            ["ids_lost", "ids_unknown"],
        ),
        ({"rejected": [REJECTED_ROW] * 2}, ["rejected_unique", "row_balance"]),
        (
            {"rejected": [REJECTED_ROW, REJECTED_ROW | RAW_ROWS[0]]},
            ["ids_in_both", "row_balance"],
        ),
        (
            {"rejected": [REJECTED_ROW | {"rejection_reasons": [None]}]},
            ["reasons_present"],
        ),
        ({"rejected": [REJECTED_ROW | {"amount": "0.0"}]}, ["rejected_lineage"]),
    ],
)
def test_silver_audit_detects_all_violations_in_checksum_mode(spark, damage, failed):
    raw_df = make_raw_df(spark, *damage.get("raw", RAW_ROWS))
    clean_df = make_clean_df(spark, *damage.get("clean", CLEAN_ROWS))
    rejected_df = make_df(
        spark, REJECTED.schema, damage.get("rejected", [REJECTED_ROW])
    )
    report_df = suites.silver_audit(raw_df, clean_df, rejected_df, by_checksum=True)
    assert get_failed_checks(report_df) == dict.fromkeys(failed, 1)


def test_checksum_audit_matches_full_audit_for_valid_layers(spark, model):
    raw_df = make_raw_df(spark, *RAW_ROWS)
    clean_df = make_clean_df(spark, *CLEAN_ROWS)
    rejected_df = make_df(spark, REJECTED.schema, [REJECTED_ROW])
    gold_df = make_df(spark, SEGMENTS.schema, GOLD_ROWS)
    assert lineage.silver_matches_bronze(raw_df, clean_df, rejected_df)
    assert lineage.gold_matches_silver(clean_df, gold_df)
    for suite, suite_args, check_count in [
        (suites.silver_audit, (raw_df, clean_df, rejected_df), 13),
        (suites.gold_audit, (clean_df, gold_df, model), 12),
    ]:
        checksum_results = suite(*suite_args, by_checksum=True).collect()
        assert len(checksum_results) == check_count
        assert sorted(checksum_results) == sorted(suite(*suite_args).collect())


def test_audits_detect_schema_drift(spark, model):
    clean_df = make_clean_df(spark, *CLEAN_ROWS)
    rejected_df = make_df(spark, REJECTED.schema, [REJECTED_ROW]).withColumn(
        "note", lit("")
    )
    reordered_df = clean_df.select(clean_df.columns[::-1])
    report_df = suites.silver_audit(
        make_raw_df(spark, *RAW_ROWS), reordered_df, rejected_df
    )
    assert get_failed_checks(report_df) == {"clean_schema": 1, "rejected_schema": 1}
    gold_df = make_df(spark, SEGMENTS.schema, GOLD_ROWS)
    downcast_df = gold_df.withColumn("cluster_id", col("cluster_id").cast("int"))
    assert get_failed_checks(suites.gold_audit(clean_df, downcast_df, model)) == {
        "schema": 1
    }


@pytest.mark.parametrize(
    ("features", "failed"),
    [
        ([("1", "a"), ("1", "b"), ("2", "a"), ("2", "b")], {}),
        ([("1", "a")] * 5, {"distinct_vectors": 1}),
        (
            [("1", "a"), ("2", "a"), ("3", "a")],
            {"enough_rows": 3, "distinct_vectors": 3},
        ),
        (
            [(None, "a"), ("0", "a"), ("0", "a"), ("-1", "a"), ("1", None)],
            {"valid_features": 5},
        ),
    ],
)
def test_training_gate(spark, features, failed):
    clean_df = make_clean_df(
        spark,
        *(
            clean_row(amount=amount, item_category=category)
            for amount, category in features
        ),
    )
    assert (
        get_failed_checks(suites.training_gate(distinct_vectors(clean_df, FEATURES)))
        == failed
    )


@pytest.mark.parametrize(
    ("gold", "in_gate", "in_audit"),
    [
        (GOLD_ROWS, {}, {}),
        (
            update_first_row(GOLD_ROWS, customer_id="c1"),
            {"values_preserved": 2},
            {"lineage": 1},
        ),
        (update_first_row(GOLD_ROWS, cluster_id=2), {}, {"centroids_used": 1}),
        (update_first_row(GOLD_ROWS, cluster_id=5), {}, {"clusters_known": 1}),
        (
            update_first_row(GOLD_ROWS, cluster_id=None),
            {"assigned": 1},
            {"populated": 1, "clusters_known": 1, "centroids_used": 1},
        ),
        (
            update_first_row(GOLD_ROWS, transaction_id="T9"),
            {"values_preserved": 2},
            {"ids_lost": 1, "ids_unknown": 1},
        ),
        (
            GOLD_ROWS * 2,
            {"row_balance": 4, "id_unique": 4},
            {"row_balance": 4, "id_unique": 4},
        ),
    ],
)
def test_gold_gate_and_audit(spark, model, gold, in_gate, in_audit):
    layers = make_clean_df(spark, *CLEAN_ROWS), make_df(spark, SEGMENTS.schema, gold)
    assert get_failed_checks(suites.scored_gate(*layers, by_checksum=True)) == in_gate
    assert (
        get_failed_checks(suites.gold_audit(*layers, model, by_checksum=True))
        == in_audit
    )


def test_duplicate_ids_in_both_layers_are_detected_despite_matching_checksums(spark):
    layers = make_clean_df(spark, *CLEAN_ROWS * 2), make_df(
        spark, SEGMENTS.schema, GOLD_ROWS * 2
    )
    assert get_failed_checks(suites.scored_gate(*layers, by_checksum=True)) == {
        "id_unique": 4
    }


def test_gold_audit_detects_invalid_model(spark, model):
    invalid_model = replace(
        model, ids=(1,), centres=model.centres[:1], inputs=("amount", "customer_id")
    )
    layers = make_clean_df(spark, CLEAN_ROWS[0]), make_df(
        spark, SEGMENTS.schema, GOLD_ROWS[:1]
    )
    expected = {"model_features": 1, "centroid_count": 1, "metrics_valid": 1}
    assert get_failed_checks(suites.gold_audit(*layers, invalid_model)) == expected
