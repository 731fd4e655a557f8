"""Row-level tests for the retail feed's cleansing rules. All invalid values are synthetic."""

from datetime import date

import pytest

from tests.support import (
    clean_row,
    collect_dicts,
    make_raw_df,
    raw_row,
    collect_sorted_rows,
)
from tillsift.functions.parsing import parse_decimal
from tillsift.operators.cleanse import (
    CleansingSpec,
    Field,
    RejectionRule,
    clean_rows,
    reject_if_missing,
    rejected_rows,
    unparseable,
    validate,
)
from tillsift.operators.frames import create_small_dataframe
from tillsift.retail.cleansing import TRANSACTION_SPEC, validate_and_split
from tillsift.sources.scratch import ScratchDirectory

SAME_DAY = {"signup_date": date(2024, 3, 9), "days_to_first_purchase": 0}
MISSING_SIGNUP = SAME_DAY | {"signup_date_was_missing": True}
MISSING_RETURN_FLAG = {"is_returned_was_missing": True}

# Each case is (overrides for a valid raw row, expected overrides in the clean row).
ACCEPTED_CASES = [
    ({}, {}),
    ({"is_returned": "TRUE"}, {"is_returned": True}),
    ({"is_returned": "fAlSe"}, {}),
    ({"is_returned": "NULL"}, MISSING_RETURN_FLAG),
    ({"signup_date": "NULL"}, MISSING_SIGNUP),
    ({"signup_date": None, "is_returned": None}, MISSING_SIGNUP | MISSING_RETURN_FLAG),
    (
        {"signup_date": "\tNULL ", "is_returned": " NULL\r"},
        MISSING_SIGNUP | MISSING_RETURN_FLAG,
    ),
    ({"signup_date": "2024-3-9"}, SAME_DAY),
    ({"amount": " +1.25e1"}, {}),
    ({"amount": "0.0000000005"}, {"amount": "1e-9"}),
    ({"customer_id": "\xa0C1", "item_category": "Garden\t"}, {}),
    ({"item_category": "null"}, {"item_category": "null"}),
]

# Each case is (overrides for a valid raw row, expected rejection reasons).
REJECTED_CASES = [
    ({"transaction_id": None}, ["transaction_id_missing"]),
    ({"transaction_id": " NULL"}, ["transaction_id_missing"]),
    ({"customer_id": "\t"}, ["customer_id_missing"]),
    ({"purchase_date": " "}, ["purchase_date_missing"]),
    ({"purchase_date": "2024-04-31"}, ["purchase_date_unparseable"]),
    ({"purchase_date": "2024-03-09 noon"}, ["purchase_date_unparseable"]),
    ({"amount": ""}, ["amount_missing"]),
    ({"amount": "12,50"}, ["amount_unparseable"]),
    ({"amount": "0"}, ["amount_not_positive"]),
    ({"amount": "-12.50"}, ["amount_not_positive"]),
    ({"amount": "0.0000000004"}, ["amount_not_positive"]),
    ({"item_category": "NULL"}, ["item_category_missing"]),
    ({"signup_date": "2024"}, ["signup_date_unparseable"]),
    ({"signup_date": "null"}, ["signup_date_unparseable"]),
    ({"signup_date": " "}, ["signup_date_unparseable"]),
    ({"is_returned": "yes"}, ["is_returned_unparseable"]),
    ({"is_returned": ""}, ["is_returned_unparseable"]),
    ({"signup_date": "2024-03-10"}, ["signup_date_after_purchase"]),
    (
        {"signup_date": "?", "purchase_date": "?", "amount": "-1"},
        ["purchase_date_unparseable", "amount_not_positive", "signup_date_unparseable"],
    ),
]


def source_row(changes: dict) -> dict:
    return raw_row(repr(changes)) | changes


@pytest.fixture(scope="module")
def routed(spark) -> list[dict]:
    """Return the clean and rejected rows for all cases, each keyed by transaction ID."""
    raw_df = make_raw_df(
        spark, *(source_row(changes) for changes, _ in ACCEPTED_CASES + REJECTED_CASES)
    )
    with ScratchDirectory(spark) as scratch:
        _, *output_dfs = validate_and_split(raw_df, scratch)
        return [
            {row["transaction_id"]: row for row in collect_dicts(df)}
            for df in output_dfs
        ]


@pytest.mark.parametrize(("changes", "effects"), ACCEPTED_CASES, ids=str)
def test_valid_row_is_cleansed_and_accepted(routed, changes, effects):
    clean_by_id, rejected_by_id = routed
    assert clean_by_id[repr(changes)] == clean_row(repr(changes), **effects)
    assert repr(changes) not in rejected_by_id


@pytest.mark.parametrize(("changes", "reasons"), REJECTED_CASES, ids=str)
def test_rejected_row_preserves_raw_values_and_lists_all_reasons(
    routed, changes, reasons
):
    clean_by_id, rejected_by_id = routed
    source = source_row(changes)
    flags = dict.fromkeys(TRANSACTION_SPEC.flag_names, False)
    assert rejected_by_id[source["transaction_id"]] == source | flags | {
        "rejection_reasons": reasons
    }
    assert source["transaction_id"] not in clean_by_id


def test_cases_cover_every_rule():
    covered_codes = {reason for _, reasons in REJECTED_CASES for reason in reasons}
    assert covered_codes == {rule.code for rule in TRANSACTION_SPEC.rules}


def test_cleansing_supports_custom_spec(spark):
    parcel_spec = CleansingSpec(
        fields=(Field("parcel"), Field("kilos", parse_decimal, default="1")),
        rules=(
            reject_if_missing("parcel"),
            unparseable("kilos"),
            RejectionRule("too_heavy", "kilos > 30"),
        ),
    )
    rows = [(1, " a ", "NULL"), (2, "", "31")]
    validated_df = validate(
        create_small_dataframe(spark, rows, "van int, parcel string, kilos string"),
        parcel_spec,
    )
    assert collect_sorted_rows(clean_rows(validated_df, parcel_spec)) == [
        (1, "a", 1, True)
    ]
    reasons = ["parcel_missing", "too_heavy"]
    assert collect_sorted_rows(rejected_rows(validated_df, parcel_spec)) == [
        (2, "", "31", False, reasons)
    ]
