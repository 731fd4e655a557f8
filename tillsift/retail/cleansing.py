"""Parsing, default values and validation rules for retail transactions."""

from pyspark.sql import Column, DataFrame

from tillsift.functions.dates import days_between
from tillsift.functions.parsing import parse_bool, parse_date, parse_decimal
from tillsift.operators.cleanse import (
    CleansingSpec,
    Field,
    RejectionRule,
    clean_rows,
    reject_if_missing,
    rejected_rows,
    unparseable,
    validate,
    nullify_valid_raw_text,
)
from tillsift.sources.scratch import ScratchDirectory


def signup_to_purchase() -> Column:
    """Return the days from signup to purchase, computed per row rather than per customer."""
    return days_between("purchase_date", "signup_date")


TRANSACTION_SPEC = CleansingSpec(
    fields=(
        Field("transaction_id"),
        Field("customer_id"),
        Field("signup_date", parse_date, default="purchase_date"),
        Field("purchase_date", parse_date),
        Field("amount", parse_decimal),
        Field("item_category"),
        Field("is_returned", parse_bool, default="false"),
    ),
    # Rule order determines the order of each row's rejection reasons.
    rules=(
        reject_if_missing("transaction_id"),
        reject_if_missing("customer_id"),
        reject_if_missing("purchase_date"),
        unparseable("purchase_date"),
        reject_if_missing("amount"),
        unparseable("amount"),
        RejectionRule("amount_not_positive", "amount <= 0"),
        reject_if_missing("item_category"),
        unparseable("signup_date"),
        unparseable("is_returned"),
        RejectionRule("signup_date_after_purchase", "signup_date > purchase_date"),
    ),
    derived={"days_to_first_purchase": signup_to_purchase},
)


def validated(raw: DataFrame) -> DataFrame:
    """Return every transaction with its raw text, typed values, flags and rejection reasons."""
    return validate(raw, TRANSACTION_SPEC)


def cleaned(raw: DataFrame) -> DataFrame:
    """Cleanse the transactions and return only the valid rows."""
    return clean_rows(validated(raw), TRANSACTION_SPEC)


def validate_and_split(
    raw: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate once, materialize the result in `scratch`, and return (all, clean, rejected) rows."""
    snapshot = scratch.snapshot(
        nullify_valid_raw_text(validated(raw), TRANSACTION_SPEC)
    )
    return (
        snapshot,
        clean_rows(snapshot, TRANSACTION_SPEC),
        rejected_rows(snapshot, TRANSACTION_SPEC),
    )
