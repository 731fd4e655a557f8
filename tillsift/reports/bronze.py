"""Data profiling reports on raw Bronze data and its validation results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    signum,
    substr,
    when,
    zeroifnull,
)

from tillsift.functions.aggregates import rounded_mean
from tillsift.functions.parsing import MONEY
from tillsift.functions.text import MISSING_MARKER, normalize_required, trim_whitespace
from tillsift.operators.cleanse import is_valid
from tillsift.operators.frames import combine_summaries, aggregate_to_rows
from tillsift.operators.ordered import (
    exact_quantile,
    find_sequence_gaps,
    assign_range_blocks,
    add_running_totals,
)
from tillsift.operators.profiling import profile_entity_grain
from tillsift.operators.sketches import find_heavy_hitters
from tillsift.operators.skew import flag_duplicate_keys
from tillsift.retail.cleansing import TRANSACTION_SPEC, cleaned, validated
from tillsift.retail.tables import KEY


def bronze_profile(raw: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Return a one-row summary of row count, distinct ids and nulls in optional columns.

    Literal null markers and SQL NULLs are counted separately. Set `unique_ids` to skip the
    distinct count when ids are known to be unique.
    """
    id_count = count(KEY) if unique_ids else count_distinct(KEY)
    totals = raw.agg(
        count("*").alias("row_count"), id_count.alias("distinct_transaction_ids")
    )
    null_counts = raw.selectExpr(
        f"count_if(signup_date = '{MISSING_MARKER}') AS signup_literal_null_rows",
        f"count_if(is_returned = '{MISSING_MARKER}') AS returned_literal_null_rows",
        "count_if(signup_date IS NULL) AS signup_sql_null_rows",
        "count_if(is_returned IS NULL) AS returned_sql_null_rows",
    )
    return combine_summaries([totals, null_counts])


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return the transaction ids that occur more than once after trimming.

    `distinct_rows` is 1 for exact duplicates and higher for conflicting rows. `id_spellings`
    above 1 means that different raw ids collided after trimming.
    """
    keyed = raw.withColumn("id", normalize_required(col(KEY)))
    # Duplicates are rare, so filter first to skip validation and two more shuffles for other rows.
    duplicates = flag_duplicate_keys(keyed, "id", "is_repeated").filter("is_repeated")
    by_version = validated(duplicates).groupBy(
        KEY, *TRANSACTION_SPEC.raw_names, is_valid().alias("valid")
    )
    by_id = by_version.count().groupBy(KEY)
    return by_id.agg(
        F.sum("count").alias("row_count"),
        count_distinct(f"raw_{KEY}").alias("id_spellings"),
        count("*").alias("distinct_rows"),
        expr("sum(if(valid, count, 0)) AS valid_rows"),
    )


def find_id_gaps(raw: DataFrame, prefix: str = "T") -> DataFrame:
    """Return the ranges of missing sequence numbers among ids of the form `<prefix><digits>`."""
    ids = raw.select(trim_whitespace(col(KEY)).alias("id"))
    digits = substr("id", lit(len(prefix) + 1))
    is_match = col("id").startswith(prefix) & digits.rlike(r"\A[0-9]{1,18}\z")
    return find_sequence_gaps(
        ids.select(when(is_match, digits.try_cast("long")).alias("n")), "n"
    )


def customer_grain_profile(raw: DataFrame) -> DataFrame:
    """Measure how far the data deviates from one row per customer, for all and for valid rows."""
    scopes = {"all": lit(True), "valid": is_valid()}
    attributes = ["signup_date", "item_category"]
    customers = profile_entity_grain(validated(raw), "customer_id", attributes, scopes)

    def build_metrics(scope: str) -> list[Column]:
        return [
            expr(f"count_if({scope}_rows > 0) AS customers"),
            expr(f"count_if({scope}_rows > 1) AS repeat_customers"),
            expr(f"zeroifnull(max({scope}_rows)) AS max_rows_per_customer"),
            expr(f"count_if({scope}_signup_date > 1) AS multi_signup_customers"),
            expr(f"zeroifnull(max({scope}_signup_date)) AS max_signup_dates"),
            expr(f"count_if({scope}_item_category > 1) AS multi_category_customers"),
        ]

    return aggregate_to_rows(
        customers, "scope", {scope: build_metrics(scope) for scope in scopes}
    )


def missingness_profile(raw: DataFrame) -> DataFrame:
    """Count missing optional values and non-positive amounts in all, valid and rejected rows."""
    conditions = {
        "row_count": "true",
        "signup_missing": "signup_date_was_missing",
        "returned_missing": "is_returned_was_missing",
        "both_missing": "signup_date_was_missing AND is_returned_was_missing",
        "negative_amounts": "sign < 0",
        "zero_amounts": "sign = 0",
    }
    scopes = {"all": "true", "valid": "valid", "rejected": "NOT valid"}
    grouped = validated(raw).groupBy(
        is_valid().alias("valid"),
        signum("amount").alias("sign"),
        "signup_date_was_missing",
        "is_returned_was_missing",
    )

    def build_metrics(scope: str) -> list[Column]:
        return [
            expr(
                f"zeroifnull(sum(count) FILTER (WHERE {scopes[scope]} AND {condition})) AS {name}"
            )
            for name, condition in conditions.items()
        ]

    return aggregate_to_rows(
        grouped.count(), "scope", {scope: build_metrics(scope) for scope in scopes}
    )


def distribution_profile(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of exact ranges and quartiles over the valid rows.

    A single scan builds value counts for amounts and day gaps; all statistics derive from them.
    """
    transactions = cleaned(raw).select(
        "amount",
        col("days_to_first_purchase").cast(MONEY).alias("gap"),
        "purchase_date",
        expr("if(signup_date_was_missing, NULL, signup_date) AS signup"),
    )
    value_counts = (
        transactions.unpivot(
            ["purchase_date", "signup"], ["amount", "gap"], "measure", "value"
        )
        .groupBy("measure", "value")
        .agg(
            count("*").alias("rows"),
            count("signup").alias("observed"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
            F.min("signup").alias("first_signup"),
            F.max("signup").alias("last_signup"),
        )
    )
    blocks = assign_range_blocks(value_counts, ["measure", "value"])
    cumulative_counts = add_running_totals(blocks, "value", ["rows"], by=["measure"])
    amount = expr("if(measure = 'amount', value, NULL)")
    gap = expr("if(measure = 'gap', try_cast(value AS bigint), NULL)")
    row_count = col("rows")
    observed_count = col("observed")
    return cumulative_counts.agg(
        F.min(amount).alias("min_amount"),
        exact_quantile(amount, "rows", 0.25).alias("q1_amount"),
        exact_quantile(amount, "rows", 0.5).alias("median_amount"),
        exact_quantile(amount, "rows", 0.75).alias("q3_amount"),
        F.max(amount).alias("max_amount"),
        F.sum(amount.cast("double") * row_count / col("total_rows")).alias(
            "mean_amount"
        ),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.min("first_signup").alias("first_signup"),
        F.max("last_signup").alias("last_signup"),
        F.min(gap).alias("min_gap"),
        exact_quantile(gap, "rows", 0.5).alias("median_gap"),
        F.max(gap).alias("max_gap"),
        zeroifnull(F.sum(when(gap == 0, observed_count))).alias("observed_zero_gaps"),
        zeroifnull(F.sum(when(gap == 0, row_count - observed_count))).alias(
            "imputed_zero_gaps"
        ),
    )


def category_profile(raw: DataFrame) -> DataFrame:
    """Return the row count, valid row count and mean valid amount for each trimmed category."""
    amounts = validated(raw).withColumn("paid", when(is_valid(), col("amount")))
    return amounts.groupBy("item_category").agg(
        count("*").alias("bronze_rows"),
        count("paid").alias("valid_rows"),
        rounded_mean(col("paid")).alias("mean_valid_amount"),
    )


def negative_amount_matches(raw: DataFrame) -> DataFrame:
    """Count potential refunds in each category that has negative amounts.

    A potential refund matches a valid purchase on customer, category and absolute amount. Each
    purchase is matched at most once. A low match rate suggests sign errors rather than refunds.
    """
    transactions = validated(raw).select(
        "customer_id", "item_category", "amount", is_valid().alias("is_purchase")
    )
    amount_counts = transactions.groupBy(
        "item_category", "customer_id", F.abs("amount")
    ).agg(
        expr("count_if(amount < 0) AS negatives"),
        expr("count_if(is_purchase) AS purchases"),
    )
    by_category = amount_counts.filter("negatives > 0").groupBy("item_category")
    return by_category.agg(
        expr("sum(negatives) AS negative_rows"),
        expr("sum(least(negatives, purchases)) AS matched_rows"),
    ).withColumn("matched_share", expr("matched_rows / negative_rows"))


def find_hot_customers(raw: DataFrame, share_threshold: float = 0.002) -> DataFrame:
    """Return the hot customer keys, which have enough rows to cause join fan-out."""
    customers = raw.select(normalize_required(col("customer_id")).alias("customer_id"))
    return find_heavy_hitters(customers, "customer_id", share_threshold)
