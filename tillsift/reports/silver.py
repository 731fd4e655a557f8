"""Reports on the clean and rejected Silver transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    last_day,
    trunc,
    zeroifnull,
)

from tillsift.functions.aggregates import (
    distinct_sketch,
    flag_rates,
    merged_distinct_count,
)
from tillsift.functions.dates import days_between
from tillsift.operators.cleanse import REASONS_COLUMN, explode_reasons, is_valid
from tillsift.operators.frames import (
    filter_without_pushdown,
    combine_summaries,
    union_all,
)
from tillsift.operators.ordered import BLOCK_COLUMN, add_running_totals
from tillsift.operators.sketches import group_by_with_salt
from tillsift.retail.cleansing import validated
from tillsift.retail.tables import SOURCE_COLUMN_NAMES


def return_rates() -> list[Column]:
    """Build two return rates: one treats missing values as not returned, one excludes them."""
    defaulted, known = flag_rates(col("is_returned"), col("is_returned_was_missing"))
    return [
        defaulted.alias("return_rate_after_defaulting"),
        known.alias("return_rate_when_known"),
    ]


def purchase_month() -> Column:
    return trunc("purchase_date", "month").alias("purchase_month")


def silver_profile(raw: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return a one-row summary of each table's row count and the number of imputed clean values."""
    return combine_summaries(
        [
            raw.selectExpr("count(*) AS bronze_rows"),
            clean.selectExpr(
                "count(*) AS cleaned_rows",
                "bigint(NULL) AS rejected_rows",
                "count_if(signup_date_was_missing) AS cleaned_signup_imputations",
                "count_if(is_returned_was_missing) AS cleaned_return_imputations",
            ),
            rejected.selectExpr("count(*) AS rejected_rows"),
        ]
    )


def reason_counts(df: DataFrame) -> DataFrame:
    """Count rejected rows per reason, most frequent first.

    A row with multiple reasons is counted once for each.
    """
    by_reason = explode_reasons(df).groupBy("rejection_reason")
    counts = by_reason.agg(count("*").alias("rejected_rows"))
    return counts.orderBy(desc("rejected_rows"), "rejection_reason")


def reason_combinations(df: DataFrame) -> DataFrame:
    """Count rejected rows per combination of reasons, most frequent first.

    A row with one reason needs only one fix. Many reasons at once suggest shifted columns or
    truncated records.
    """
    rejected = filter_without_pushdown(df.select(REASONS_COLUMN), ~is_valid())
    counts = rejected.groupBy(REASONS_COLUMN).agg(count("*").alias("rejected_rows"))
    return counts.orderBy(desc("rejected_rows"), REASONS_COLUMN)


def revalidate(rejected: DataFrame) -> DataFrame:
    """Return the quarantined rows whose rejection reasons differ under the current rules.

    Rows flagged `is_releasable` now pass validation and can be reprocessed into Silver.
    """
    stored = rejected.select(
        *SOURCE_COLUMN_NAMES, col(REASONS_COLUMN).alias("stored_reasons")
    )
    revalidated = validated(stored).select(
        *(col(f"raw_{name}").alias(name) for name in SOURCE_COLUMN_NAMES),
        "stored_reasons",
        col(REASONS_COLUMN).alias("current_reasons"),
        is_valid().alias("is_releasable"),
    )
    return filter_without_pushdown(
        revalidated, expr("stored_reasons IS DISTINCT FROM current_reasons")
    )


def monthly_category_returns(clean: DataFrame) -> DataFrame:
    """Compute volume and return rates per month and category.

    `incomplete_month` flags months that the extract only partially covers, so that their low
    volume is not mistaken for a trend.
    """
    bounds = clean.selectExpr(
        "struct(min(purchase_date) AS first, max(purchase_date) AS last)"
    )
    date_range = bounds.scalar()
    month = col("purchase_month")
    totals = clean.groupBy(purchase_month(), "item_category").agg(
        count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        *return_rates(),
    )
    is_incomplete = (date_range["first"] > month) | (
        date_range["last"] < last_day(month)
    )
    return totals.withColumn("incomplete_month", is_incomplete)


def approx_distinct_customers(clean: DataFrame) -> DataFrame:
    """Estimate distinct customers by month and category, without double counting in subtotals."""
    sketches = group_by_with_salt(clean, purchase_month(), "item_category").agg(
        count("*").alias("rows"), distinct_sketch(col("customer_id")).alias("customers")
    )
    metrics = [
        zeroifnull(F.sum("rows")).alias("transaction_count"),
        merged_distinct_count("customers").alias("approx_customers"),
    ]
    month, category = sketches.columns[:2]
    grouped = sketches.groupingSets(
        [(month, category), (month,), (category,)], month, category
    )
    # Unlike a cube, a separate global aggregate returns a grand total row even for empty input.
    return union_all([grouped.agg(*metrics), sketches.agg(*metrics)])


def day_gap_histogram(clean: DataFrame) -> DataFrame:
    """Build a histogram of days from signup to purchase, with and without imputed signup dates.

    Imputed signup dates cause a spike at zero.
    """
    gap_column = "days_to_first_purchase"
    counts = clean.groupBy(gap_column).agg(
        expr("count_if(NOT signup_date_was_missing) AS observed_rows"),
        expr("count_if(signup_date_was_missing) AS imputed_rows"),
    )
    # A non-nullable block column avoids an inferred null filter, so both branches reuse one scan.
    blocks = counts.withColumn(BLOCK_COLUMN, zeroifnull(floor(col(gap_column) / 365)))
    return add_running_totals(
        blocks, gap_column, ["observed_rows", "imputed_rows"]
    ).selectExpr(
        gap_column,
        "observed_rows",
        "imputed_rows",
        """(running_observed_rows + running_imputed_rows)
            / (total_observed_rows + total_imputed_rows) AS cumulative_share""",
        "try_divide(running_observed_rows, total_observed_rows) AS cumulative_observed_share",
    )


def customer_rollup(clean: DataFrame) -> DataFrame:
    """Aggregate per customer, including the earliest purchase and distinct signup date count."""
    observed_signup = expr("if(signup_date_was_missing, NULL, signup_date)")
    customers = clean.groupBy("customer_id").agg(
        count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        count_if("is_returned").alias("returned_count"),
        count_distinct("item_category").alias("category_count"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        count_distinct(observed_signup).alias("signup_date_count"),
        F.min(observed_signup).alias("first_signup"),
    )
    return customers.withColumn(
        "days_to_first_purchase", days_between("first_purchase", "first_signup")
    )
