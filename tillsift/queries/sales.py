"""Reports on the `cleaned_transactions` table."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators.profiling import profile_join_fanout, find_spelling_variants
from tillsift.operators.sketches import approx_quantile_boundaries
from tillsift.queries.inputs import table
from tillsift.reports import silver
from tillsift.retail.segmentation import FEATURES
from tillsift.retail.tables import KEY


def _read_clean(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "cleaned_transactions")


def monthly_category_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume and both return rates by month and category, flagging incomplete months."""
    return silver.monthly_category_returns(_read_clean(spark, folder))


def day_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of days from signup to purchase, with and without imputed signup dates."""
    return silver.day_gap_histogram(_read_clean(spark, folder))


def customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate totals, earliest purchase date and signup date conflicts per customer."""
    return silver.customer_rollup(_read_clean(spark, folder))


def join_fanout_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the fan-out from joining predictions back on transaction ID, customer or features."""
    join_keys = {KEY: [KEY], "customer_id": ["customer_id"], "features": FEATURES}
    return profile_join_fanout(_read_clean(spark, folder), join_keys)


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants that the model treats as separate categories."""
    return find_spelling_variants(_read_clean(spark, folder), "item_category")


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate amount percentiles 0 to 100 for each category."""
    return approx_quantile_boundaries(
        _read_clean(spark, folder), "item_category", "amount"
    )


def approx_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers by month and category, with subtotals and a grand total."""
    return silver.approx_distinct_customers(_read_clean(spark, folder))
