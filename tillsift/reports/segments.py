"""Reports on cluster profiles and cluster assignment quality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    sqrt,
)

from tillsift.clustering.model import KMeansModel
from tillsift.clustering.scoring import (
    assign_clusters,
    with_fit_metrics,
    with_second_nearest,
)
from tillsift.functions.aggregates import rounded_mean
from tillsift.operators.frames import (
    filter_without_pushdown,
    combine_summaries,
    top_n_per_group,
)
from tillsift.operators.sketches import approx_medians, restore_decimal_precision
from tillsift.reports.silver import purchase_month, return_rates
from tillsift.retail.tables import KEY


def cluster_totals(gold: DataFrame) -> DataFrame:
    """Compute exact size, customer count, mean amount and return rates per cluster in one scan."""
    return gold.groupBy("cluster_id").agg(
        count("*").alias("transaction_count"),
        count_distinct("customer_id").alias("customer_count"),
        rounded_mean(col("amount")).alias("average_amount"),
        *return_rates(),
    )


def cluster_profile(gold: DataFrame) -> DataFrame:
    """Return `cluster_totals` with the approximate median amount, ordered by cluster id."""
    # Aggregate medians separately: with a distinct count, Spark would keep a sketch per customer.
    rounded = approx_medians(gold, "amount", "cluster_id").withColumnRenamed(
        "median", "median_amount"
    )
    medians = restore_decimal_precision(
        rounded, "median_amount", gold, "cluster_id", "amount"
    )
    profile = combine_summaries(
        [cluster_totals(gold), medians], by=["cluster_id"]
    ).select(
        "cluster_id",
        "transaction_count",
        "customer_count",
        "average_amount",
        "median_amount",
        "return_rate_after_defaulting",
        "return_rate_when_known",
    )
    return profile.orderBy("cluster_id")


def category_mix(gold: DataFrame) -> DataFrame:
    """Return each category's transaction count and share within each cluster, largest first."""
    grouped = gold.groupBy("cluster_id", "item_category")
    counts = grouped.agg(count("*").alias("transaction_count"))
    mix = counts.withColumn("share_of_cluster", _share_within_group("cluster_id"))
    return mix.orderBy("cluster_id", desc("transaction_count"), "item_category")


def monthly_drift(clean: DataFrame, model: KMeansModel) -> DataFrame:
    """Return each cluster's monthly share, mean squared distance and unknown-category row count.

    Drift in these metrics indicates that the model needs retraining.
    """
    grouped = with_fit_metrics(clean, model).groupBy(purchase_month(), "cluster_id")
    return grouped.agg(
        count("*").alias("transaction_count"),
        avg("squared_distance").alias("mean_squared_distance"),
        expr("count_if(NOT is_listed) AS unlisted_category_rows"),
    ).select(
        "purchase_month",
        "cluster_id",
        "transaction_count",
        _share_within_group("purchase_month").alias("share_of_month"),
        "mean_squared_distance",
        "unlisted_category_rows",
    )


def _share_within_group(group_column: str) -> Column:
    """Return each row's share of its group's total `transaction_count`.

    The window runs over pre-aggregated counts, so partitions stay small even for large groups.
    """
    group_total = F.sum("transaction_count").over(Window.partitionBy(group_column))
    return col("transaction_count") / group_total


def find_outliers(clean: DataFrame, model: KMeansModel, top_n: int = 20) -> DataFrame:
    """Return the `top_n` transactions farthest from the centroid in each cluster."""
    columns = [KEY, "amount", "item_category"]
    scored = with_fit_metrics(clean, model).withColumn(
        "distance", sqrt("squared_distance")
    )
    ranked = top_n_per_group(
        scored, "cluster_id", [desc("distance"), KEY], top_n, "outlier_rank"
    )
    return ranked.select("cluster_id", "outlier_rank", *columns, "distance")


def assignment_margins(
    clean: DataFrame, model: KMeansModel, threshold: float = 0.05
) -> DataFrame:
    """Summarize the assignment margins of each cluster's transactions.

    A row's margin is 1 minus the ratio of its distances to the nearest and second-nearest
    centroids: 0 on a cluster boundary and 1 at the centroid. `borderline_rows` counts rows with a
    margin below `threshold`, which are likely to change cluster on retraining.
    """
    margins = with_second_nearest(clean, model).withColumn(
        "margin",
        expr("zeroifnull(1 - sqrt(try_divide(squared_distance, runner_up_squared)))"),
    )
    return margins.groupBy("cluster_id").agg(
        count("*").alias("transaction_count"),
        avg("margin").alias("mean_margin"),
        count_if(col("margin") < threshold).alias("borderline_rows"),
    )


def customer_spread(gold: DataFrame) -> DataFrame:
    """Return each customer's number of distinct clusters and their most frequent cluster."""
    counts = gold.groupBy("customer_id", "cluster_id").agg(count("*").alias("rows"))
    return counts.groupBy("customer_id").agg(
        F.sum("rows").alias("transaction_count"),
        count("*").alias("cluster_count"),
        expr("min_by(cluster_id, struct(-rows, cluster_id)) AS main_cluster_id"),
        expr("max(rows) / sum(rows) AS main_share"),
    )


def find_misassigned_rows(gold: DataFrame, model: KMeansModel) -> DataFrame:
    """Return the rows whose stored cluster differs from the model's prediction."""
    features = list(model.space.features)
    scorable = gold.select(KEY, *features, "cluster_id").dropna(subset=features)
    scored = assign_clusters(scorable, model, "expected_cluster_id")
    return filter_without_pushdown(
        scored, expr("cluster_id IS DISTINCT FROM expected_cluster_id")
    )
