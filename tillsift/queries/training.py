"""Queries that train segmentation models on the `cleaned_transactions` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sqrt

from tillsift.clustering.scoring import with_fit_metrics
from tillsift.plans import modelling
from tillsift.plans.gold import refresh_gold, train_model
from tillsift.queries.inputs import read_model_tables, new_warehouse, table
from tillsift.retail.cleansing import cleaned
from tillsift.retail.segmentation import TRANSACTION_MODEL
from tillsift.retail.tables import CLEAN, CUSTOMER_SEGMENTS, KEY, SEGMENTS


def _read_clean(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "cleaned_transactions")


def gold_train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the four-cluster model, and return its stored centroids."""
    warehouse = new_warehouse(spark)
    train_model(warehouse, _read_clean(spark, folder))
    models, centroids = map(
        warehouse.read, (TRANSACTION_MODEL.models, TRANSACTION_MODEL.centroids)
    )
    return centroids.join(models, "model_version").select(
        "centroid_id",
        "amount_mean",
        "amount_stddev",
        "amount_z",
        "category_weights",
        "row_count",
    )


def saved_model_history(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two successive Silver tables and return the model version history.

    The history is derived from the saved models alone.
    """
    warehouse = new_warehouse(spark)
    for clean in (
        _read_clean(spark, folder),
        cleaned(table(spark, folder, "raw_transactions")),
    ):
        warehouse.replace(CLEAN, clean)
        train_model(warehouse, warehouse.read(CLEAN))
    return TRANSACTION_MODEL.history(warehouse)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Train, score, publish and audit twice with different seeds; return the final Gold table.

    The second run replaces both the model and the table, keeping them consistent.
    """
    warehouse = new_warehouse(spark)
    clean = _read_clean(spark, folder)
    for seed in (1, 2):
        refresh_gold(warehouse, clean, seed)
    return warehouse.read(SEGMENTS)


def kmeans_fixed_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Train from fixed initial centroids and return each transaction's cluster and distance.

    Fixed initialization makes the result reproducible.
    """
    clean = _read_clean(spark, folder)
    model = modelling.train_from_fixed_starts(new_warehouse(spark), clean)
    distance = sqrt("squared_distance").alias("distance")
    return with_fit_metrics(clean, model).select(KEY, "cluster_id", distance)


def kmeans_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain from the current centroids, keeping their ids, and report every iteration."""
    warehouse = new_warehouse(spark)
    TRANSACTION_MODEL.adopt(warehouse, *read_model_tables(spark, folder))
    return modelling.retrain_from_saved(warehouse, _read_clean(spark, folder))


def kmeans_cluster_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for models with two to eight clusters, to evaluate the choice of four."""
    return modelling.sweep_cluster_counts(_read_clean(spark, folder))


def kmeans_retrain_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement across five randomly initialized runs, ignoring label permutations."""
    return modelling.measure_stability(_read_clean(spark, folder))


def kmeans_scaling_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare clusters and their dependence on category with and without a standardized amount."""
    return modelling.compare_scalings(_read_clean(spark, folder))


def customer_grain_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster at customer grain and return the published customer segments table."""
    warehouse = new_warehouse(spark)
    modelling.segment_customers(warehouse, _read_clean(spark, folder))
    return warehouse.read(CUSTOMER_SEGMENTS)
