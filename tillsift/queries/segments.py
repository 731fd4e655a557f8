"""Scoring queries and cluster reports for the saved segmentation model."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.clustering import encoding, scoring
from tillsift.clustering.comparison import crosswalk
from tillsift.clustering.evaluation import evaluate_clusters
from tillsift.plans.gold import publish_segments, score_external_table
from tillsift.queries.inputs import (
    read_model_tables,
    new_warehouse,
    load_saved_model,
    table,
)
from tillsift.reports import segments
from tillsift.retail.cleansing import cleaned
from tillsift.retail.segmentation import FEATURES, build_saved_centroid_report
from tillsift.retail.tables import CLEAN, KEY, SEGMENTS
from tillsift.sources.scratch import ScratchDirectory


def _read_clean(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "cleaned_transactions")


def gold_predict_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Score every clean transaction with the current model and return the published Gold table."""
    warehouse = new_warehouse(spark)
    score_external_table(
        warehouse, _read_clean(spark, folder), load_saved_model(spark, folder)
    )
    return warehouse.read(SEGMENTS)


def gold_snapshot_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score a Silver snapshot after Silver is overwritten. Gold reflects only the snapshot."""
    warehouse = new_warehouse(spark)
    warehouse.replace(CLEAN, _read_clean(spark, folder))
    with ScratchDirectory(spark) as scratch:
        snapshot_df = scratch.snapshot(warehouse.read(CLEAN))
        warehouse.replace(CLEAN, table(spark, folder, "legacy_cleaned"))
        publish_segments(
            warehouse, snapshot_df, load_saved_model(spark, folder), by_checksum=False
        )
    return warehouse.read(SEGMENTS).select(KEY, *FEATURES, "cluster_id")


def bronze_to_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse, score and profile raw transactions in one scan, as a preview before publishing."""
    clean_df = cleaned(table(spark, folder, "raw_transactions"))
    return segments.cluster_totals(
        scoring.assign_clusters(clean_df, load_saved_model(spark, folder))
    )


def gold_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report size, customer count, mean and median amount and return rates per stored cluster."""
    return segments.cluster_profile(table(spark, folder, "legacy_segments"))


def gold_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category distribution of each stored cluster."""
    return segments.category_mix(table(spark, folder, "legacy_segments"))


def gold_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current model's Davies-Bouldin index and mean squared distance on clean rows."""
    return evaluate_clusters(
        _read_clean(spark, folder), load_saved_model(spark, folder)
    )


def gold_feature_info(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for the two model features over the clean rows."""
    return encoding.feature_info(_read_clean(spark, folder), FEATURES)


def gold_centroid_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the current model's centroids as unscaled amounts and category weights."""
    return build_saved_centroid_report(*read_model_tables(spark, folder))


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise each transaction's amount and one-hot encode its category."""
    clean_df = _read_clean(spark, folder)
    encoded_df = encoding.encode_features(
        clean_df, encoding.fit_space(clean_df, FEATURES)
    )
    return encoded_df.select(KEY, "amount_z", "category_index", "features")


def centroid_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each transaction's distance to its nearest centroids, flagging the assigned one."""
    features_df = _read_clean(spark, folder).select(KEY, *FEATURES)
    return scoring.centroid_distances(
        features_df, load_saved_model(spark, folder)
    ).drop(*FEATURES)


def segment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 transactions farthest from the centroid in each cluster."""
    return segments.find_outliers(
        _read_clean(spark, folder), load_saved_model(spark, folder)
    )


def segment_monthly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly cluster shares, fit and unseen categories to help decide when to retrain."""
    return segments.monthly_drift(
        _read_clean(spark, folder), load_saved_model(spark, folder)
    )


def segment_assignment_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Report each cluster's mean assignment margin and count of rows near a decision boundary."""
    return segments.assignment_margins(
        _read_clean(spark, folder), load_saved_model(spark, folder)
    )


def customer_segment_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's distinct cluster count and most frequent cluster."""
    scored_df = scoring.assign_clusters(
        _read_clean(spark, folder), load_saved_model(spark, folder)
    )
    return segments.customer_spread(scored_df)


def model_version_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Match the first and latest models' clusters to distinguish relabelling from reassignment."""
    old_model = load_saved_model(spark, folder, "lowest")
    new_model = load_saved_model(spark, folder)
    return crosswalk(_read_clean(spark, folder), old_model, new_model)
