"""Model evaluation metrics, validation checks and centroid reports."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillsift.clustering.model import Features, KMeansModel
from tillsift.clustering.points import Points
from tillsift.operators.checks import Check, expect_no_rows, expect_true, run_checks
from tillsift.operators.frames import nested_literal, create_small_dataframe, union_all


def evaluate_clusters(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Return one row with `davies_bouldin_index` and `mean_squared_distance`.

    Rows with a null feature are ignored. For both metrics, lower means tighter clusters. The index
    (Davies and Bouldin, 1979) covers non-empty clusters and is null if there are fewer than two.
    """
    return evaluate_points(Points.of(df, model.space), model).drop("training_rows")


def evaluate_points(points: Points, model: KMeansModel) -> DataFrame:
    """Compute clustering metrics on weighted points, with the total weight as `training_rows`."""
    total_weight = expr("zeroifnull(sum(weight)) AS training_rows")
    return _cluster_spreads(points, [model]).agg(*_metrics(), total_weight)


def evaluate_models(points: Points, models: Sequence[KMeansModel]) -> DataFrame:
    """Compute clustering metrics for several models in one scan, keyed by zero-based `model`."""
    return _cluster_spreads(points, models).groupBy("model").agg(*_metrics())


def _cluster_spreads(points: Points, models: Sequence[KMeansModel]) -> DataFrame:
    centroid_distances = [
        [
            np.linalg.norm(model.centres - centre, axis=1).tolist()
            for centre in model.centres
        ]
        for model in models
    ]
    distance_lookup = nested_literal(centroid_distances, "array<array<array<double>>>")
    clusters = points.placed(models).groupBy("model", "place")
    return clusters.agg(
        expr("sum(weight) AS weight"),
        expr("sum(weight * squared_distance) AS squared_error"),
        expr("sum(weight * sqrt(squared_distance)) / sum(weight) AS spread"),
    ).withColumn("apart", distance_lookup[col("model")][col("place")])


def _metrics() -> list[Column]:
    clusters = "collect_list(struct(place, spread, apart))"
    max_ratios = f"""transform({clusters}, own -> array_max(transform({clusters}, other ->
        try_divide(own.spread + other.spread, own.apart[other.place]))))"""
    ratio_sum = f"aggregate({max_ratios}, 0D, (total, ratio) -> total + ratio)"
    return [
        expr(f"if(count(*) > 1, {ratio_sum} / count(*), NULL) AS davies_bouldin_index"),
        expr("sum(squared_error) / sum(weight) AS mean_squared_distance"),
    ]


def check_model(
    model: KMeansModel, scored_df: DataFrame, features: Features, num_clusters: int
) -> DataFrame:
    """Check the model's features and centroid count, and the scored rows' IDs and metrics."""
    inputs = model.space.features if model.inputs is None else model.inputs
    cluster_id = col("cluster_id")
    id_checks = [
        expect_true("model_features", sorted(inputs) == sorted(features)),
        expect_true("centroid_count", len(model.ids) == num_clusters),
        expect_no_rows(
            "clusters_known", cluster_id.isNull() | ~cluster_id.isin(*model.ids)
        ),
        Check("centroids_used", F.abs(count(cluster_id) - len(model.ids))),
    ]
    valid = expr("bool_and(davies_bouldin_index >= 0 AND mean_squared_distance >= 0)")
    return union_all(
        [
            run_checks(scored_df.select(cluster_id).distinct(), id_checks),
            run_checks(
                evaluate_clusters(scored_df, model),
                [expect_true("metrics_valid", valid)],
            ),
        ]
    )


def centroid_report(
    spark: SparkSession, model: KMeansModel, standardize: bool = False
) -> DataFrame:
    """Return two rows per centroid: its numeric value and its category weights.

    The numeric value is in its original scale unless `standardize` is set.
    """
    space = model.space
    numeric, categorical = space.features
    rows = []
    for centroid_id, (z, *weights) in zip(model.ids, model.centres.tolist()):
        value = z if standardize else z * space.stddev + space.mean
        rows.append((centroid_id, numeric, value, []))
        rows.append(
            (centroid_id, categorical, None, list(zip(space.categories, weights)))
        )
    schema = (
        "centroid_id bigint, feature string, numerical_value double, "
        "categorical_value array<struct<category:string,value:double>>"
    )
    return create_small_dataframe(spark, sorted(rows, key=lambda row: row[:2]), schema)
