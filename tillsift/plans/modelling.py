"""Alternative training plans: stable cluster ids, model selection and customer-level clustering."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillsift.clustering.comparison import compare_runs
from tillsift.clustering.encoding import distinct_vectors, fit_space
from tillsift.clustering.evaluation import evaluate_models
from tillsift.clustering.model import FeatureSpace, KMeansModel
from tillsift.clustering.points import MeanPoints, Points
from tillsift.clustering.scoring import assign_clusters
from tillsift.clustering.training import (
    train_for_each_k,
    train_from,
    train_kmeans,
    train_random_restarts,
    train_with_early_stopping,
)
from tillsift.operators.checks import enforce, expect_min_rows, run_checks
from tillsift.operators.frames import create_small_dataframe, union_all
from tillsift.plans.gold import prepare_training_points
from tillsift.plans.publishing import publish_with_checks
from tillsift.retail.segmentation import (
    NUM_CLUSTERS,
    CUSTOMER_MODEL,
    FEATURES,
    TRANSACTION_MODEL,
    TrainingSummary,
    build_centroid_rows,
)
from tillsift.retail.suites import customer_gate, check_scoring_features
from tillsift.retail.tables import CUSTOMER_SEGMENTS
from tillsift.sources.scratch import ScratchDirectory, snapshot
from tillsift.sources.warehouse import Warehouse


def train_from_fixed_starts(
    warehouse: Warehouse,
    clean: DataFrame,
    initial_amounts: Sequence[float] = (-1, 0, 1, 2),
    iterations: int = 20,
) -> KMeansModel:
    """Train and save a model from fixed initial centroids.

    The centroids start at the given standardised amounts, with zero category weights. Training is
    deterministic, so retraining on the same rows gives every row the same cluster id.
    """
    with ScratchDirectory(warehouse.spark) as scratch:
        vectors = scratch.snapshot(_get_non_null_vectors(clean))
        space = fit_space(vectors, FEATURES, "weight")
        initial_centroids = np.zeros((len(initial_amounts), 1 + len(space.categories)))
        initial_centroids[:, 0] = initial_amounts
        initial_model = KMeansModel.starting_at(space, initial_centroids)
        points = Points(space, vectors)
        model = train_from(points, initial_model, iterations)
        return TRANSACTION_MODEL.save(
            warehouse, model, TrainingSummary.measure(model, points, clean)
        )


def retrain_from_saved(
    warehouse: Warehouse,
    clean: DataFrame,
    iterations: int = 20,
    min_improvement: float = 0.01,
) -> DataFrame:
    """Warm-start from the current model, train with early stopping and save a new version.

    Scaling, categories and cluster ids are preserved. Returns one row per iteration and centroid,
    with its assigned row count, its updated standardised amount and the loss before the update.
    """
    current_model = TRANSACTION_MODEL.load(warehouse)
    with ScratchDirectory(warehouse.spark) as scratch:
        points = Points(
            current_model.space, scratch.snapshot(_get_non_null_vectors(clean))
        )
        initial_model = replace(current_model, starts=current_model.centres)
        history = train_with_early_stopping(
            points, initial_model, iterations, min_improvement
        )
        model = history[-1].moved()
        TRANSACTION_MODEL.save(
            warehouse, model, TrainingSummary.measure(model, points, clean)
        )
    rows = [
        (iteration, centroid_id, count, z, step.loss)
        for iteration, step in enumerate(history, start=1)
        for centroid_id, count, z in zip(
            current_model.ids, step.row_counts, step.moved().centres[:, 0]
        )
    ]
    schema = "iteration bigint, centroid_id bigint, row_count bigint, amount_z double, loss double"
    return create_small_dataframe(warehouse.spark, rows, schema)


def sweep_cluster_counts(
    clean: DataFrame, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Return centroids and metrics for each `k` that does not exceed the distinct point count.

    All models are trained together, so the sweep costs about as many scans as a single model.
    """
    vectors = snapshot(_get_non_null_vectors(clean))
    points = Points(fit_space(vectors, FEATURES, "weight"), vectors)
    distinct_count = vectors.count()
    k_values = [k for k in k_values if k <= distinct_count]
    models = train_for_each_k(points, k_values) if k_values else []
    centroids = build_centroid_rows(
        clean.sparkSession, [replace(m, version=len(m.ids)) for m in models]
    )
    centroids_by_k = centroids.selectExpr(
        "model_version AS k", "centroid_id", "amount_z", "category_weights", "row_count"
    )
    if not models:
        return centroids_by_k.selectExpr(
            "*", "0D AS mean_squared_distance", "0D AS davies_bouldin_index"
        )
    metrics = evaluate_models(points, models).select(
        lit(k_values)[col("model")].alias("k"),
        "mean_squared_distance",
        "davies_bouldin_index",
    )
    return centroids_by_k.join(metrics, "k")


def measure_stability(clean: DataFrame, num_runs: int = 5, seed: int = 0) -> DataFrame:
    """Train with several random initialisations and measure pairwise agreement between runs."""
    with ScratchDirectory(clean.sparkSession) as scratch:
        points = prepare_training_points(clean, scratch)
        return compare_runs(
            points, train_random_restarts(points, NUM_CLUSTERS, num_runs, seed)
        )


def compare_scalings(clean: DataFrame, seed: int = 0) -> DataFrame:
    """Train on standardised and on unscaled amounts, and summarise each model's clusters.

    `category_decided_rows` counts the rows that would change cluster if assigned by amount alone.
    Without scaling it is close to zero, as the model effectively just bins the amounts. Distances
    are not reported because they are not comparable across the two feature spaces.
    """
    points = prepare_training_points(
        clean, ScratchDirectory.until_exit(clean.sparkSession)
    )

    def train_and_summarise(scaling: str, space: FeatureSpace) -> DataFrame:
        model = train_kmeans(Points(space, points.rows), NUM_CLUSTERS, seed)
        amount_only_model = replace(
            model, space=replace(space, categories=()), centres=model.centres[:, :1]
        )
        assignments = assign_clusters(
            assign_clusters(points.rows, model), amount_only_model, "by_amount"
        )
        return assignments.groupBy(lit(scaling).alias("scaling"), "cluster_id").agg(
            F.sum("weight").alias("transaction_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            expr("sum(if(cluster_id = by_amount, 0, weight)) AS category_decided_rows"),
        )

    spaces = {"standardised": points.space, "unscaled": points.space.unscaled()}
    return union_all(
        train_and_summarise(scaling, space) for scaling, space in spaces.items()
    )


def segment_customers(warehouse: Warehouse, clean: DataFrame, seed: int = 0) -> None:
    """Cluster customers by their mean feature vector, save the model and publish the segments."""
    enforce("training_gate", check_scoring_features(clean))
    with ScratchDirectory(warehouse.spark) as scratch:
        points = MeanPoints.per_entity(clean, "customer_id", fit_space(clean, FEATURES))
        points = replace(points, rows=scratch.snapshot(points.rows))
        min_rows_check = expect_min_rows("enough_rows", NUM_CLUSTERS)
        enforce("training_gate", run_checks(points.rows, [min_rows_check]))
        model = train_kmeans(points, NUM_CLUSTERS, seed)
        CUSTOMER_MODEL.save(
            warehouse, model, TrainingSummary.measure(model, points, clean)
        )
        customers = points.placed([model]).selectExpr(
            "customer_id",
            "row_count AS transaction_count",
            "amount AS mean_amount",
            "bigint(place + 1) AS cluster_id",
        )
        publish_with_checks(
            warehouse, {CUSTOMER_SEGMENTS: customers}, "customer_gate", customer_gate
        )


def _get_non_null_vectors(clean: DataFrame) -> DataFrame:
    return distinct_vectors(clean.select(*FEATURES).dropna(), FEATURES)
