"""Train the segmentation model, score transactions and publish the Gold table."""

from functools import partial

from pyspark.sql import DataFrame

from tillsift.clustering.encoding import distinct_vectors, fit_space
from tillsift.clustering.evaluation import centroid_report
from tillsift.clustering.model import KMeansModel
from tillsift.clustering.points import Points
from tillsift.clustering.scoring import assign_clusters
from tillsift.clustering.training import train_kmeans
from tillsift.operators.checks import enforce
from tillsift.plans.publishing import publish_with_checks, publish_reports, upsert
from tillsift.plans.silver import get_versioned_transactions
from tillsift.reports.segments import category_mix, cluster_profile
from tillsift.retail.cleansing import cleaned
from tillsift.retail.segmentation import (
    NUM_CLUSTERS,
    FEATURES,
    TRANSACTION_MODEL,
    TrainingSummary,
)
from tillsift.retail.suites import (
    check_scoring_features,
    gold_audit,
    gold_merge_gate,
    scored_gate,
    training_gate,
)
from tillsift.retail.tables import CLEAN, KEY, SEGMENTS, VERSION_STAMP
from tillsift.session import run_concurrently
from tillsift.sources.scratch import ScratchDirectory
from tillsift.sources.tables import PartitionLayout
from tillsift.sources.warehouse import Warehouse

# Release metadata key that records which model version scored the Gold table.
SCORED_BY = "model_version"


def prepare_training_points(
    clean: DataFrame, scratch: ScratchDirectory, clusters: int = NUM_CLUSTERS
) -> Points:
    """Aggregate transactions into weighted points in one scan and enforce the training gate."""
    vectors_df = scratch.snapshot(distinct_vectors(clean, FEATURES))
    validate_task = partial(
        enforce, "training_gate", training_gate(vectors_df, clusters)
    )
    fit_task = partial(fit_space, vectors_df, FEATURES, "weight")
    _, feature_space = run_concurrently(clean.sparkSession, [validate_task, fit_task])
    return Points(feature_space, vectors_df)


def train_model(warehouse: Warehouse, clean: DataFrame, seed: int = 0) -> KMeansModel:
    """Train on all transactions and save the model and its metrics as the current version."""
    with ScratchDirectory(warehouse.spark) as scratch:
        points = prepare_training_points(clean, scratch)
        model = train_kmeans(points, NUM_CLUSTERS, seed)
        return TRANSACTION_MODEL.save(
            warehouse, model, TrainingSummary.measure(model, points, clean)
        )


def publish_segments(
    warehouse: Warehouse,
    source: DataFrame,
    model: KMeansModel,
    layout: PartitionLayout | None = None,
    by_checksum: bool = True,
) -> None:
    """Score transactions and overwrite Gold if the pre- and post-scoring quality gates pass.

    `source` is read twice, for scoring and for reconciliation, so it must not change between reads.
    Snapshots and tables read from a warehouse are both safe. If `by_checksum` is false, a full
    row-level comparison always runs in both directions.
    """
    enforce("prediction_gate", check_scoring_features(source))
    publish_with_checks(
        warehouse,
        {SEGMENTS: assign_clusters(source, model)},
        "prediction_gate",
        partial(scored_gate, source, by_checksum=by_checksum),
        layouts={SEGMENTS: layout},
        marks={SCORED_BY: model.version},
    )


def score_external_table(
    warehouse: Warehouse, clean: DataFrame, model: KMeansModel
) -> None:
    """Run `publish_segments` on a temporary snapshot of a table that other writers may overwrite."""
    with ScratchDirectory(warehouse.spark) as scratch:
        publish_segments(warehouse, scratch.snapshot(clean), model)


def load_scoring_model(warehouse: Warehouse) -> KMeansModel:
    """Load the model version that scored the published Gold table, even if a newer one exists."""
    release = warehouse.release(SEGMENTS.group)
    warehouse.describe(SEGMENTS, release)
    return TRANSACTION_MODEL.load(warehouse, release.marks[SCORED_BY])


def audit_gold(warehouse: Warehouse) -> None:
    """Validate Gold against its saved model and the published clean table, raising on mismatch."""
    clean_df = warehouse.read(CLEAN)
    gold_df = warehouse.read(SEGMENTS)
    enforce(
        "gold_audit",
        gold_audit(clean_df, gold_df, load_scoring_model(warehouse), by_checksum=True),
    )


def rebuild_gold(
    warehouse: Warehouse,
    source: DataFrame,
    seed: int = 0,
    layout: PartitionLayout | None = None,
) -> KMeansModel:
    """Train, score, publish and audit. If any step fails, rerun the entire job."""
    model = train_model(warehouse, source, seed)
    publish_segments(warehouse, source, model, layout)
    report = gold_audit(
        source, warehouse.read(SEGMENTS), load_scoring_model(warehouse), gated=True
    )
    enforce("gold_audit", report)
    return model


def build_gold_reports(
    warehouse: Warehouse, model: KMeansModel
) -> dict[str, DataFrame]:
    """Return a model's saved metrics and profiles of the Gold table it scored, by report name."""
    gold_df = warehouse.read(SEGMENTS)
    training_summary = TRANSACTION_MODEL.figures(warehouse, model.version)
    return {
        "model_evaluation": training_summary.metrics,
        "feature_info": training_summary.inputs,
        "centroids": centroid_report(gold_df.sparkSession, model),
        "cluster_profile": cluster_profile(gold_df),
        "category_mix": category_mix(gold_df),
    }


def refresh_gold(warehouse: Warehouse, source: DataFrame, seed: int = 0) -> None:
    """Run `rebuild_gold` and publish the reports once its audit passes."""
    model = rebuild_gold(warehouse, source, seed)
    publish_reports(warehouse, build_gold_reports(warehouse, model))


def merge_feed_into_gold(
    warehouse: Warehouse, feed: DataFrame, model: KMeansModel
) -> None:
    """Score only the feed's new and corrected transactions and upsert them into Gold.

    As in Silver, a redelivered older version never overwrites a newer one. Cluster IDs from
    different models must not be mixed, so `model` must be the version that scored the table.
    """
    with warehouse.draft() as draft:
        scoring_version = draft.base(SEGMENTS.group).marks.get(SCORED_BY, model.version)
        if scoring_version != model.version:
            raise ValueError(
                f"Gold was scored by model version {scoring_version}, not {model.version}"
            )
        scored_df = assign_clusters(get_versioned_transactions(cleaned(feed)), model)
        upsert(draft, SEGMENTS, scored_df, KEY, [VERSION_STAMP])
        enforce("gold_merge_gate", gold_merge_gate(draft.written(SEGMENTS)))
        draft.publish(marks={SCORED_BY: model.version})
