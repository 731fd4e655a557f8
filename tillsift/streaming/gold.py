"""Streaming jobs that apply or incrementally update the segmentation model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillsift.clustering.model import KMeansModel
from tillsift.clustering.points import Points
from tillsift.clustering.scoring import assign_clusters
from tillsift.clustering.training import update_centroids_incrementally
from tillsift.functions.aggregates import approx_distinct
from tillsift.reports.silver import return_rates
from tillsift.retail.cleansing import validate_and_split
from tillsift.retail.segmentation import TRANSACTION_MODEL
from tillsift.sources.scratch import ScratchDirectory
from tillsift.sources.warehouse import Draft, Warehouse
from tillsift.streaming.bronze import deduplicate_records
from tillsift.streaming.runner import start_stream
from tillsift.streaming.tables import RUNNING_PROFILE, SCORED, SCORED_REJECTED


def score_records(
    warehouse: Warehouse, model: KMeansModel, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and validate the feed, score valid records into Gold and quarantine the rest."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with ScratchDirectory(warehouse.spark) as scratch:
            _, clean_df, rejected_df = validate_and_split(batch_df, scratch)
            scored_df = assign_clusters(clean_df, model).select(*SCORED.schema.names)
            draft.append_each({SCORED_REJECTED: rejected_df, SCORED: scored_df})

    return start_stream(
        deduplicate_records(feed), warehouse, SCORED.group, write_batch, every
    )


def profile_clusters(
    warehouse: Warehouse, model: KMeansModel, clean: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain running aggregates for each cluster.

    State never expires, but is limited to a few sums and one sketch per cluster.
    """
    _, return_rate_when_known = return_rates()
    scored_df = assign_clusters(clean, model)
    profile_df = scored_df.groupBy("cluster_id").agg(
        count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        return_rate_when_known,
        approx_distinct(col("customer_id")).alias("approx_customers"),
    )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.replace(RUNNING_PROFILE, batch_df)

    return start_stream(
        profile_df, warehouse, RUNNING_PROFILE.group, write_batch, every, "complete"
    )


def adapt_centroids(
    warehouse: Warehouse, clean: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the centroids with each micro-batch and save a new model version.

    Each centroid is the running mean of all rows assigned to it, with no decay or reassignment.
    A centroid saved without a row count starts with a weight of zero.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        model = TRANSACTION_MODEL.load(warehouse)
        TRANSACTION_MODEL.add(
            draft,
            update_centroids_incrementally(Points.of(batch_df, model.space), model),
        )

    return start_stream(
        clean, warehouse, TRANSACTION_MODEL.models.group, write_batch, every
    )
