"""Test the training queries against a dense-vector K-means reference implementation."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import dense
from tests.support import assert_matches, connect
from tillsift.clustering.training import train_random_restarts
from tillsift.operators.checks import GateFailure
from tillsift.plans.gold import prepare_training_points
from tillsift.queries import training
from tillsift.queries.inputs import load_saved_model, table
from tillsift.queries.refresh import retail_full_refresh
from tillsift.queries.shared_sql import CLEAN, cleaned, csv_records
from tillsift.queries.streams import stream_centroid_update
from tillsift.sources.scratch import ScratchDirectory


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def clean(folder) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/cleaned_transactions.parquet")


def test_saved_model_matches_training_data(spark, folder, clean):
    centroids = (
        training.gold_train_model(spark, folder).orderBy("centroid_id").collect()
    )
    points = dense.encode(clean)
    amounts = clean.amount.astype(float)
    labels, _ = dense.nearest(points, dense.centroid_coordinates(centroids))
    dense.assert_good_clusters(points, labels + 1)
    for index, row in enumerate(centroids):
        assert (row.centroid_id, row.row_count) == (index + 1, sum(labels == index))
        assert row[1:3] == pytest.approx((amounts.mean(), amounts.std()))
        assert [w.category for w in row.category_weights] == sorted(
            set(clean.item_category)
        )
        assert sum(w.weight for w in row.category_weights) == pytest.approx(1)


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (training.gold_refresh, "cleaned_transactions"),
        (retail_full_refresh, cleaned(csv_records("snapshot_files"))),
    ],
    ids=["gold_refresh", "retail_full_refresh"],
)
def test_refresh_clusters_and_publishes_all_valid_rows(spark, sample, query, source):
    gold_df = query(spark, sample)
    expected = connect(sample).sql(f"SELECT {CLEAN} FROM {source}").to_arrow_table()
    assert_matches(gold_df.drop("cluster_id"), expected)
    pdf = gold_df.toPandas()
    dense.assert_good_clusters(dense.encode(pdf), pdf.cluster_id)


def test_each_model_version_matches_its_training_data(spark, folder):
    history = (
        training.saved_model_history(spark, folder).orderBy("centroid_id").collect()
    )
    for version, source in enumerate(
        ["cleaned_transactions", cleaned("raw_transactions")], 1
    ):
        pdf = connect(folder).sql(f"SELECT amount, item_category FROM {source}").df()
        centroids = [row for row in history if row.model_version == version]
        points = dense.encode(pdf)
        centres = dense.centroid_coordinates(centroids)
        labels, sq_distances = dense.nearest(points, centres)
        dense.assert_good_clusters(points, labels + 1)
        ((count, minimum, maximum, mean, median, stddev, *rest),) = {
            row[4:] for row in centroids
        }
        expected = pdf.amount.agg(["count", "min", "max", "mean", "std"])
        assert [count, minimum, maximum, mean, stddev] == pytest.approx(list(expected))
        assert min((pdf.amount <= median).mean(), (pdf.amount >= median).mean()) >= 0.49
        metrics = sq_distances.mean(), dense.davies_bouldin(points, centres)
        assert rest == pytest.approx([pdf.item_category.nunique(), *metrics])


def test_fixed_starts_match_twenty_lloyd_iterations(spark, folder, clean):
    points = dense.encode(clean)
    centres = np.zeros((4, points.shape[1]))
    centres[:, 0] = [-1, 0, 1, 2]
    for _ in range(20):
        centres = dense.lloyd_step(points, centres)
    labels, sq_distances = dense.nearest(points, centres)
    actual = clean.merge(
        training.kmeans_fixed_starts(spark, folder).toPandas(), validate="1:1"
    )
    assert list(actual.cluster_id) == list(labels + 1)
    np.testing.assert_allclose(actual.distance, np.sqrt(sq_distances), atol=1e-9)


def test_warm_start_reports_each_iteration_until_convergence(spark, folder, clean):
    model = load_saved_model(spark, folder)
    points = dense.encode(clean, model.space)
    centres = model.centres
    expected, previous_loss = [], np.inf
    for iteration in range(1, 21):
        labels, sq_distances = dense.nearest(points, centres)
        centres = dense.lloyd_step(points, centres)
        loss = sq_distances.mean()
        for index, centroid_id in enumerate(model.ids):
            expected.append(
                (iteration, centroid_id, sum(labels == index), centres[index, 0], loss)
            )
        if loss >= 0.99 * previous_loss:
            break
        previous_loss = loss
    actual = sorted(training.kmeans_warm_start(spark, folder).collect())
    np.testing.assert_allclose(np.array(actual), expected, atol=1e-9)


def test_sweep_trains_and_evaluates_each_k(spark, folder, clean):
    rows = (
        training.kmeans_cluster_count_sweep(spark, folder)
        .orderBy("k", "centroid_id")
        .collect()
    )
    assert [row[:2] for row in rows] == [
        (k, n + 1) for k in range(2, 9) for n in range(k)
    ]
    points = dense.encode(clean)
    for num_clusters in range(2, 9):
        centroids = [row for row in rows if row.k == num_clusters]
        centres = dense.centroid_coordinates(centroids)
        labels, sq_distances = dense.nearest(points, centres)
        dense.assert_good_clusters(points, labels + 1, num_clusters)
        metrics = sq_distances.mean(), dense.davies_bouldin(points, centres)
        for index, row in enumerate(centroids):
            assert row[-3:] == pytest.approx((sum(labels == index), *metrics))


def test_stability_compares_all_pairs_of_runs(spark, folder, clean):
    with ScratchDirectory(spark) as scratch:
        points = prepare_training_points(
            table(spark, folder, "cleaned_transactions"), scratch
        )
        runs = train_random_restarts(points, clusters=4, runs=5)
    assignments = [
        dense.nearest(dense.encode(clean), run.model.centres) for run in runs
    ]
    expected = [
        (
            a + 1,
            b + 1,
            left[1].mean(),
            right[1].mean(),
            *dense.label_agreement(left[0], right[0]),
        )
        for (a, left), (b, right) in combinations(enumerate(assignments), 2)
    ]
    actual = training.kmeans_retrain_stability(spark, folder).collect()
    np.testing.assert_allclose(np.array(actual), expected, atol=1e-9)


def test_unscaled_amount_dominates_category_feature(spark, sample):
    clusters = training.kmeans_scaling_comparison(spark, sample).toPandas()
    totals = clusters.groupby("scaling")[
        ["transaction_count", "category_decided_rows"]
    ].sum()
    row_count = len(pd.read_parquet(f"{sample}/cleaned_transactions.parquet"))
    assert list(totals.transaction_count) == [row_count, row_count]
    assert totals.category_decided_rows["unscaled"] == 0
    assert totals.category_decided_rows["standardised"] > row_count / 10
    ranges = clusters[clusters.scaling == "unscaled"].sort_values("min_amount")
    assert all(ranges.max_amount.to_numpy()[:-1] < ranges.min_amount.to_numpy()[1:])


def test_customers_are_clustered_by_mean_feature_vector(spark, folder, clean):
    actual = (
        training.customer_grain_segments(spark, folder)
        .toPandas()
        .set_index("customer_id")
    )
    amounts = clean.amount.astype(float).groupby(clean.customer_id)
    points = pd.DataFrame(dense.encode(clean)).groupby(clean.customer_id).mean()
    actual = actual.sort_index()
    assert list(actual.transaction_count.items()) == list(amounts.size().items())
    np.testing.assert_allclose(actual.mean_amount, amounts.mean())
    dense.assert_good_clusters(points.to_numpy(), actual.cluster_id)


@pytest.mark.parametrize("stored_by", ["transaction_id", "item_category"])
def test_streaming_centroid_update_counts_each_row_once(
    spark, folder, clean, tmp_path, stored_by
):
    for name in ("segment_models", "model_centroids", "cleaned_transactions"):
        source = pq.read_table(f"{folder}/{name}.parquet")
        ordered = (
            source.sort_by(stored_by) if stored_by in source.column_names else source
        )
        pq.write_table(ordered, tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    initial = load_saved_model(spark, folder)
    centroids = stream_centroid_update(spark, folder).orderBy("centroid_id").collect()
    points = dense.encode(clean, initial.space)
    centres = dense.centroid_coordinates(centroids)
    counts = [row.absorbed_rows for row in centroids]
    assert (tuple(row.centroid_id for row in centroids), sum(counts)) == (
        initial.ids,
        len(clean),
    )
    np.testing.assert_allclose(
        np.average(centres, 0, counts), points.mean(axis=0), atol=1e-9
    )
    old_loss, new_loss = (
        dense.nearest(points, c)[1].mean() for c in (initial.centres, centres)
    )
    assert new_loss <= 1.05 * old_loss


@pytest.mark.parametrize(
    "query",
    [
        training.gold_train_model,
        training.gold_refresh,
        training.customer_grain_segments,
    ],
)
def test_empty_input_fails_quality_gate(spark, empty, query):
    with pytest.raises(GateFailure, match="enough_rows"):
        query(spark, empty)


@pytest.mark.parametrize(
    "query", [training.kmeans_fixed_starts, training.kmeans_cluster_count_sweep]
)
def test_empty_input_returns_no_clusters(spark, empty, query):
    assert query(spark, empty).count() == 0
