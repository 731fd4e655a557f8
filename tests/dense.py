"""Reference k-means on dense NumPy vectors, used to validate the Spark implementation."""

from itertools import permutations

import numpy as np
import pandas as pd


def encode(rows: pd.DataFrame, space=None) -> np.ndarray:
    """Encode rows as feature vectors, deriving the feature space from them if none is given."""
    amounts = rows.amount.astype(float).to_numpy()
    mean, stddev = (
        (space.mean, space.stddev) if space else (amounts.mean(), amounts.std(ddof=1))
    )
    categories = space.categories if space else sorted(set(rows.item_category))
    z = (amounts - mean) / stddev if stddev else np.zeros(len(rows))
    return np.column_stack([z, *(rows.item_category == name for name in categories)])


def centroid_coordinates(centroids: list) -> np.ndarray:
    """Build a coordinate matrix from rows with `amount_z` and `category_weights`."""
    return np.array(
        [[c.amount_z, *(w.weight for w in c.category_weights)] for c in centroids]
    )


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based index and squared distance of each point's nearest centroid."""
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def lloyd_step(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels, _ = nearest(points, centroids)
    clusters = [points[labels == label] for label in range(len(centroids))]
    return np.array(
        [
            rows.mean(axis=0) if len(rows) else old
            for rows, old in zip(clusters, centroids)
        ]
    )


def davies_bouldin(points: np.ndarray, centroids: np.ndarray) -> float:
    labels, sq_distances = nearest(points, centroids)
    scatter = {
        label: np.sqrt(sq_distances[labels == label]).mean() for label in set(labels)
    }

    def similarity(a: int, b: int) -> float:
        return (scatter[a] + scatter[b]) / np.linalg.norm(centroids[a] - centroids[b])

    return np.mean([max(similarity(a, b) for b in scatter if b != a) for a in scatter])


def label_agreement(labels_a: np.ndarray, labels_b: np.ndarray) -> tuple[float, float]:
    """Return the best match rate over all label permutations, and the adjusted Rand index."""
    match_rate = max(
        np.mean(np.take(perm, labels_a) == labels_b) for perm in permutations(range(4))
    )
    i, j = np.triu_indices(len(labels_a), 1)
    a = labels_a[i] == labels_a[j]
    b = labels_b[i] == labels_b[j]
    expected = a.mean() * b.mean()
    return match_rate, ((a & b).mean() - expected) / (
        (a.mean() + b.mean()) / 2 - expected
    )


def assert_good_clusters(
    points: np.ndarray, cluster_ids, num_clusters: int = 4
) -> None:
    """Assert all ids are used, loss is at most 5% above amount quantile bins, and it converged."""

    def compute_means(labels: np.ndarray) -> np.ndarray:
        return pd.DataFrame(points).groupby(labels).transform("mean").to_numpy()

    def compute_loss(labels: np.ndarray) -> float:
        return ((points - compute_means(labels)) ** 2).sum(axis=1).mean()

    cluster_ids = np.asarray(cluster_ids)
    assert set(cluster_ids) == set(range(1, num_clusters + 1))
    assert len(np.unique(np.column_stack([points, cluster_ids]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    quantile_bins = (
        points[:, 0].argsort(kind="stable").argsort() * num_clusters // len(points)
    )
    assert compute_loss(cluster_ids) <= 1.05 * compute_loss(quantile_bins) + 1e-12
    reassigned, _ = nearest(points, np.unique(compute_means(cluster_ids), axis=0))
    assert compute_loss(reassigned) >= 0.99 * compute_loss(cluster_ids) - 1e-12
