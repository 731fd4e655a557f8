"""Centroid initialization. All points are considered, but only the selected ones are collected."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql.functions import (
    asinh,
    col,
    expr,
    floor,
    lit,
    log,
    max_by,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillsift.clustering.model import KMeansModel
from tillsift.clustering.points import Points
from tillsift.operators.frames import nested_literal

# Histogram bins per standard deviation near the mean. Bins widen in the tails, so even the full
# range of a double needs fewer than 50,000.
_BINS_PER_DEVIATION = 32
_EDGE_ITERATIONS = 50


def random_starts(
    points: Points, clusters: int, draws: int, seed: int
) -> list[np.ndarray]:
    """Draw independent k-means++ initializations (Arthur and Vassilvitskii, 2007).

    The first centroid is the mean of the numeric feature. Each subsequent centroid takes one scan
    and is sampled in proportion to a point's weight times its squared distance to the nearest
    existing centroid. Sampling uses an exponential race, with variates derived from row hashes.
    Any prefix of an initialization is a valid initialization for fewer clusters.

    Every other initialization uses only the numeric feature. With high cardinality, nearly all
    points are equidistant in the categorical dimensions, which would mask a few numeric outliers.
    """
    inits = [np.zeros((1, 1 + len(points.space.categories)))] * draws
    for step in range(1, clusters):
        assigned_df = points.placed(
            [KMeansModel.starting_at(points.space, init) for init in inits]
        )
        # A string salt is not inlined in the generated code, so every step can reuse that code.
        hash_bits = xxhash64(lit(f"{seed}/{step}"), "model", *points.rows.columns)
        uniform = (shiftrightunsigned(hash_bits, 12) + 0.5) / 2.0**52
        centre_z = nested_literal(
            [init[:, 0].tolist() for init in inits], "array<array<double>>"
        )
        dz = col("z") - centre_z[col("model")][col("place")]
        distance = when(col("model") % 2 == 0, dz * dz).otherwise(
            col("squared_distance")
        )
        scored_df = assigned_df.withColumn(
            "speed", col("weight") * distance / -log(uniform)
        )
        sampled_position = points.position(lambda name: max_by(name, "speed"))
        for model_idx, position in (
            scored_df.groupBy("model").agg(sampled_position).collect()
        ):
            centre = points.dense(position)
            centre[1:] *= model_idx % 2
            inits[model_idx] = np.vstack([inits[model_idx], centre])
    return inits


def banded_starts(points: Points, sizes: Sequence[int]) -> list[np.ndarray]:
    """Build a baseline initialization for each k from equal-weight bands of the numeric feature.

    Spark aggregates the points into a histogram. The histogram is then used to move each band edge
    to the midpoint of the adjacent band means, which saves most of the scans during training.
    """
    scaled_df = points.rows.select(points.space.z().alias("z"), "weight")
    bins = scaled_df.groupBy(floor(asinh("z") * _BINS_PER_DEVIATION))
    histogram = sorted(bins.agg(expr("sum(weight)"), expr("sum(weight * z)")).collect())
    _, weights, sums = np.transpose(histogram)
    cum_weights, cum_sums = np.cumsum([[0, *weights], [0, *sums]], axis=1)

    def init_centres(k: int) -> np.ndarray:
        centres = np.zeros((k, 1 + len(points.space.categories)))
        means = centres[:, 0]
        edges = np.linspace(0, cum_weights[-1], k + 1)
        for _ in range(_EDGE_ITERATIONS):
            band_sums = np.diff(np.interp(edges, cum_weights, cum_sums))
            band_weights = np.diff(edges)
            np.divide(band_sums, band_weights, out=means, where=band_weights > 0)
            midpoints = (means[:-1] + means[1:]) / 2
            edges[1:-1] = cum_weights[np.searchsorted(sums / weights, midpoints)]
        return centres

    return [init_centres(k) for k in sizes]
