"""Lloyd's K-means (Lloyd, 1982) implemented with Spark aggregations.

Each iteration scans the points once and collects only aggregates: one row per model, centroid and
category. MLlib's trainer is not used because its result depends on partitioning, and because it
does not accept initial centroids, which fixed initialization, warm starts and streaming updates
all require.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, islice
from typing import Self

import numpy as np
from pyspark.sql.functions import expr

from tillsift.clustering.model import KMeansModel
from tillsift.clustering.points import Points
from tillsift.clustering.seeding import banded_starts, random_starts
from tillsift.session import run_concurrently

MAX_ITERATIONS = 1000

# A model has converged when one more iteration reduces its loss by less than this fraction.
MIN_GAIN = 1e-3

_RANDOM_STARTS = 6
_ROUNDING_TOLERANCE = 1e-12


class TooFewPoints(ValueError):
    """Raised when there are fewer distinct points than clusters."""


class NotConverged(RuntimeError):
    """Raised when training does not converge within `MAX_ITERATIONS`."""


@dataclass(frozen=True, eq=False)
class Assignment:
    """Result of an assignment step: per-cluster `weights` and `sums`, and total `squared_error`."""

    model: KMeansModel
    weights: np.ndarray
    sums: np.ndarray
    squared_error: float

    @property
    def row_counts(self) -> tuple[int, ...]:
        return tuple(round(weight) for weight in self.weights)

    @property
    def loss(self) -> float | None:
        """The mean squared distance to the assigned centroids, or None if there are no points."""
        return (
            float(self.squared_error / self.weights.sum())
            if self.weights.any()
            else None
        )

    def counted(self) -> KMeansModel:
        """Return the model with updated row counts and unchanged centroids."""
        return replace(self.model, row_counts=self.row_counts)

    def moved(self) -> KMeansModel:
        """Return the model with each non-empty cluster's centroid updated to its mean."""
        weights = self.weights[:, None]
        centres = np.divide(
            self.sums, weights, out=self.model.centres.copy(), where=weights > 0
        )
        return replace(self.counted(), centres=centres)

    def is_still(self) -> bool:
        """Return whether every centroid already equals its cluster mean, within tolerance."""
        return np.allclose(
            self.moved().centres, self.model.centres, rtol=0, atol=_ROUNDING_TOLERANCE
        )

    def error_about_means(self) -> float:
        """Return the within-cluster sum of squares after the centroid update."""
        squared_shifts = ((self.moved().centres - self.model.centres) ** 2).sum(axis=1)
        return max(self.squared_error - self.weights @ squared_shifts, 0.0)

    def improves_on(self, previous: Self) -> bool:
        return self.error_about_means() < (1 - MIN_GAIN) * previous.error_about_means()


def assign(points: Points, models: Sequence[KMeansModel]) -> list[Assignment]:
    """Run the assignment step for all models in a single scan."""
    totals = (
        points.by_category(points.placed(models))
        .groupBy("model", "place", "category_index")
        .agg(
            *map(
                expr,
                ["sum(weight)", "sum(weight * z)", "sum(weight * squared_distance)"],
            )
        )
        .collect()
    )
    weights = [np.zeros(len(model.ids)) for model in models]
    sums = [np.zeros_like(model.centres) for model in models]
    errors = [0.0] * len(models)
    for model_idx, centroid_idx, category_idx, weight, z_sum, error in totals:
        weights[model_idx][centroid_idx] += weight
        sums[model_idx][centroid_idx, 0] += z_sum
        errors[model_idx] += error
        if category_idx is not None:
            sums[model_idx][centroid_idx, 1 + category_idx] = weight
    return list(map(Assignment, models, weights, sums, errors))


def iterate(points: Points, model: KMeansModel) -> Iterator[Assignment]:
    """Yield the assignment of each Lloyd iteration indefinitely, starting from `model`."""
    while True:
        (assignment,) = assign(points, [model])
        yield assignment
        model = assignment.moved()


def train_from(
    points: Points, initial_model: KMeansModel, max_iterations: int
) -> KMeansModel:
    """Train for up to `max_iterations`. The same initial model and rows give the same ids."""
    model = initial_model
    for assignment in islice(iterate(points, initial_model), max_iterations):
        model = assignment.moved()
        if assignment.is_still():
            break
    return model


def train_with_early_stopping(
    points: Points,
    initial_model: KMeansModel,
    max_iterations: int,
    min_improvement: float,
) -> list[Assignment]:
    """Train until the relative loss reduction is at most `min_improvement`.

    Returns the history of up to `max_iterations`, including the iteration that triggered the stop.
    """
    history = []
    for assignment in islice(iterate(points, initial_model), max_iterations):
        history.append(assignment)
        errors = [step.squared_error for step in history[-2:]]
        if len(errors) == 2 and errors[1] >= (1 - min_improvement) * errors[0]:
            break
    return history


def update_centroids_incrementally(points: Points, model: KMeansModel) -> KMeansModel:
    """Update each centroid's running mean with new points, using `row_counts` as prior weights."""
    (batch,) = assign(points, [model])
    prior_counts = np.array(model.row_counts or [0] * len(model.ids), dtype=float)
    sums = batch.sums + prior_counts[:, None] * model.centres
    return replace(batch, weights=batch.weights + prior_counts, sums=sums).moved()


def train_kmeans(points: Points, clusters: int, seed: int = 0) -> KMeansModel:
    """Train a model to convergence, with no empty clusters."""
    return train_for_each_k(points, [clusters], seed)[0]


def train_for_each_k(
    points: Points, k_values: Sequence[int], seed: int = 0
) -> list[KMeansModel]:
    """Train a model for each k from the best of one banded and several random initializations."""
    random_inits, banded_inits = run_concurrently(
        points.rows.sparkSession,
        [
            partial(random_starts, points, max(k_values), _RANDOM_STARTS, seed),
            partial(banded_starts, points, k_values),
        ],
    )
    inits = [
        init[: len(banded)]
        for banded in banded_inits
        for init in (banded, *random_inits)
    ]
    trials_per_k = batched(_initial_assignments(points, inits), 1 + _RANDOM_STARTS)
    best_trials = [
        min(trials, key=Assignment.error_about_means) for trials in trials_per_k
    ]
    return [result.counted() for result in converge(points, best_trials)]


def train_random_restarts(
    points: Points, clusters: int, runs: int, seed: int = 0
) -> list[Assignment]:
    """Run independent random restarts to measure sensitivity to initialization."""
    return converge(
        points,
        _initial_assignments(points, random_starts(points, clusters, runs, seed)),
    )


def converge(points: Points, trials: Sequence[Assignment]) -> list[Assignment]:
    """Train all trials to convergence with shared scans and return their final assignments.

    An empty cluster is reseeded with the point farthest from its nearest centroid.
    """
    active = {trial_idx: trial.moved() for trial_idx, trial in enumerate(trials)}
    results = {}
    for _ in range(MAX_ITERATIONS):
        for trial_idx, assignment in zip(
            list(active), assign(points, list(active.values()))
        ):
            updated = active[trial_idx] = assignment.moved()
            if not assignment.weights.all():
                updated.centres[assignment.weights.argmin()] = _uncovered_point(
                    points, updated
                )
            elif trial_idx in results and not assignment.improves_on(
                results[trial_idx]
            ):
                del active[trial_idx]
            else:
                results[trial_idx] = assignment
        if not active:
            return [results[trial_idx] for trial_idx in range(len(trials))]
    raise NotConverged(f"K-means has not settled in {MAX_ITERATIONS} iterations")


def _initial_assignments(
    points: Points, inits: Sequence[np.ndarray]
) -> list[Assignment]:
    """Assign points for each initialization, numbering centroids in numeric feature order."""
    sorted_inits = (init[init[:, 0].argsort(kind="stable")] for init in inits)
    return assign(
        points, [KMeansModel.starting_at(points.space, init) for init in sorted_inits]
    )


def _uncovered_point(points: Points, model: KMeansModel) -> np.ndarray:
    non_empty = [index for index, row_count in enumerate(model.row_counts) if row_count]
    point = points.farthest(
        KMeansModel.starting_at(model.space, model.centres[non_empty])
    )
    if (
        np.isclose(model.centres[non_empty], point, rtol=0, atol=_ROUNDING_TOLERANCE)
        .all(axis=1)
        .any()
    ):
        raise TooFewPoints(f"{len(model.ids)} clusters need as many distinct points")
    return point
