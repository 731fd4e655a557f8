"""Feature space and K-means model definitions."""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, when


class Features(NamedTuple):
    """The two input columns of a model."""

    numeric: str
    categorical: str


@dataclass(frozen=True)
class FeatureSpace:
    """Row encoding: a standardised numeric feature followed by an unscaled one-hot category.

    No category is dropped. Unseen categories are encoded as all zeros.
    """

    features: Features
    mean: float
    stddev: float
    categories: tuple[str, ...]

    def unscaled(self) -> Self:
        """Return a copy without standardisation, so the numeric feature dominates the category."""
        return replace(self, mean=0.0, stddev=1.0)

    def z(self) -> Column:
        """Return the numeric feature's z-score, or zero if the training data had no variance."""
        centred = col(self.features.numeric).cast("double") - self.mean
        return centred / self.stddev if self.stddev else when(centred.isNotNull(), 0.0)


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """Centroids in a feature space, with one row of `centres` per ID in ascending `ids` order.

    `row_counts` and `starts` hold the cluster sizes and initial centroids, if known. A saved model
    also records its `version` and the `inputs` it was saved with.
    """

    space: FeatureSpace
    ids: tuple[int, ...]
    centres: np.ndarray
    row_counts: tuple[int, ...] | None = None
    starts: np.ndarray | None = None
    version: int | None = None
    inputs: tuple[str, ...] | None = None

    @classmethod
    def starting_at(cls, space: FeatureSpace, centres: np.ndarray) -> Self:
        """Create an untrained model from initial centroids, with IDs starting at 1."""
        return cls(space, tuple(range(1, len(centres) + 1)), centres, starts=centres)


def category_offsets(centres: np.ndarray) -> np.ndarray:
    """Precompute the categorical term of the squared distance for each category and centroid.

    The last row is for unseen categories. With this table, each distance takes one subtraction and
    one lookup, regardless of the number of categories.
    """
    weights = centres[:, 1:].T
    # Sum in sorted order so symmetric centroids tie exactly instead of differing by rounding error.
    squared_norms = np.sort(weights**2, axis=0).sum(axis=0)
    return np.vstack([squared_norms - weights**2 + (1 - weights) ** 2, squared_norms])
