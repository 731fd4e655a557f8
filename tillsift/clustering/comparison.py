"""Compare clusterings of the same rows. Cluster IDs are not comparable across models, so clusters
are matched by row overlap.

Contingency counts are aggregated in Spark. The driver collects only one count per centroid pair.
"""

from collections.abc import Sequence
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.clustering.model import KMeansModel
from tillsift.clustering.points import Points
from tillsift.clustering.scoring import assign_clusters
from tillsift.clustering.training import Assignment
from tillsift.operators.frames import create_small_dataframe


def crosswalk(df: DataFrame, old: KMeansModel, new: KMeansModel) -> DataFrame:
    """Count the rows in each old/new cluster pair and flag the optimal pairs as `matched`."""
    features_df = df.select(*old.space.features).dropna()
    scored_df = assign_clusters(assign_clusters(features_df, old, "old"), new, "new")
    overlap = np.zeros((len(old.ids), len(new.ids)), dtype=np.int64)
    for old_id, new_id, count in scored_df.groupBy("old", "new").count().collect():
        overlap[old.ids.index(old_id), new.ids.index(new_id)] = count
    pairs = max_weight_matching(overlap)
    return create_small_dataframe(
        df.sparkSession,
        [
            (old.ids[a], new.ids[b], int(n), (a, b) in pairs)
            for (a, b), n in np.ndenumerate(overlap)
        ],
        "old_cluster_id bigint, new_cluster_id bigint, transaction_count bigint, matched boolean",
    )


def compare_runs(points: Points, runs: Sequence[Assignment]) -> DataFrame:
    """Return losses and agreement metrics for each pair of training runs, numbered from 1.

    `matched_share` is the fraction of rows in the same cluster after optimal relabelling.
    `adjusted_rand_index` is 1 for identical clusterings and about 0 for independent ones.
    """
    scored_df = points.rows
    for run_index, run in enumerate(runs):
        scored_df = assign_clusters(scored_df, run.model, f"run_{run_index}")
    overlaps = {
        (a, b): np.zeros(
            (len(runs[a].model.ids), len(runs[b].model.ids)), dtype=np.int64
        )
        for a, b in combinations(range(len(runs)), 2)
    }
    stack_args = ", ".join(f"{a}, {b}, run_{a}, run_{b}" for a, b in overlaps)
    pairs_df = scored_df.selectExpr(
        f"stack({len(overlaps)}, {stack_args}) AS (a, b, id_a, id_b)", "weight"
    )
    counts_df = pairs_df.groupBy("a", "b", "id_a", "id_b").agg(F.sum("weight"))
    for a, b, id_a, id_b, count in counts_df.collect():
        overlaps[a, b][
            runs[a].model.ids.index(id_a), runs[b].model.ids.index(id_b)
        ] = count
    return create_small_dataframe(
        points.rows.sparkSession,
        [
            (
                a + 1,
                b + 1,
                runs[a].loss,
                runs[b].loss,
                matched_share(n),
                adjusted_rand_index(n),
            )
            for (a, b), n in overlaps.items()
        ],
        "first_run bigint, second_run bigint, first_loss double, second_loss double, "
        "matched_share double, adjusted_rand_index double",
    )


def max_weight_matching(weights: np.ndarray) -> list[tuple[int, int]]:
    """Return the maximum-weight matching of rows to columns, breaking ties lexicographically."""
    size = max(weights.shape)
    padded = np.pad(weights, [(0, size - length) for length in weights.shape]).tolist()
    # Column indices form a base-`size` tie-breaker, too small to outweigh any difference in weight.
    costs = [
        [
            column * size ** (size - 1 - row) - n * size**size
            for column, n in enumerate(counts)
        ]
        for row, counts in enumerate(padded)
    ]
    num_rows, num_columns = weights.shape
    pairs = sorted(
        (row, column) for column, row in enumerate(_min_cost_assignment(costs))
    )
    return [
        (row, column)
        for row, column in pairs
        if row < num_rows and column < num_columns
    ]


def _min_cost_assignment(costs: list[list[int]]) -> list[int]:
    """Return the row assigned to each column of a square cost matrix, minimising total cost.

    Uses the Hungarian algorithm (Kuhn, 1955). Rows are added one at a time along the shortest
    augmenting path to an unassigned column. Column potentials keep reduced costs non-negative.
    """
    size = len(costs)
    assigned_rows: list[int | None] = [None] * size
    potentials = [0] * size
    for new_row in range(size):
        unvisited = {
            column: costs[new_row][column] - potentials[column]
            for column in range(size)
        }
        predecessors, distances = {}, {}
        while True:
            column = min(unvisited, key=unvisited.get)
            distances[column], row = unvisited.pop(column), assigned_rows[column]
            if row is None:
                break
            base = distances[column] - costs[row][column] + potentials[column]
            for other, distance in unvisited.items():
                if (
                    new_distance := base + costs[row][other] - potentials[other]
                ) < distance:
                    unvisited[other], predecessors[other] = new_distance, column
        for other, distance in distances.items():
            potentials[other] += distance - distances[column]
        while column in predecessors:
            assigned_rows[column] = assigned_rows[predecessors[column]]
            column = predecessors[column]
        assigned_rows[column] = new_row
    return assigned_rows


def matched_share(overlap: np.ndarray) -> float:
    """Return the fraction of rows covered by the optimal cluster matching."""
    return float(
        sum(overlap[pair] for pair in max_weight_matching(overlap)) / overlap.sum()
    )


def adjusted_rand_index(overlap: np.ndarray) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) from a contingency matrix."""
    pairs_both, pairs_a, pairs_b, total_pairs = (
        sum(comb(int(count), 2) for count in np.ravel(counts))
        for counts in (overlap, overlap.sum(axis=1), overlap.sum(axis=0), overlap.sum())
    )
    denominator = total_pairs * (pairs_a + pairs_b) - 2 * pairs_a * pairs_b
    return (
        2 * (total_pairs * pairs_both - pairs_a * pairs_b) / denominator
        if denominator
        else 1.0
    )
