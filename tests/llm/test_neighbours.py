"""Tests comparing LSH prefix forest search with brute-force nearest neighbours."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import with_conflicting_columns
from tillsift.llm import neighbours
from tillsift.llm.neighbours import (
    DEPTHS,
    STRING_BITS,
    ForestSettings,
    PrefixForest,
    Query,
    nearest_neighbours,
)
from tillsift.llm.queries import nearest_embeddings
from tillsift.operators.frames import create_small_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(result_df, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Validate the ranking and scores, then return recall@k."""
    cosines = unit(vectors) @ unit(vectors).T - 9 * np.eye(len(vectors))
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    expected = [cosines[row.query_id, row.vec_id] for row in rows]
    np.testing.assert_allclose([row.score for row in rows], expected, atol=1e-14)
    return np.mean(
        [row.vec_id in np.argsort(-cosines[row.query_id])[:k] for row in rows]
    )


@pytest.mark.parametrize(
    ("settings", "least"),
    [
        (ForestSettings(), 0.95),
        (ForestSettings(segment_rows=200), 0.95),
        (ForestSettings(trees=4, recall=1, segment_rows=200), 1),
    ],
    ids=["one segment", "segments and blocks", "exact"],
)
def test_recall_meets_configured_target(spark, settings, least):
    vectors = np.random.default_rng(0).standard_normal((1000, 24))
    vectors_df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 4 = 0"), 5, settings
    )
    assert compute_recall(result_df, vectors, range(0, 1000, 4), 5) >= least


def test_ascent_first_visits_each_row_at_its_longest_common_prefix():
    vectors = unit(np.random.default_rng(0).standard_normal((300, 6)))
    forest = PrefixForest(np.arange(299), vectors[:-1], ForestSettings(trees=3))
    hashes = forest.hash_strings(vectors)
    first_visit_depths = {}
    for depth, rows in forest._ascend(hashes[:, -1]):
        first_visit_depths = dict.fromkeys(rows, depth) | first_visit_depths
    min_xors = (hashes[:, :-1] ^ hashes[:, -1:]).min(axis=0).tolist()
    assert first_visit_depths == {
        row: STRING_BITS - xor.bit_length() for row, xor in enumerate(min_xors)
    }


@pytest.mark.parametrize("depth", [1, 12, STRING_BITS])
def test_miss_probability_at_cosine_threshold_matches_recall_target(depth):
    bit_collision_prob = (
        1 - math.acos(ForestSettings(trees=8, recall=0.9).sure_above(depth)) / math.pi
    )
    assert (1 - bit_collision_prob**depth) ** 8 == pytest.approx(0.1)


def test_score_floor_stops_ascent_early(monkeypatch):
    vectors = unit(np.random.default_rng(0).standard_normal((2000, 64)))
    forest = PrefixForest(np.arange(2000), vectors, ForestSettings())
    query = Query(0, vectors[0], forest.hash_strings(vectors[:1])[:, 0])
    all_steps = list(forest._ascend(query.strings))

    def count_visited_rows(floor: float) -> int:
        step_iter = iter(all_steps)
        monkeypatch.setattr(forest, "_ascend", lambda *_: step_iter)
        forest.nearest(query._replace(floor=floor), DEPTHS, 5)
        consumed_steps = all_steps[: len(all_steps) - len(list(step_iter))]
        return len({row for _, rows in consumed_steps for row in rows})

    # A floor of 0.7 stops the ascent at a 10-bit prefix, where 64 trees match about 1/16 of rows.
    assert (
        count_visited_rows(0.7) < len(vectors) / 10
        and count_visited_rows(-1) > len(vectors) / 2
    )


def test_second_pass_runs_only_for_queries_without_close_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1000, 48))
    vectors[:800] += 4 * np.repeat(rng.standard_normal((100, 48)), 8, axis=0)
    original_search = neighbours._search_segments
    query_ids_per_pass = []

    def spy_search(indexed, segments, pass_queries_df, *args):
        query_ids_per_pass.append(
            sorted(row.vec_id for row in pass_queries_df.collect())
        )
        return original_search(indexed, segments, pass_queries_df, *args)

    monkeypatch.setattr(neighbours, "_search_segments", spy_search)
    vectors_df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    settings = ForestSettings(segment_rows=100)
    result_df = nearest_neighbours(vectors_df, queries_df, 5, settings)
    assert compute_recall(result_df, vectors, range(0, 1000, 10), 5) >= 0.95
    assert query_ids_per_pass == [list(range(0, 1000, 10)), list(range(800, 1000, 10))]


def test_breaks_ties_between_duplicates_by_lowest_id(spark):
    vectors = np.random.default_rng(0).standard_normal((600, 13))
    vectors[::3] = vectors[0]
    vectors_df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 3"), 4, ForestSettings(segment_rows=97)
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 6, 9, 12]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(1, [1e300, 0.0]), (2, [0.0, 1e-300]), (2, [0.0, 1e-300]), (3, [-3.0, 4.0])]
    rows += [
        (3, [-1.0, 0.0]),
        (4, [1.0, 2.0, 3.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "score", "rank", "query_id", "cell"
    )
    result_rows = sorted(nearest_neighbours(vectors_df, vectors_df, 5).collect())
    assert [(*row[:3], round(row.score, 9)) for row in result_rows] == [
        (1, 1, 2, 0),
        (1, 2, 3, -0.6),
        (2, 1, 3, 0.8),
        (2, 2, 1, 0),
        (3, 1, 2, 0.8),
        (3, 2, 1, -0.6),
    ]


def test_empty_table(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, 5).count() == 0


def test_query_recall_is_at_least_90_percent(spark, larger_sample):
    embeddings = pd.read_parquet(f"{larger_sample}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings.embedding).astype(float)
    result_df = nearest_embeddings(spark, larger_sample)
    assert compute_recall(result_df, vectors, range(0, len(vectors), 50), 5) >= 0.9
