"""Approximate nearest neighbour search by cosine similarity with an LSH forest (Bawa et al., 2005).

Each tree is a sorted array of random-hyperplane bit signatures, one per vector. A query descends to
its longest prefix match in every tree. All trees then ascend together, one bit at a time, until a
vector closer than the current k-th best is unlikely to have been missed. The search thus targets a
recall rather than a candidate count, and that recall holds for any data size or distribution.

Vectors are hash-partitioned into segments of bounded size, each with its own forest. Every block of
queries is run against every segment and the results are merged. Most segments contain none of a
query's neighbours and, searched independently, would ascend almost to the root. The first pass
therefore stops at a long prefix. Only unresolved queries get a second pass, which uses the best
results across all segments as a lower bound.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tillsift.llm.tasks import ship_library
from tillsift.operators.frames import top_n_per_group
from tillsift.sources.scratch import snapshot

STRING_BITS = 48
DEPTHS = range(STRING_BITS + 1)

# The first pass stops where about this fraction of random vectors are candidates across all trees.
_PROBED_SHARE = 1 / 64

_MATCH = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest configuration.

    `recall` is the minimum probability of finding each true neighbour; 1 gives an exact search.
    Each segment or query block holds about `segment_rows` vectors, or fewer if their total number
    of components would exceed `segment_values`.
    """

    trees: int = 64
    recall: float = 0.95
    segment_rows: int = 32_768
    segment_values: int = 1 << 21
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.trees < 1 << (63 - STRING_BITS) or not 0 < self.recall <= 1:
            raise ValueError(f"no forest can have these settings: {self}")

    @property
    def probe_depth(self) -> int:
        """The prefix length at which the first pass stops and segment results are merged."""
        return math.ceil(math.log2(self.trees / _PROBED_SHARE))

    def sure_above(self, depth: int) -> float:
        """Return the cosine above which `depth` bits match in some tree with probability `recall`."""
        if self.recall == 1 or depth == 0:
            return math.inf if depth else -math.inf
        bit_match_prob = (1 - (1 - self.recall) ** (1 / self.trees)) ** (1 / depth)
        return math.cos(math.pi * (1 - bit_match_prob))


class Query(NamedTuple):
    """A unit `vector`, its signatures (`strings`) and a lower bound on its k-th score (`floor`)."""

    id: int
    vector: np.ndarray
    strings: np.ndarray
    floor: float = -1.0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate top `k` neighbours per query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `score` is the exact
    cosine similarity in double precision, and ties go to the smaller id. A query never matches its
    own id or a vector of a different dimension. If fewer than `k` remain, all are returned.

    Rows are skipped if the id or vector is null, or if the vector is empty, all zeros, or has a
    null or non-finite component. Matches are deduplicated by id, keeping the highest score.
    """
    ship_library(vectors.sparkSession)
    indexed = _filter_valid_vectors(vectors)
    valid_queries = _filter_valid_vectors(queries)
    segments = _num_partitions(indexed, settings)
    depth = settings.probe_depth

    initial_queries = valid_queries.withColumn("floor", lit(-1.0))
    first_pass = _search_segments(
        indexed, segments, initial_queries, DEPTHS[depth:], k, settings
    )
    ranked = snapshot(_rank_matches(first_pass, k))

    kth_scores = ranked.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    with_floor = (
        valid_queries.distinct()
        .join(kth_scores, "vec_id", "left")
        .fillna(-1.0, "floor")
    )
    unresolved = snapshot(with_floor.filter(col("floor") <= settings.sure_above(depth)))
    second_pass = _search_segments(
        indexed, segments, unresolved, DEPTHS[: depth + 1], k, settings
    )
    return _rank_matches(second_pass.unionByName(ranked.drop("rank")), k)


class PrefixForest:
    """LSH forest index over one segment's unit vectors.

    The tree index is stored in each signature's high bits, so one sorted array holds all trees.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._rough = vectors.astype(np.float32)
        shape = (settings.trees, vectors.shape[1], STRING_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(shape)
        signatures = self.hash_strings(vectors)
        rows = np.argsort(signatures, axis=1)
        self._strings = np.take_along_axis(signatures, rows, axis=1).ravel()
        self._rows = rows.ravel().astype(np.int32)

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return LSH signatures with one row per tree and one column per vector."""
        place_values = 2.0 ** np.arange(STRING_BITS)
        signatures = np.array(
            [(vectors @ planes > 0) @ place_values for planes in self._planes], int
        )
        return signatures | np.arange(len(signatures))[:, None] << STRING_BITS

    def nearest(
        self, query: Query, depths: range, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosines of the top `k` matches at the prefix lengths in `depths`."""
        unseen, floor = self._ids != query.id, query.floor
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for depth, rows in self._ascend(query.strings, depths):
            is_candidate = np.zeros_like(unseen)
            is_candidate[rows] = True
            rows = np.flatnonzero(is_candidate & unseen)
            unseen[rows] = False
            rows = self._may_reach(rows, query.vector, floor)
            cosines = np.einsum("ij,j->i", self._vectors[rows], query.vector).clip(
                -1, 1
            )
            is_match = cosines >= floor
            if is_match.any():
                ids, scores = _top_k(
                    np.append(ids, self._ids[rows[is_match]]),
                    np.append(scores, cosines[is_match]),
                    k,
                )
                floor = scores[-1] if len(ids) == k else floor
            if floor > self._settings.sure_above(depth):
                break
        return ids, scores

    def _may_reach(
        self, rows: np.ndarray, vector: np.ndarray, floor: float
    ) -> np.ndarray:
        """Prefilter to rows whose float32 cosine is at least `floor`, allowing for rounding error."""
        tolerance = (len(vector) + 2) * float(np.finfo(np.float32).eps)
        return rows[
            self._rough.take(rows, axis=0) @ vector.astype(np.float32)
            >= floor - tolerance
        ]

    def _ascend(
        self, signatures: np.ndarray, depths: range = DEPTHS
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(depth, rows)` for each of `depths` that adds candidates, longest prefix first."""
        low = high = np.searchsorted(self._strings, signatures)
        depth = depths.stop
        while True:
            adjacent = self._strings.take([low - 1, high], mode="clip")
            depth = min(
                depth - 1, STRING_BITS - int((adjacent ^ signatures).min()).bit_length()
            )
            if depth not in depths:
                return
            suffix_bits = STRING_BITS - depth
            prefixes = signatures >> suffix_bits << suffix_bits
            bounds = np.searchsorted(
                self._strings, [prefixes, prefixes + (1 << suffix_bits)]
            )
            starts = np.append(bounds[0], high)
            ends = np.append(low, bounds[1])
            totals = np.cumsum(ends - starts)
            indices = np.repeat(ends - totals, ends - starts) + np.arange(totals[-1])
            yield depth, self._rows[indices]
            low, high = bounds


def _search_segments(
    indexed: DataFrame,
    segments: int,
    asked: DataFrame,
    depths: range,
    k: int,
    settings: ForestSettings,
) -> DataFrame:
    """Return the top matches per segment and query at the prefix lengths in `depths`."""
    blocks = _num_partitions(asked, settings)

    def replicate_and_group(
        df: DataFrame, num_partitions: int, num_replicas: int, cell_expr: str
    ):
        replicated = df.distinct().select(
            "*",
            pmod(xxhash64("vec_id", "embedding"), lit(num_partitions)).alias("own"),
            explode(sequence(lit(0), lit(num_replicas - 1).cast("long"))).alias(
                "other"
            ),
        )
        keyed = replicated.selectExpr(
            f"{cell_expr} AS cell", "size(embedding) AS length", *df.columns
        )
        return keyed.groupBy("cell", "length")

    def search(segment: pa.Table, block: pa.Table) -> pa.Table:
        matches = (
            _search_segment(segment, block, depths, k, settings)
            if len(segment) and len(block)
            else []
        )
        return pa.Table.from_struct_array(pa.array(matches, pa.struct(_MATCH)))

    return (
        replicate_and_group(indexed, segments, blocks, f"own * {blocks} + other")
        .cogroup(
            replicate_and_group(asked, blocks, segments, f"other * {blocks} + own")
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_n_per_group(
        deduplicated, "query_id", [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return typed.filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _num_partitions(df: DataFrame, settings: ForestSettings) -> int:
    num_rows, num_values = df.agg(
        count("*"), zeroifnull(F.sum(size("embedding")))
    ).first()
    return math.ceil(
        max(num_rows / settings.segment_rows, num_values / settings.segment_values, 1)
    )


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(rows), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` distinct ids and their scores, highest score first."""
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _search_segment(
    segment: pa.Table, block: pa.Table, depths: range, k: int, settings: ForestSettings
) -> Iterator[tuple[int, int, float]]:
    forest = PrefixForest(
        segment["vec_id"].to_numpy(), _unit_vectors(segment), settings
    )
    ids = block["vec_id"].to_pylist()
    vectors = _unit_vectors(block)
    signatures = forest.hash_strings(vectors).T
    floors = block["floor"].to_pylist()
    for query in map(Query, ids, vectors, signatures, floors):
        for vec_id, score in zip(*forest.nearest(query, depths, k), strict=True):
            yield query.id, vec_id, score
