"""Best-fit vector bin packing of token pieces into training sequences.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths when attention stays within each document. Pieces are hash-partitioned into shards
of bounded size, each a representative sample of lengths, and every shard is packed longest first.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    zeroifnull,
)

from tillsift.llm.tasks import materialize_with_row_id, ship_library


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacities and the heuristic for choosing among feasible sequences.

    `attention` defaults to the cost of one full-length document. Capacities are normalized to 1
    and weighted by `weights`. The `norm` rule minimizes the norm of the residual capacity, and
    `dot` maximizes the dot product of the residual and the piece's demand.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if self.vector.min() < 1 or self.rule not in ("norm", "dot"):
            raise ValueError(
                f"capacities must be positive and the rule norm or dot: {self}"
            )

    @property
    def vector(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits an empty sequence."""
        return min(self.tokens, math.isqrt(self.vector[2]))


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Pack pieces into sequences, adding `sequence_id` and a contiguous, zero-based `offset`.

    Only `length` is read; other columns pass through. Every row, including duplicates, is placed
    exactly once, and a null length counts as zero. Ties between pieces are broken pseudo-randomly,
    and ties between sequences go to the oldest. Raises `ValueError` if a piece is too long to fit.
    """
    payload = struct("*").alias("piece")
    sized = pieces.drop("sequence_id", "offset").select(
        payload, zeroifnull("length").alias("size")
    )
    materialized = materialize_with_row_id(sized, "row")
    is_short = col("size") < config.tokens
    num_short, max_length = materialized.agg(count_if(is_short), F.max("size")).first()
    if (max_length or 0) > config.longest_piece:
        raise ValueError(
            f"a piece has {max_length} tokens, but only {config.longest_piece} fit"
        )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.take(
            np.random.default_rng(0).permutation(np.argsort(rows["row"].to_numpy()))
        )
        first_piece, offset = best_fit(rows["size"].to_numpy(), config)
        sequence_id = rows["row"].take(first_piece)
        return pa.table(
            {"piece": rows["piece"], "sequence_id": sequence_id, "offset": offset}
        )

    ship_library(pieces.sparkSession)
    full_length = materialized.filter(~is_short).selectExpr(
        "piece", "row AS sequence_id", "0L AS offset"
    )
    num_shards = max(1, math.ceil(num_short / shard_pieces))
    sharded = materialized.filter(is_short).withColumn(
        "shard", pmod(F.hash("row"), lit(num_shards))
    )
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    packed = full_length.union(by_shard.applyInArrow(pack_shard, full_length.schema))
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one shard using best-fit decreasing.

    Returns, for each piece, the index of the first piece in its sequence and its token offset.
    """
    lengths = lengths.astype(np.int64)
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    scale = np.array(config.weights) / config.vector.astype(float) ** 2
    residuals = np.tile(config.vector[:, None], len(lengths))
    sequence_heads: list[int] = []
    first_piece = np.empty_like(lengths)
    offset = np.empty_like(lengths)
    for piece in np.argsort(-lengths, kind="stable"):
        demand = demands[piece]
        candidates = np.flatnonzero(residuals[0, : len(sequence_heads)] >= demand[0])
        slack = residuals.take(candidates, axis=1) - demand[:, None]
        fits = (slack[1] >= 0) & (slack[2] >= 0)
        if fits.any():
            slack = slack.astype(float)
            cost = (
                scale @ slack**2 if config.rule == "norm" else -(scale * demand) @ slack
            )
            sequence = candidates[np.argmin(np.where(fits, cost, np.inf))]
        else:
            sequence = len(sequence_heads)
            sequence_heads.append(piece)
        first_piece[piece], offset[piece] = (
            sequence_heads[sequence],
            config.tokens - residuals[0, sequence],
        )
        residuals[:, sequence] -= demand
    return first_piece, offset
