"""Mix overlapping sources to target sizes using minimum-cost flow.

A document may belong to several sources, but each copy counts toward only one source's quota.
Documents are pooled by membership pattern, a flow solver allocates tokens from pools to sources
with minimal repetition, and documents are sampled from each pool in seeded hash order.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsift.llm.components import connected_components
from tillsift.llm.flow import route_tokens
from tillsift.llm.tasks import fits_broadcast, ship_library, with_text_results
from tillsift.llm.texts import split_words, make_struct_array
from tillsift.operators.frames import get_unused_column_name
from tillsift.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    add_running_totals,
)
from tillsift.operators.skew import NULL_HASH, find_hot_key_hashes, salted_join
from tillsift.session import get_shuffle_partitions
from tillsift.sources.scratch import snapshot

_PRICE_STEPS_PER_EPOCH = 16


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of words in `text` split on ASCII whitespace (0 if null)."""
    return with_text_results(
        docs,
        lambda texts: make_struct_array(size=split_words(texts).counts),
        "size long",
    )


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `weight` by assigning `weights` round-robin.

    Expects one row per `source`. Sources are ordered by code point, nulls last.
    """
    keyed = sources.select(
        "*", struct(isnull("source"), "source").alias("_order"), lit(1).alias("_one")
    )
    ranked = add_running_totals(
        assign_range_blocks(keyed, ["_order"]), "_order", ["_one"]
    )
    weight_index = ((col("running__one") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_index]
    return ranked.select(*sources.drop("weight").columns, weight.alias("weight"))


def with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add `target`, given one row per source with `source_size` and `weight`.

    A budget of `budget_ratio` times the total size is split by weight. Each source is capped at
    `max_epochs` times its size, and the excess is redistributed until no source exceeds its cap.
    """
    sources = snapshot(sources)
    cap = max_epochs * zeroifnull("source_size")
    weight = zeroifnull("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= scale * weight
        total_size, num_capped, capped_total, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, scale * weight).cast("double")
            )
        scale = (budget_ratio * total_size - capped_total) / uncapped_weight
        prev_num_capped = num_capped


def mix_sources(
    docs: DataFrame, targets: DataFrame, max_epochs: int = 2, seed: int = 0
) -> DataFrame:
    """Add `copies` (times each row is sampled) and `credits` (the source each copy counts toward).

    `docs` has `doc_id`, `size` and a `sources` array, where null is treated as a regular source.
    `targets` has one row per `source` with its `target`. Documents are sampled whole and at most
    `max_epochs` times, so a source may miss its target by up to one document per contributing
    pattern, and by more only if it has too little data.

    Rows with a null or zero size, or with no source that has a target, are not sampled. Rows with
    the same id, size and sources get the same number of copies. The result is deterministic for a
    given `seed` and set of rows.
    """
    membership = array_sort(array_distinct("sources"))
    units = _build_sampling_units(docs, membership, seed)
    return _apply_sampling_plan(
        docs, membership, units, _build_sampling_plan(units, targets, max_epochs), seed
    )


def mix_by_source(
    docs: DataFrame,
    weights: Sequence[float],
    budget_ratio: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Mix documents with a `size` and a single `source`, assigning source `weights` round-robin.

    Adds `source_size`, `target`, `credits`, `copies` and `taken` (size times copies). Null is
    treated as a separate source. Otherwise behaves like `mix_sources`.
    """
    membership = array("source")
    units = _build_sampling_units(docs, membership, seed)
    by_source = units.groupBy(col("pattern")[0].alias("source"))
    sizes = by_source.agg(F.sum("size").alias("source_size"))
    targets = with_targets(
        with_cycled_weights(sizes, weights), budget_ratio, max_epochs
    )
    source_stats = targets.select(membership.alias("pattern"), "source_size", "target")
    plan = source_stats.join(
        _build_sampling_plan(units, targets, max_epochs), "pattern", "left"
    )
    mixed = _apply_sampling_plan(docs, membership, units, plan, seed)
    return mixed.withColumn("taken", zeroifnull("size") * col("copies"))


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode to one row per sampled copy, dropping `copies` and `credits`."""
    temp_col = get_unused_column_name(mixed, "_use")
    return mixed.withColumn(temp_col, explode("credits")).drop(
        temp_col, "copies", "credits"
    )


def route_pools(pools: DataFrame, targets: DataFrame, max_epochs: int) -> DataFrame:
    """Compute the `tokens` allocated from each `pattern` (of size `pool`) to each `source`.

    Sources that share no documents, directly or transitively, are independent. Each connected
    component is therefore solved in its own task, which receives only that component's patterns.
    """
    spark = pools.sparkSession
    members = pools.select("pattern", explode("pattern").alias("source"))
    roots = connected_components(
        members.selectExpr("xxhash64(pattern[0]) AS first", "xxhash64(source) AS other")
    )

    def group_by_component(df: DataFrame, source: str):
        joined = df.withColumn("node", expr(f"xxhash64({source})")).join(
            roots, "node", "left"
        )
        return joined.select(
            *df.columns, coalesce("root", "node").alias("part")
        ).groupBy("part")

    steps = (
        np.arange(1, max_epochs * _PRICE_STEPS_PER_EPOCH + 1) / _PRICE_STEPS_PER_EPOCH
    )
    schema = StructType.fromDDL(
        "pattern array<string>, pool long, source string, tokens long"
    )
    arrow_schema = to_arrow_schema(schema)

    def solve_component(patterns: pa.Table, sources: pa.Table) -> pa.Table:
        rows = sorted(patterns.to_pylist(), key=lambda row: repr(row["pattern"]))
        sizes = {tuple(row["pattern"]): row["pool"] for row in rows}
        quotas = {source: 0 for pattern in sizes for source in pattern}
        quotas |= {row["source"]: round(row["target"]) for row in sources.to_pylist()}
        allocations = [
            {
                "pattern": pattern,
                "pool": sizes[pattern],
                "source": source,
                "tokens": tokens,
            }
            for (pattern, source), tokens in route_tokens(sizes, quotas, steps).items()
        ]
        return pa.Table.from_pylist(allocations, arrow_schema)

    ship_library(spark)
    quotas = targets.select("source", "target").where("target > 0")
    cogrouped = group_by_component(pools, "pattern[0]").cogroup(
        group_by_component(quotas, "source")
    )
    return cogrouped.applyInArrow(solve_component, schema)


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", col("size").cast("long"))


def _build_sampling_units(docs: DataFrame, membership: Column, seed: int) -> DataFrame:
    """Sum `size` by `pattern` and `draw`, the seeded hash that defines the sampling order."""
    grouped = docs.groupBy(
        membership.alias("pattern"), _sampling_hash(seed).alias("draw")
    )
    units = grouped.agg(F.sum(greatest("size", lit(0))).alias("size"))
    return snapshot(units.where("size(pattern) > 0"))


def _build_sampling_plan(
    units: DataFrame, targets: DataFrame, max_epochs: int
) -> DataFrame:
    """Compute each pattern's allocation cutoffs (`stops`) over repeated passes of its documents.

    An allocation ends in `epoch` after the document with hash `last_draw`, which brings it closest
    to its token count. The hash range is split into blocks so large pools are scanned in parallel.
    """
    units = units.where("size > 0")
    pools = snapshot(units.groupBy("pattern").agg(F.sum("size").alias("pool")))
    allocations = route_pools(pools, targets, max_epochs)
    window = Window.partitionBy("pattern").orderBy("source")
    end_offsets = snapshot(allocations.withColumn("end", F.sum("tokens").over(window)))
    block_bits = math.ceil(math.log2(4 * get_shuffle_partitions(units.sparkSession)))
    blocks = units.withColumn(BLOCK_COLUMN, shiftright("draw", 64 - block_bits))
    running_totals = add_running_totals(blocks, "draw", ["size"], by=["pattern"])
    midpoint_before_end = expr("2 * running_size - size < 2 * (end % pool)")
    cutoffs = (
        _join_by_pattern(running_totals, end_offsets, "pattern", "inner", units, "draw")
        .groupBy("pattern", "end", expr("int(end div pool) AS epoch"), "source")
        .agg(F.max(when(midpoint_before_end, col("draw"))).alias("last_draw"))
    )
    stops = collect_list(struct("end", "epoch", "last_draw", "source"))
    return cutoffs.groupBy("pattern").agg(sort_array(stops).alias("stops"))


def _join_by_pattern(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str,
    units: DataFrame,
    salt_by: str,
) -> DataFrame:
    """Join to a materialized `lookup`: broadcast it if small, else salt the hot keys in `units`."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), join_key, how)
    hot_hashes = find_hot_key_hashes(
        units.groupBy("pattern").count(), "pattern", "count"
    )
    # Salt null keys too: rows with no source are absent from `units` but would still cause skew.
    return salted_join(
        df, lookup, join_key, how, [*hot_hashes, NULL_HASH], deal_by=[salt_by]
    )


def _apply_sampling_plan(
    docs: DataFrame, membership: Column, units: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Derive `credits` and `copies` from each pattern's cutoffs and add the plan's other columns."""
    pattern_col = get_unused_column_name(docs, "_pattern")
    stops_col = get_unused_column_name(docs, "_stops")
    plan = snapshot(
        plan.withColumnsRenamed({"pattern": pattern_col, "stops": stops_col})
    )

    def add_credits(acc: Column, stop: Column) -> Column:
        total_copies = stop["epoch"] + when(
            _sampling_hash(seed) <= stop["last_draw"], 1
        ).otherwise(0)
        return concat(acc, array_repeat(stop["source"], total_copies - size(acc)))

    empty = array().cast("array<string>")
    credits = coalesce(
        when(col("size") > 0, aggregate(stops_col, empty, add_credits)), empty
    )
    keyed = docs.drop(*plan.columns).withColumn(pattern_col, membership)
    joined = _join_by_pattern(keyed, plan, pattern_col, "left", units, "doc_id")
    with_credits = joined.withColumn("credits", credits).drop(pattern_col, stops_col)
    return with_credits.withColumn("copies", size("credits"))
