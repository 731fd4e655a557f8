"""Tests for source mixing: token targets, min-cost flow vs. brute force, and document sampling."""

from collections import Counter
from itertools import cycle, product
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_by_id,
    read_docs,
    with_conflicting_columns,
    split_words,
)
from tillsift.llm import tasks
from tillsift.llm.flow import route_tokens
from tillsift.llm.mixing import (
    mix_by_source,
    mix_sources,
    explode_copies,
    with_word_count,
)
from tillsift.llm.queries import source_mix
from tillsift.operators.frames import create_small_dataframe


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle((5, 2, 1)))), {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_valid_mix(rows, docs) -> None:
    expected = Counter(
        (doc.doc_id, doc.source, len(split_words(doc.text))) for doc in docs
    )
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == expected
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 1
        )


@pytest.mark.parametrize("seed", range(25))
def test_routing_finds_max_flow_at_min_convex_cost(seed):
    rng = Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {pattern: rng.randint(1, 2) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flows(flows: dict) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), tokens in flows.items():
            outflow[pattern] += tokens
            inflow[source] += tokens
        if any(outflow[p] > 2 * sizes[p] for p in outflow) or not inflow <= Counter(
            quotas
        ):
            return -1, 0
        return outflow.total(), -sum(
            (1 + n // sizes[p]) ** 2 for p in outflow for n in range(outflow[p])
        )

    candidates = product(*(range(quotas[source] + 1) for _, source in arcs))
    best_score = max(
        score_flows(dict(zip(arcs, candidate))) for candidate in candidates
    )
    assert score_flows(route_tokens(sizes, quotas, [1, 2])) == best_score


@pytest.fixture
def overlapping(spark):
    """Return documents and targets: three patterns of 1,000 tokens each, plus ineligible rows."""
    patterns = [["news"], ["law", "news", "law"], [None], [], None, ["unwanted"]]
    rows = [(n, 10, patterns[n % 6]) for n in range(600)] + [(600, None, ["news"])]
    targets = [("law", 1200.0), ("news", 500.0), (None, 9000.0), ("absent", 10.0)]
    return (
        create_small_dataframe(
            spark, rows, "doc_id long, size long, sources array<string>"
        ),
        create_small_dataframe(spark, targets, "source string, target double"),
    )


def test_assigns_shared_documents_to_source_without_alternatives(overlapping):
    mixed_df = mix_sources(*overlapping)
    credit_counts = Counter(
        (row.doc_id % 6, source) for row in mixed_df.collect() for source in row.credits
    )
    assert credit_counts == {(0, "news"): 50, (1, "law"): 120, (2, None): 200}
    assert explode_copies(mixed_df).count() == credit_counts.total()


def test_splits_pattern_across_sources_without_duplicates(spark, overlapping):
    targets = create_small_dataframe(
        spark, [("law", 300.0), ("news", 1700.0)], "source string, target double"
    )
    rows = mix_sources(overlapping[0], targets).collect()
    assert Counter(source for row in rows for source in row.credits) == {
        "law": 30,
        "news": 170,
    }
    assert max(row.copies for row in rows) == 1


def test_sampling_depends_on_seed_not_query_plan(overlapping, settings, monkeypatch):
    docs, targets = overlapping
    baseline = collect_by_id(mix_sources(docs, targets), "copies")
    assert baseline != collect_by_id(mix_sources(docs, targets, seed=1), "copies")
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    monkeypatch.setattr(tasks, "_BROADCAST_BYTES", -1)
    assert baseline == collect_by_id(
        mix_sources(docs.repartition(5), targets), "copies"
    )


def test_edge_case_rows(odd_docs):
    docs = with_word_count(
        with_conflicting_columns(
            odd_docs, "size", "target", "taken", "copies", "sources"
        )
    )
    mixed_df = mix_by_source(docs, (5, 2, 1), 1.5, 2)
    rows = mixed_df.drop("text").collect()
    assert_valid_mix(rows, EDGE_CASE_DOCS)
    assert {(row["_pattern"], row.pattern, row.sources) for row in rows} == {
        ("clash",) * 3
    }


def test_empty_table(no_docs):
    assert mix_by_source(with_word_count(no_docs), (5, 2, 1), 1.5, 2).count() == 0


def test_query_meets_targets_within_tolerance(spark, larger_sample):
    assert_valid_mix(
        source_mix(spark, larger_sample).collect(), read_docs(larger_sample)
    )
