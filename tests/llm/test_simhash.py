"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

from collections import Counter
from functools import cache
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_by_id,
    lower_words,
    generate_text,
    read_docs,
    make_texts_df,
    with_conflicting_columns,
)
from tillsift.llm import tasks
from tillsift.llm.components import connected_components
from tillsift.llm.queries import simhash_groups
from tillsift.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
    with_fingerprint,
)
from tillsift.operators.frames import create_small_dataframe


@cache
def plain_fingerprint(text: str | None, width: int = 3) -> int:
    words = lower_words(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    shingles = (" ".join(words[start : start + width]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (bits >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_roots(edges) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def reference_groups(docs) -> Counter:
    fingerprints = [plain_fingerprint(doc.text) for doc in docs]
    roots = reference_roots(close_pairs(fingerprints, 2))
    groups = [roots.get(fingerprint, fingerprint) for fingerprint in fingerprints]
    doc_groups = [
        (doc.doc_id, group)
        for doc, group in zip(docs, groups)
        if doc.doc_id is not None
    ]
    min_doc_ids = {group: doc_id for doc_id, group in sorted(doc_groups, reverse=True)}
    return Counter(
        (doc.doc_id, fingerprint, min_doc_ids.get(group), groups.count(group))
        for doc, fingerprint, group in zip(docs, fingerprints, groups)
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_fingerprints_match_reference_across_shingle_widths(spark, width):
    texts = ["", "A", "a  B", "a b c d e", generate_text(1, 40)]
    actual = collect_by_id(
        with_fingerprint(make_texts_df(spark, *texts), width), "fingerprint"
    )
    assert [actual[n] % 2**64 for n in sorted(actual)] == [
        plain_fingerprint(t, width) for t in texts
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_links_match_brute_force_components(spark, distance):
    rng = Random(2)
    bits = [0, 1, 7, 8, 20, 31, 32, 33, 40, 47, 55, 61, 62, 63]
    unsigned = {sum(rng.getrandbits(1) << bit for bit in bits) for _ in range(90)}
    fingerprints = np.array(list(unsigned), np.uint64).view(np.int64).tolist()
    df = create_small_dataframe(spark, zip(fingerprints), "fingerprint long")
    edges = fingerprint_links(df, distance).collect()
    expected = close_pairs(fingerprints, distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, expected))
    assert reference_roots(edges) == reference_roots(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [*pairwise(rng.sample(range(-100, 100), 200)), (7000, 7000)]
    edges += [(999, leaf) for leaf in range(500, 900)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(reference_roots(edges).items())


def test_groups_only_near_duplicates(spark):
    text = generate_text(1, 5000)
    docs = make_texts_df(
        spark, generate_text(2, 5000), f"{text} more", text.upper(), text
    )
    assert collect_by_id(near_duplicate_groups(docs), "component_id") == {
        0: 0,
        1: 1,
        2: 1,
        3: 1,
    }


def test_edge_case_rows(odd_docs):
    groups = near_duplicate_groups(
        with_conflicting_columns(odd_docs, "fingerprint", "component_id")
    ).collect()
    actual = Counter(
        (doc_id, signed % 2**64, *rest) for doc_id, signed, *rest in groups
    )
    assert actual == reference_groups(EDGE_CASE_DOCS)


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1], ids=["broadcast", "shuffled"])
def test_keeps_one_row_per_group(odd_docs, settings, monkeypatch, broadcast_bytes):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tasks, "_BROADCAST_BYTES", broadcast_bytes)
    docs = with_conflicting_columns(odd_docs, "fingerprint", "stays")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [1, 4, 5, 6, 7, 8, 9, 9, None, None, -(2**63), 2**63 - 1]
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter(expected)


def test_empty_table(no_docs):
    assert (
        near_duplicate_groups(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )


def test_query_matches_brute_force_reference(spark, larger_sample):
    expected = reference_groups(read_docs(larger_sample))
    actual = sorted(simhash_groups(spark, larger_sample).collect())
    assert actual == [
        (doc_id, f"{bits:016x}", *rest) for doc_id, bits, *rest in sorted(expected)
    ]
