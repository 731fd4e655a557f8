"""Tests for tokenization and packing: round trips, capacity limits and best-fit placement."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    read_docs,
    make_texts_df,
    with_conflicting_columns,
)
from tillsift.llm import tokenizing
from tillsift.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from tillsift.llm.queries import packed_pieces
from tillsift.llm.tokenizing import DEFAULT_TOKENIZER, Encoder, token_pieces

FRAGMENTS = [*" \n\t\r,.'asZ1!\xe9\xa0\x85 　“\x1c\U0001f600", "  ", "<|endoftext|>"]


def load(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(docs, max_length: int):
    """Yield (doc_id, piece index, start, length, token bytes) for each expected piece."""
    tokenizer = load()
    for doc in docs:
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -max_length))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc.doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(rows, config: PackingConfig) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert all(
            [sum(lengths), len(lengths), sum(n * n for n in lengths)] <= config.vector
        )
    return len(sequences)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 3000)
    tokenizer = load(name)
    encoder = Encoder(load(name))

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def check(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected

    check()


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_matches_reference(rule):
    config = PackingConfig(
        tokens=64, documents=4, attention=2048, rule=rule, weights=(1, 0.5, 0.25)
    )
    lengths = np.random.default_rng(1).integers(1, 45, 200)
    sequences: list[list[int]] = []

    def utilization(members: list[int]) -> np.ndarray:
        member_lengths = lengths[members]
        return [
            member_lengths.sum(),
            len(member_lengths),
            (member_lengths**2).sum(),
        ] / config.vector

    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        costs = {
            index: (
                (1 - utilization([*members, piece])) ** 2 @ config.weights
                if rule == "norm"
                else -((1 - utilization(members)) * utilization([piece]))
                @ config.weights
            )
            for index, members in enumerate(sequences)
            if max(utilization([*members, piece])) <= 1
        }
        if costs:
            sequences[min(costs, key=costs.get)].append(piece)
        else:
            sequences.append([piece])
    expected = {piece: members[0] for members in sequences for piece in members}
    assert dict(enumerate(best_fit(lengths, config)[0])) == expected


def test_sharded_packing_respects_capacities_and_is_near_optimal(spark):
    config = PackingConfig(tokens=100, documents=5, attention=4900)
    pieces = spark.range(3000).selectExpr("1 + pmod(hash(id), 70) AS length")
    rows = pack_pieces(pieces, config, shard_pieces=500).collect()
    lengths = np.array([row.length for row in rows])
    lower_bound = max([lengths.sum(), len(lengths), (lengths**2).sum()] / config.vector)
    assert (
        len(rows) == 3000
        and validate_and_count_sequences(rows, config) <= 1.15 * lower_bound
    )


def test_splits_only_documents_over_max_length(spark):
    pieces = token_pieces(
        make_texts_df(spark, *(" a" * n for n in (3, 4, 7))), 4, end_id=2
    )
    expected = [(0, 0, 0, 4), (1, 0, 0, 1), (1, 1, 1, 4), (2, 0, 0, 4), (2, 1, 4, 4)]
    assert sorted(pieces.drop("ids").collect()) == expected


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="only 10 fit"):
        pack_pieces(
            spark.range(12).toDF("length"), PackingConfig(tokens=20, attention=110)
        )


def test_edge_case_rows_round_trip_through_packing(odd_docs):
    pieces = token_pieces(
        with_conflicting_columns(odd_docs, "length", "ids"), 1024, end_id=2
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces, "offset", "sequence_id"))
    rows = packed_df.collect()
    validate_and_count_sequences(rows, PackingConfig())
    ids = dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
    actual = [
        (*row[:4], ids[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in rows
    ]
    assert Counter(actual) == Counter(reference_pieces(EDGE_CASE_DOCS, 1024))


def test_empty_table(no_docs):
    assert pack_pieces(token_pieces(no_docs, 1024, end_id=2)).count() == 0


def test_query_packs_all_tokens_near_optimally(spark, larger_sample):
    rows = packed_pieces(spark, larger_sample).collect()
    pieces = reference_pieces(read_docs(larger_sample), 1024)
    assert sorted(row[:5] for row in rows) == [
        (*p[:4], zlib.crc32(p[4])) for p in sorted(pieces)
    ]
    assert (
        validate_and_count_sequences(rows, PackingConfig())
        <= 1.01 * sum(row.length for row in rows) / 1024
    )
