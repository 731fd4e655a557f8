"""End-to-end and per-stage pipeline tests. Low-quality texts and email addresses are synthetic."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    Doc,
    collect_by_id,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tillsift.llm.tokenizing import DEFAULT_TOKENIZER

STAGES = dict(corpus_pipeline.STAGES)


def test_packed_tokens_reflect_all_stages(spark, tmp_path):
    clean_docs = [Doc(n, generate_text(n, 80), source="ab"[n % 2]) for n in range(40)]
    pii_doc = Doc(40, f"{generate_text(40, 79)} ann@example.org", source="a")
    other_docs = [
        Doc(41, generate_text(41, 80), source="b"),
        Doc(42, clean_docs[0].text),
        Doc(43, "Too short."),
    ]
    uppercase_doc = Doc(44, generate_text(44, 80).upper())
    docs = make_docs_df(spark, [*clean_docs, pii_doc, *other_docs, uppercase_doc])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    text_counts = Counter(
        tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist()) for row in pieces
    )
    expected_docs = [
        *clean_docs,
        pii_doc._replace(text=f"{generate_text(40, 79)} [EMAIL]"),
        other_docs[0],
    ]
    assert text_counts == {
        doc.text: 2 if doc.source == "a" else 1 for doc in expected_docs
    }


def test_pii_stage_updates_n_chars_only_for_redacted_text(spark):
    docs = make_docs_df(
        spark, [Doc(1, "ann@example.org", n_chars=15), Doc(2, "plain", n_chars=None)]
    )
    assert collect_by_id(STAGES["pii"](spark, docs, ""), "n_chars") == {
        1: len("[EMAIL]"),
        2: None,
    }


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, odd_docs, name):
    docs = with_conflicting_columns(
        odd_docs, "kept", "fingerprint", "size", "copies", "target", "length"
    )
    result_df = STAGES[name](spark, docs, "")
    rows = set(result_df.collect())
    assert rows
    if name != "best_fit_packing":
        assert result_df.dtypes == docs.dtypes and rows <= set(docs.collect())


def test_empty_input_produces_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
