"""Tests for language identification on held-out texts, using synthetic languages."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    collect_by_id,
    make_docs_df,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tillsift.llm import language
from tillsift.llm.language import fit_languages, identify_languages
from tillsift.llm.queries import predicted_languages

LETTERS = "kalominuperstvz"

# The last language is written in two scripts.
SPELLINGS = [
    ("aa", LETTERS),
    ("bb", LETTERS[::-1]),
    ("cc", "".join(map(chr, range(0x430, 0x43F)))),
    ("cc", "".join(map(chr, range(0x3B1, 0x3C0)))),
]


def written(seed: int, num_words: int) -> Doc:
    lang, alphabet = SPELLINGS[seed % len(SPELLINGS)]
    return Doc(
        seed,
        generate_text(seed, num_words)
        .lower()
        .translate(str.maketrans(LETTERS, alphabet)),
        lang,
    )


@pytest.fixture(scope="module")
def training(spark):
    return make_docs_df(spark, [written(seed, 60) for seed in range(120)])


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training, sample_per_lang=20)


def test_tf_idf_vectors_match_reference_ngram_counts():
    texts = ["Abc, abc d\xc9!", "12", "", "b 中文 ab"]
    vectors = language._tf_idf(
        pa.array(texts), np.full(language._BUCKETS, 2, np.float32)
    )
    for text, values in zip(
        texts, np.split(vectors.values, vectors.bounds[1:-1]), strict=True
    ):
        words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in (1, 2, 3)
            for i in range(len(w) - n + 1)
        ]
        weights = 1 + np.log(
            [count for ngram, count in Counter(ngrams).items() if ngram != " "]
        )
        np.testing.assert_allclose(
            sorted(values), sorted(weights / np.linalg.norm(weights)), 1e-6
        )


def test_identifies_language_of_unseen_texts_in_either_script(spark, model):
    docs = [written(seed, 8) for seed in range(200, 300)]
    predicted = collect_by_id(
        identify_languages(make_docs_df(spark, docs), model), "lang_pred"
    )
    assert predicted == {doc.doc_id: doc.lang for doc in docs}
    assert model.langs.count("cc") > 1


def test_unknown_language_is_rejected(spark, model):
    hebrew_text = (
        generate_text(1, 40)
        .lower()
        .translate(dict(zip(LETTERS.encode(), range(0x5D0, 0x5DF))))
    )
    (row,) = identify_languages(make_texts_df(spark, hebrew_text), model).collect()
    assert row.rejected and row.lang_pred == "und" and row.nearest_lang in model.langs


def test_model_is_independent_of_partitioning(training, model):
    repartitioned_model = fit_languages(training.repartition(5), sample_per_lang=20)
    np.testing.assert_allclose(
        repartitioned_model.centroids, model.centroids, atol=1e-6
    )


def test_supports_hundreds_of_languages(spark):
    docs = [
        Doc(n, "".join(chr(0x4E00 + 5 * n + k) for k in range(5)), f"l{n}")
        for n in range(300)
    ]
    docs_df = make_docs_df(spark, docs)
    predicted = collect_by_id(
        identify_languages(docs_df, fit_languages(docs_df)), "lang_pred"
    )
    assert predicted == {doc.doc_id: doc.lang for doc in docs}


def test_edge_case_rows(odd_docs):
    docs = with_conflicting_columns(odd_docs, "score", "lang_pred", "buckets")
    rows = identify_languages(docs, fit_languages(docs)).collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.nearest_lang == ("en" if has_letter else "und")
        assert 0 < row.score <= 1 if has_letter else row.score == 0


def test_empty_table(spark, no_docs):
    model = fit_languages(no_docs)
    assert identify_languages(no_docs, model).count() == 0
    assert collect_by_id(
        identify_languages(make_texts_df(spark, "any"), model), "lang_pred"
    ) == {0: "und"}


def test_query_is_accurate_on_the_held_out_fold(spark, larger_sample):
    docs = pd.read_parquet(f"{larger_sample}/documents.parquet")
    held_out = (
        predicted_languages(spark, larger_sample)
        .where("held_out")
        .toPandas()
        .merge(docs)
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
