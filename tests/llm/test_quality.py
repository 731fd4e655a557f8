"""Test quality rules against reference metrics. The low-quality texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from corpus_pipeline import keep_good_quality
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    collect_by_id,
    make_docs_df,
    generate_text,
    read_docs,
    make_texts_df,
    with_conflicting_columns,
    split_words,
)
from tillsift.llm.quality import fit_language_profiles, jensen_shannon, evaluate_quality
from tillsift.llm.queries import quality_results

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
CLEAN_TEXTS = [generate_text(seed, 30 + 3 * seed) for seed in range(100)]


def plain_measures(doc: Doc) -> tuple:
    text = doc.text or ""
    words = split_words(doc.text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    return (
        doc.doc_id,
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def assert_metrics(quality_df, docs) -> None:
    assert Counter(map(tuple, quality_df.select(BASE_COLUMNS).collect())) == Counter(
        map(plain_measures, docs)
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(make_texts_df(spark, *CLEAN_TEXTS))


def test_jensen_shannon_matches_definition():
    p = np.array([0.5, 0.5, 0])
    q = np.array([0.1, 0.2, 0.7])
    terms = [a * math.log2(2 * a / (a + b)) for a, b in [*zip(p, q), *zip(q, p)] if a]
    assert jensen_shannon(p, q) == pytest.approx(math.sqrt(sum(terms) / 2))
    assert list(jensen_shannon(np.eye(2), np.array([1.0, 0]))) == [0, 1]


def test_language_profile_counts_every_word(references):
    counts = Counter(re.findall("[a-z]+", " ".join(CLEAN_TEXTS).lower()))
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:63]
    (profile,) = references
    assert profile.words.to_pylist() == top_words
    assert (
        profile.word_shares[1]
        == (counts[top_words[1]] + counts[top_words[2]]) / counts.total()
    )


def test_rejects_low_quality_texts_that_pass_base_rules(spark, references):
    text = generate_text(500, 300)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(word for word in text.split() if len(word) > 5),
        " ".join(f"{word} {n * 7919}" for n, word in enumerate(text.split())),
    ]
    quality_pdf = evaluate_quality(
        make_texts_df(spark, *low_quality_texts, *CLEAN_TEXTS), references
    ).toPandas()
    assert not quality_pdf.base_failed.any()
    assert set(quality_pdf.doc_id[~quality_pdf.kept]) == set(
        range(len(low_quality_texts))
    )


def test_skips_distance_checks_for_short_texts(spark, references):
    letters = " ".join("ABCDEFGHIJKLMNOPQRS-")
    (row,) = evaluate_quality(make_texts_df(spark, letters), references).collect()
    assert (row.char_distance, row.word_distance, row.kept) == (None, None, True)


def test_repeated_ngram_and_duplicate_line_boundary_cases(spark):
    ngram = "a b c d e f g h"
    texts = [
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        ngram,
        "l\nl\r\nl\n \n \n\nl",
        "l",
    ]
    texts += [f"{ngram} i {ngram} i " + " ".join(map(str, range(n))) for n in (41, 42)]
    docs = [Doc(*pair) for pair in enumerate(texts)]
    assert_metrics(evaluate_quality(make_docs_df(spark, docs).coalesce(1), []), docs)


def test_edge_case_rows(odd_docs):
    docs = with_conflicting_columns(odd_docs, "kept", "n_words")
    quality_df = evaluate_quality(docs, fit_language_profiles(docs))
    assert_metrics(quality_df, EDGE_CASE_DOCS)
    assert quality_df.where("kept = base_failed").count() == 0


def test_falls_back_to_null_language_profile(spark):
    docs = make_docs_df(
        spark, [Doc(n, text, None) for n, text in enumerate(CLEAN_TEXTS)]
    )
    profiles = fit_language_profiles(docs)
    assert [profile.lang for profile in profiles] == [None]
    assert all(collect_by_id(evaluate_quality(docs, profiles), "kept").values())


def test_keeps_clean_texts_in_rare_languages(spark):
    def make_doc(seed: int, lang: str, first_codepoint: int) -> Doc:
        # Simulate other languages by mapping the generated text to different alphabets.
        char_map = dict(
            zip(b"kalominuperstvz", range(first_codepoint, first_codepoint + 15))
        )
        return Doc(seed, generate_text(seed, 200).lower().translate(char_map), lang)

    common_docs = [Doc(n, generate_text(n, 2000)) for n in range(700)]
    rare_docs = [make_doc(n, "aa", 0x430) for n in range(1000, 1006)]
    uppercase_doc = Doc(2000, rare_docs[0].text.upper()[:600], "aa")
    unprofiled_doc = make_doc(3000, "bb", 0x3B1)
    short_doc = Doc(3001, "too short", "bb")
    docs = make_docs_df(
        spark, [*common_docs, *rare_docs, uppercase_doc, unprofiled_doc, short_doc]
    )
    quality_df = evaluate_quality(
        docs.where("lang != 'en'"), fit_language_profiles(docs)
    )
    assert {
        row.doc_id: (row.reference_lang, row.kept) for row in quality_df.collect()
    } == {
        **{doc.doc_id: ("aa", True) for doc in rare_docs},
        uppercase_doc.doc_id: ("aa", False),
        unprofiled_doc.doc_id: (None, True),
        short_doc.doc_id: (None, False),
    }
    actual = collect_by_id(keep_good_quality(spark, docs, ""), "lang")
    assert actual == {
        doc.doc_id: doc.lang for doc in [*common_docs, *rare_docs, unprofiled_doc]
    }


def test_empty_table(no_docs):
    assert fit_language_profiles(no_docs) == []
    assert evaluate_quality(no_docs, []).count() == 0


def test_query_agrees_with_labels(spark, larger_sample):
    quality_df = quality_results(spark, larger_sample)
    assert_metrics(quality_df, read_docs(larger_sample))
    labels = pd.read_parquet(f"{larger_sample}/labels.parquet")
    keep_rates = (
        quality_df.where("NOT base_failed")
        .toPandas()
        .merge(labels)
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1
