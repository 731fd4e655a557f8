"""Test the suffix tree model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    lower_words,
    read_docs,
    make_texts_df,
    with_conflicting_columns,
)
from tillsift.llm import suffix_tree, tasks
from tillsift.llm.queries import suffix_tree_scores
from tillsift.llm.suffix_tree import END, fit_suffix_tree, score_texts
from tillsift.llm.texts import hash_strings

DEPTH = 4


class ReferenceSuffixTree:
    """Naive reference model that counts every context and evaluates each one token by token."""

    def __init__(self, texts, min_count: int = 20):
        self.counts = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.events(text):
                for context in contexts:
                    self.counts[context][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.counts.items()}
        )
        frequent = [c for c, n in self.totals.items() if c and n >= min_count]
        candidates = {context: self.divergence(context) for context in frequent}
        selected = [
            context
            for context, (divergence, _) in candidates.items()
            if divergence >= 0.01
        ]
        self.trusts = {
            c[start:]: candidates[c[start:]][1]
            for c in selected
            for start in range(len(c))
        }

    @staticmethod
    def events(text):
        tokens = [END, *lower_words(text), END]
        for i in range(1, len(tokens)):
            yield [tuple(tokens[i - d : i]) for d in range(min(i, DEPTH) + 1)], tokens[
                i
            ]

    def divergence(self, context) -> tuple[float, float]:
        def leave_one_out_prob(state, token) -> float:
            return (self.counts[state][token] - 1) / (self.totals[state] - 1)

        ratios = [
            (
                n,
                (
                    leave_one_out_prob(context, token)
                    / leave_one_out_prob(context[1:], token)
                    if n > 1
                    else 0
                ),
            )
            for token, n in self.counts[context].items()
        ]
        return max(
            (
                sum(n * math.log(1 - t + t * ratio) for n, ratio in ratios)
                / self.totals[context],
                t,
            )
            for t in (0, *suffix_tree._TRUSTS)
        )

    def score(self, text) -> tuple[int, int, float, float]:
        root, sums = self.counts[()], np.zeros(4)
        for contexts, token in self.events(text):
            base_prob = probability = (root[token] + 1) / (
                self.totals[()] + len(root) + 1
            )
            for context in (context for context in contexts if context in self.trusts):
                context_prob = self.counts[context][token] / self.totals[context]
                probability += self.trusts[context] * (context_prob - probability)
            sums += 1, token in root, math.log10(base_prob), math.log10(probability)
        return tuple(sums)


def generate_markov_texts(count: int) -> list[str]:
    """Generate texts of random letters in which `a b` is always continued with `q`."""
    rng, texts = Random(1), []
    for _ in range(count):
        tokens = []
        while rng.random() > 0.01:
            tokens.append("q" if tokens[-2:] == ["a", "b"] else rng.choice("abcde"))
        texts.append(" ".join(tokens))
    return texts


def hash_ngram(ngram: tuple[str, ...]) -> int:
    hashes = hash_strings(pa.array(ngram)).view(np.int64)
    while len(hashes) > 1:
        hashes = suffix_tree._ngram_hash(hashes[:-1], hashes[1:])
    return int(hashes[0])


def fraction_to_token_count(fraction: float, texts) -> int:
    return math.ceil(fraction * sum(len(lower_words(text)) + 1 for text in texts))


def assert_states(model, reference: ReferenceSuffixTree) -> None:
    expected = sorted(
        (hash_ngram(context), weight) for context, weight in reference.trusts.items()
    )
    assert sorted(model.states.select("context", "trust").collect()) == expected


def assert_scores(scored_df, docs, reference: ReferenceSuffixTree) -> None:
    columns = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    actual = sorted(
        (str(doc_id), *rest) for doc_id, *rest in scored_df.select(columns).collect()
    )
    expected = sorted(
        (str(doc_id), *reference.score(text)) for doc_id, text, *_ in docs
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], 1e-9
    )


def max_operator_output_rows(df) -> int:
    """Execute `df` and return the largest output row count of any physical plan operator."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    max_rows = 0
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        metric = node.metrics().get("numOutputRows")
        max_rows = max(max_rows, metric.get().value() if metric.isDefined() else 0)
    return max_rows


def test_prunes_uninformative_contexts(spark):
    texts = generate_markov_texts(500)
    min_count = fraction_to_token_count(0.02, texts)
    reference = ReferenceSuffixTree(texts, min_count)
    assert_states(
        fit_suffix_tree(make_texts_df(spark, *texts), min_count=min_count), reference
    )
    assert ("a", "b") in reference.trusts
    assert not any(
        len(context) > 2 or context[1:] == ("c",) for context in reference.trusts
    )


def test_keeps_rare_informative_context(spark):
    texts = [*generate_markov_texts(1000), *["a hong kong b"] * 25]
    assert fraction_to_token_count(5e-4, texts) > 25
    model = fit_suffix_tree(make_texts_df(spark, *texts))
    scored_df = score_texts(make_texts_df(spark, "c hong kong b"), model)
    assert_scores(scored_df, [(0, "c hong kong b")], ReferenceSuffixTree(texts))
    assert scored_df.where("score > base_score + 3").count() == 1


def test_saturated_prefilter_does_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_MAX_SIEVE_CELLS", 1)
    texts = generate_markov_texts(60)
    docs = make_texts_df(spark, *texts)
    assert_scores(
        score_texts(docs, fit_suffix_tree(docs), 20),
        enumerate(texts),
        ReferenceSuffixTree(texts),
    )


@pytest.mark.parametrize("head_size", [0, 20, 10**6])
def test_broadcast_and_join_scores_match(spark, monkeypatch, head_size):
    monkeypatch.setattr(suffix_tree, "_BATCH_BYTES", 2000)
    texts = generate_markov_texts(80)
    min_count = fraction_to_token_count(0.004, texts[:60])
    model = fit_suffix_tree(make_texts_df(spark, *texts[:60]), min_count=min_count)
    reference = ReferenceSuffixTree(texts[:60], min_count)
    assert_states(model, reference)
    texts += ["A B unseen unseen a b q", None]
    scored_df = score_texts(make_texts_df(spark, *texts), model, head_size)
    assert_scores(scored_df, enumerate(texts), reference)


def test_fitting_scans_input_twice_regardless_of_depth(spark):
    texts = generate_markov_texts(60)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_texts_df(spark, *texts)
    assert fit_suffix_tree(docs.mapInArrow(count_rows, docs.schema)).depth == DEPTH
    assert rows_read.value == 2 * len(texts)


def test_small_buckets_and_unranked_words_do_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_BUCKET_TOKENS", 300)
    monkeypatch.setattr(suffix_tree, "_RANKED_WORDS", 5)
    texts = [
        *generate_markov_texts(60),
        *["a hong kong b", "c hong kong d", "e kong a"] * 25,
    ]
    model = fit_suffix_tree(make_texts_df(spark, *texts))
    reference = ReferenceSuffixTree(texts)
    assert_states(model, reference)
    texts += ["hong kong " * 2000, "a hong unseen b"]
    assert_scores(
        score_texts(make_texts_df(spark, *texts), model), enumerate(texts), reference
    )


def test_scoring_bounds_intermediate_rows_regardless_of_bucket_count(
    spark, settings, monkeypatch
):
    texts = generate_markov_texts(600)
    row_counts = []
    original_snapshot = suffix_tree.snapshot
    with monkeypatch.context() as patch:
        patch.setattr(suffix_tree, "_BUCKET_TOKENS", 200)
        model = fit_suffix_tree(make_texts_df(spark, *texts[:60]))

    def snapshot_spy(df):
        row_counts.append(max_operator_output_rows(df))
        return original_snapshot(df)

    settings({"spark.sql.adaptive.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(suffix_tree, "_ROWS_PER_RANGE", 64)
    monkeypatch.setattr(suffix_tree, "snapshot", snapshot_spy)
    scored_df = snapshot_spy(score_texts(make_texts_df(spark, *texts), model))
    assert_scores(scored_df, enumerate(texts), ReferenceSuffixTree(texts[:60]))
    assert len(texts) <= max(row_counts) <= 4 * len(texts)


def test_aggregates_partial_sums_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    size = suffix_tree._ROWS_PER_RANGE
    partial_gains = [(0, [0, size - 1], [0.5, -1.0])] * 5 + [(2**30, [7], [3.0])]
    sums = suffix_tree._sum_gains(
        spark.createDataFrame(partial_gains, suffix_tree._PARTIAL_GAINS)
    )
    assert sorted(sums.collect()) == [
        (0, 2.5),
        (size - 1, -5.0),
        (2**30 * size + 7, 3.0),
    ]


def test_fitting_cleans_up_shuffle_files(spark, shuffle_files_left):
    original_setting = spark.conf.get(tasks._SHUFFLE_CLEANUP)
    fit_suffix_tree(make_texts_df(spark, *generate_markov_texts(20)), max_depth=2)
    assert not shuffle_files_left()
    assert spark.conf.get(tasks._SHUFFLE_CLEANUP) == original_setting


def test_probabilities_sum_to_one_for_every_state(spark):
    texts = generate_markov_texts(60)
    model = fit_suffix_tree(make_texts_df(spark, *texts))
    reference = ReferenceSuffixTree(texts)
    assert_states(model, reference)
    weights = defaultdict(float, model.weights.select("key", "score").collect())

    def probability(state: tuple[str, ...], token: str) -> float:
        suffixes = [state[start:] for start in range(len(state))]
        keys = [~hash_ngram(s) for s in suffixes] + [
            hash_ngram((*s, token)) for s in [*suffixes, ()]
        ]
        return model.unseen_probability * 10 ** sum(weights[key] for key in keys)

    for state in [(), *reference.trusts]:
        total = sum(
            probability(state, token) for token in [*reference.counts[()], "unseen"]
        )
        assert total == pytest.approx(1)


def test_edge_case_rows(odd_docs):
    docs = with_conflicting_columns(odd_docs, "score", "rest", "n_tokens")
    min_count = fraction_to_token_count(0.01, (doc.text for doc in EDGE_CASE_DOCS))
    reference = ReferenceSuffixTree((doc.text for doc in EDGE_CASE_DOCS), min_count)
    assert_scores(
        score_texts(docs, fit_suffix_tree(docs, min_count=min_count)),
        EDGE_CASE_DOCS,
        reference,
    )


def test_empty_table(spark, no_docs):
    model = fit_suffix_tree(no_docs)
    assert score_texts(no_docs, model).count() == 0
    assert score_texts(make_texts_df(spark, "a b"), model).collect() == [
        (0, 3, 0, 0, 0, 1)
    ]


def test_query_fits_training_folds_and_beats_baseline_on_held_out_fold(spark, sample):
    docs = read_docs(sample)
    held_out_ids = {
        doc.doc_id for doc in docs if zlib.crc32(b"%d" % doc.doc_id) % 7 == 2
    }
    reference = ReferenceSuffixTree(
        doc.text for doc in docs if doc.doc_id not in held_out_ids
    )
    scored_df = suffix_tree_scores(spark, sample)
    assert_scores(scored_df, docs, reference)
    held_out = scored_df.where("held_out").toPandas()
    assert set(held_out.doc_id) == held_out_ids and set(held_out.train_tokens) == {
        reference.totals[()]
    }
    assert held_out.score.sum() > held_out.base_score.sum()
