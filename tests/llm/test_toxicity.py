"""Test the toxicity model on held-out texts. The insults and their labels are synthetic."""

import math
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    collect_by_id,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tillsift.llm import toxicity
from tillsift.llm.queries import toxicity_scores
from tillsift.llm.toxicity import FtrlSettings, fit_toxicity, ftrl_step, score_toxicity
from tillsift.operators.frames import create_small_dataframe

LABELS_SCHEMA = "doc_id long, toxic int"


def example(number: int) -> tuple[str, int]:
    """Generate a text and its toxicity label.

    Toxic texts contain a toxic unigram, bigram or skip-gram. The individual words of the
    bigram and skip-gram are not toxic on their own.
    """
    gap = generate_text(-number, 1 + number % 2)
    phrases = [
        "Blockhead!",
        "go away",
        f"you {gap} stink",
        "away go",
        f"stink {gap} you",
        "",
        "",
    ]
    return (
        f"{generate_text(number, 30)} {phrases[number % 7]} {generate_text(number + 9000, 30)}",
        number % 7 < 3,
    )


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(example, range(700)))
    return make_texts_df(spark, *texts), create_small_dataframe(
        spark, enumerate(map(int, labels)), LABELS_SCHEMA
    )


@pytest.mark.parametrize(
    "shard_examples", [20_000, 150], ids=["one shard", "five shards"]
)
def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(
    spark, training, shard_examples
):
    model = fit_toxicity(*training, FtrlSettings(shard_examples=shard_examples))
    held_out = [
        *map(example, range(700, 900)),
        (LONG_TEXT, 0),
        (f"{LONG_TEXT} BLOCKHEAD", 1),
    ]
    texts, labels = zip(*held_out)
    predicted = collect_by_id(
        score_toxicity(make_texts_df(spark, *texts), model), "predicted"
    )
    assert predicted == dict(enumerate(labels))
    assert len(model.weights) < 40


def test_learns_rare_insult_among_many_neutral_features(spark):
    neutral = " ".join(f"w{n}" for n in range(130_000))
    toxic = [*[neutral] * 9, *["blockhead"] * 8]
    clean = [*[neutral] * 18, *["hello"] * 16]
    labels = create_small_dataframe(
        spark, enumerate([1] * len(toxic) + [0] * len(clean)), LABELS_SCHEMA
    )
    model = fit_toxicity(make_texts_df(spark, *toxic, *clean), labels)
    scores = collect_by_id(
        score_toxicity(make_texts_df(spark, "blockhead", "hello"), model), "score"
    )
    assert scores[0] > scores[1]


def test_learns_word_less_than_twice_as_frequent_in_toxic_texts(spark):
    texts = ["pest"] * 900 + [""] * 100 + ["pest", ""] * 500
    labels = create_small_dataframe(
        spark, enumerate([1] * 1000 + [0] * 1000), LABELS_SCHEMA
    )
    model = fit_toxicity(make_texts_df(spark, *texts), labels)
    assert len(model.weights) == 1 and model.weights[0] > 0


def test_single_example_steps_match_published_ftrl_update():
    rng = Random(3)
    config = FtrlSettings(alpha=0.5, l1=0.7)
    state = np.zeros((2, 5))
    z = [0.0] * 5
    n = [0.0] * 5
    for _ in range(60):
        features = rng.sample(range(5), 2)
        toxic = 0 in features
        weights = {
            i: -(z[i] - math.copysign(config.l1, z[i]))
            / ((config.beta + n[i] ** 0.5) / config.alpha + config.l2)
            for i in features
            if abs(z[i]) > config.l1
        }
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - toxic
        for i in features:
            sigma = ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / config.alpha
            z[i] += gradient - sigma * weights.get(i, 0)
            n[i] += gradient**2
        batch = pa.record_batch({"features": [features], "toxic": [toxic]})
        ftrl_step(*state, batch, np.ones(5), config)
    np.testing.assert_allclose(state, [z, n])


def test_model_is_independent_of_partitioning(training):
    docs, labels = training
    baseline, partitioned = (
        fit_toxicity(docs.repartition(n), labels, max_examples=300) for n in (1, 5)
    )
    np.testing.assert_allclose(
        [baseline.bias, *baseline.weights], [partitioned.bias, *partitioned.weights]
    )


def test_cleans_up_feature_count_shuffle_files_before_training(
    training, monkeypatch, shuffle_files_left
):
    original_train = toxicity._train
    remaining_files = []

    def train_spy(*args):
        remaining_files.append(shuffle_files_left())
        return original_train(*args)

    monkeypatch.setattr(toxicity, "_train", train_spy)
    fit_toxicity(*training)
    assert remaining_files == [set()]


def test_example_encoding_uses_one_byte_per_feature(spark):
    text = generate_text(1, 200)
    features = toxicity.FeatureSet(
        np.unique(toxicity.extract_hashed_features(pa.array([text]))[0])
    )
    examples = make_texts_df(spark, text, None, text).selectExpr("*", "true AS toxic")
    encoded = toxicity._encode_examples(examples, features, 1).toArrow()
    count = len(features.hashes)
    assert list(map(len, encoded["gaps"].to_pylist())) == [count, 0, count]
    decoded = toxicity._decode_examples(encoded.combine_chunks().to_batches()[0], count)
    assert decoded["features"].to_pylist() == [
        [*range(count + 1)],
        [count],
        [*range(count + 1)],
    ]


def test_edge_case_rows(spark, odd_docs):
    labels = [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, None),
        (None, 1),
        (8, 0),
        (9, 1),
        (9, 0),
        (10, 1),
        (77, 1),
    ]
    docs = with_conflicting_columns(odd_docs, "score", "predicted", "toxic", "features")
    model = fit_toxicity(
        docs,
        with_conflicting_columns(
            create_small_dataframe(spark, labels, LABELS_SCHEMA), "text"
        ),
    )
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    empty_text_scores = [row.score for row in rows if not row.text]
    assert empty_text_scores == pytest.approx([1 / (1 + math.exp(-model.bias))] * 3)


def test_empty_tables(spark, no_docs):
    model = fit_toxicity(no_docs, create_small_dataframe(spark, [], LABELS_SCHEMA))
    assert score_toxicity(no_docs, model).count() == 0
    assert collect_by_id(
        score_toxicity(make_texts_df(spark, "any"), model), "score"
    ) == {0: 0.5}


def test_query_finds_held_out_toxic_documents(spark, larger_sample):
    labels = pd.read_parquet(f"{larger_sample}/labels.parquet")
    held_out = (
        toxicity_scores(spark, larger_sample).where("held_out").toPandas().merge(labels)
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.5
