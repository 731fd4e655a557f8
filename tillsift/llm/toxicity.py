"""Toxicity classification with FTRL-Proximal logistic regression (McMahan et al., 2013).

Features are hashed unigrams, bigrams, and skip-grams that skip one or two words. Hashes keep all
64 bits, because a long text has enough features that shorter hashes would collide with toxic terms.
L1 regularization produces sparse weights, which are broadcast for scoring.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
    zeroifnull,
)

from tillsift.llm.blocks import from_varints, to_varints
from tillsift.llm.tasks import (
    BloomFilter,
    flat_map_texts,
    shuffles_released,
    with_text_results,
)
from tillsift.llm.texts import (
    extend_hashes,
    find_sorted,
    hash_strings,
    group_into_lists,
    split_terms,
    make_struct_array,
)
from tillsift.sources.scratch import ScratchDirectory

MAX_SKIP = 2

# Value of the bias feature, scaled to match the other features so it is learned at the same rate.
_BIAS_VALUE = 3.0
_PRIOR_DOCUMENTS = 4


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for FTRL training.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.

    Examples are partitioned into shards of about `shard_examples` rows. In each of the `rounds`,
    every shard trains for `epochs` epochs on mini-batches of `step_examples`, and Spark then
    averages the accumulators across shards.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    rounds: int = 3
    epochs: int = 2
    step_examples: int = 16
    shard_examples: int = 20_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulators. A weight is zero unless `abs(z)` exceeds `l1`."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class FeatureSet:
    """Feature hashes in ascending order. A feature's index is its position in `hashes`."""

    hashes: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(64 << len(self.hashes).bit_length(), bool)
        prefilter[self.hashes & np.uint64(len(prefilter) - 1)] = True
        return prefilter

    def find(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature index) pairs found in `texts`."""
        hashes, doc_idx = extract_hashed_features(texts)
        candidates = np.flatnonzero(
            self._sieve[hashes.view(np.int64) & (len(self._sieve) - 1)]
        )
        matched, features = find_sorted(hashes[candidates], self.hashes)
        return _distinct_pairs(doc_idx[candidates[matched]], features)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a text's log odds are `bias` plus the weights of the features it contains."""

    features: FeatureSet
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Fit a text classifier for `labels.toxic` (0 or 1) on at most `max_examples` sampled ids.

    Label rows containing nulls are dropped, and an id with several labels is toxic if any of them
    is. Every document row with a sampled id is a training example. Training uses all features that
    occur in multiple toxic examples and more often than expected by chance. With no examples, the
    model scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        sample = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        with shuffles_released(docs.sparkSession):
            examples = scratch.snapshot(labelled, compression="zstd")
            class_counts = dict(examples.groupBy("toxic").count().collect())
            toxic_prior = (class_counts.get(True, 0) + 1) / (
                sum(class_counts.values()) + 2
            )
            features, values = _select_informative_features(
                examples, toxic_prior, scratch
            )
        shards = max(1, math.ceil(sum(class_counts.values()) / settings.shard_examples))
        encoded = _encode_examples(examples, features, shards)
        weights = _train(encoded, np.append(values, _BIAS_VALUE), shards, settings)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        FeatureSet(features.hashes[nonzero]), weights[nonzero], float(weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, 1 if `score` >= 0.5.

    A null or empty text has no features and is scored by the bias alone. Reads only `text` and
    requires no shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.StringArray) -> pa.StructArray:
        doc_idx, features = model_bc.value.features.find(texts)
        weight_sums = np.bincount(doc_idx, model_bc.value.weights[features], len(texts))
        probability = _sigmoid(model_bc.value.bias + weight_sums)
        return make_struct_array(score=probability, predicted=probability >= 0.5)

    return with_text_results(docs, score_batch, "score double, predicted int")


def extract_hashed_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source text index of every unigram, bigram and skip-gram."""
    terms = split_terms(texts)
    term_ids, vocabulary = terms.encode()
    unigrams = hash_strings(vocabulary)[term_ids]
    hashes, doc_indices = [unigrams], [terms.owner]
    for gap in range(1, MAX_SKIP + 2):
        same_text = terms.owner[:-gap] == terms.owner[gap:]
        hashes.append(
            extend_hashes(unigrams[:-gap] + np.uint64(gap > 1), unigrams[gap:])[
                same_text
            ]
        )
        doc_indices.append(terms.owner[gap:][same_text])
    return np.concatenate(hashes), np.concatenate(doc_indices)


def ftrl_step(
    z: np.ndarray,
    n: np.ndarray,
    batch: pa.RecordBatch,
    values: np.ndarray,
    by: FtrlSettings,
) -> None:
    """Update the accumulators in place from a mini-batch with `features` and `toxic` columns."""
    example_idx = pc.list_parent_indices(batch["features"]).to_numpy()
    active, inverse = np.unique(
        batch["features"].flatten().to_numpy(), return_inverse=True
    )
    weights = by.weights(z[active], n[active])
    margins = np.bincount(example_idx, (weights * values[active])[inverse], len(batch))
    errors = _sigmoid(margins) - batch["toxic"].to_numpy(zero_copy_only=False)
    gradient = np.bincount(inverse, errors[example_idx]) * values[active]
    updated_n = n[active] + gradient**2
    z[active] += (
        gradient - (np.sqrt(updated_n) - np.sqrt(n[active])) / by.alpha * weights
    )
    n[active] = updated_n


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _select_informative_features(
    examples: DataFrame, toxic_prior: float, scratch: ScratchDirectory
) -> tuple[FeatureSet, np.ndarray]:
    """Return the features significantly overrepresented in toxic examples, and their values.

    Each value is a lower confidence bound on the log-count ratio of Wang and Manning (2012). This
    lets the model learn rare toxic terms from few examples, and keeps common words from inflating
    the scores of long texts.
    """

    def count_documents(
        condition: str, alias: str, bloom: BloomFilter | None = None
    ) -> DataFrame:
        bloom_bc = examples.sparkSession.sparkContext.broadcast(bloom)

        def count_batch(texts: pa.StringArray) -> Iterator[dict]:
            hashes, doc_idx = extract_hashed_features(texts)
            hashes = hashes.view(np.int64)
            selected = bloom_bc.value.passes(hashes) if bloom_bc.value else slice(None)
            encoded = pa.array(hashes[selected]).dictionary_encode()
            _, features = _distinct_pairs(doc_idx[selected], encoded.indices.to_numpy())
            yield {"feature": encoded.dictionary, "n": np.bincount(features)}

        counts = flat_map_texts(
            examples.filter(condition).select("text"),
            count_batch,
            "feature long, n long",
        )
        return counts.groupBy("feature").agg(F.sum("n").alias(alias))

    toxic_counts = scratch.snapshot(
        count_documents("toxic", "toxic").filter("toxic > 1")
    )
    clean_counts = count_documents(
        "NOT toxic", "clean", BloomFilter(toxic_counts, "feature")
    )
    toxic = col("toxic")
    clean = zeroifnull("clean")
    toxic_rate = toxic / toxic_prior
    clean_rate = clean / (1 - toxic_prior)
    ratio = (toxic_rate + _PRIOR_DOCUMENTS) / (clean_rate + _PRIOR_DOCUMENTS)
    value = log(ratio) - 2 * sqrt(1 / (toxic + 1) + 1 / (clean + _PRIOR_DOCUMENTS))
    scored = toxic_counts.join(clean_counts, "feature", "left").select(
        "feature", value.alias("value")
    )
    informative = scored.filter("value > 0").toArrow()
    hashes = informative["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return FeatureSet(hashes[order]), informative["value"].to_numpy()[order]


def _encode_examples(
    examples: DataFrame, features: FeatureSet, shards: int
) -> DataFrame:
    """Encode each example as `shard`, `draw`, `toxic` and `gaps`.

    `draw` is a hash used for sharding and ordering. `gaps` holds the delta-encoded feature indices.
    """

    def encode_batch(texts: pa.StringArray) -> pa.StructArray:
        doc_idx, indices = features.find(texts)
        per_doc = group_into_lists(indices, doc_idx, len(texts))
        deltas = np.where(
            np.diff(doc_idx, prepend=-1) > 0, indices, np.diff(indices, prepend=0)
        )
        return make_struct_array(
            features=per_doc, gaps=to_varints(deltas, per_doc.offsets.to_numpy())
        )

    example_hash = xxhash64("doc_id", "features")
    encoded = with_text_results(
        examples, encode_batch, "features array<int>, gaps binary"
    )
    return encoded.select(
        pmod(example_hash, lit(shards)).cast("int").alias("shard"),
        example_hash.alias("draw"),
        "toxic",
        "gaps",
    )


def _decode_examples(examples: pa.RecordBatch, bias_index: int) -> pa.RecordBatch:
    """Decode examples into `toxic` and `features`, appending `bias_index` to each feature list."""
    deltas, offsets = from_varints(examples["gaps"])
    prefix_sums = np.concatenate([[0], np.cumsum(deltas)])
    decoded = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    indices = np.insert(decoded, offsets[1:], bias_index).astype(np.int32)
    features = pa.ListArray.from_arrays(
        (offsets + np.arange(len(offsets))).astype(np.int32), indices
    )
    return pa.record_batch({"toxic": examples["toxic"], "features": features})


def _train(
    encoded: DataFrame, values: np.ndarray, shards: int, settings: FtrlSettings
) -> np.ndarray:
    """Run distributed FTRL training and return each feature's contribution to the log odds.

    Examples are partitioned, deduplicated and cached once, so each round shuffles only the
    accumulator updates.
    """
    state = np.zeros((2, len(values)))

    def train_shard(examples: pa.Table) -> pa.Table:
        local_state = state.copy()
        batches = (
            examples.sort_by("draw").combine_chunks().to_batches(settings.step_examples)
        )
        for batch in [
            _decode_examples(batch, len(values) - 1) for batch in batches
        ] * settings.epochs:
            ftrl_step(*local_state, batch, values, settings)
        z, n = local_state - state
        changed = np.flatnonzero((z != 0) | (n != 0))
        return pa.table({"feature": changed, "z": z[changed], "n": n[changed]})

    sharded = encoded.repartitionById(shards, "shard").distinct().persist()
    sharded.count()
    for _ in range(settings.rounds):
        updates = sharded.groupBy("shard").applyInArrow(
            train_shard, "feature long, z double, n double"
        )
        sums = updates.groupBy("feature").sum("z", "n").toArrow()
        feature_idx, *totals = (column.to_numpy() for column in sums.columns)
        state[:, feature_idx] += np.array(totals) / shards
    sharded.unpersist()
    return settings.weights(*state) * values
