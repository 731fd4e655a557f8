"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. Each
state in the tree is a context: the last few tokens. A context is retained if it is frequent enough
and its next-token distribution diverges from that of its parent (the context without its oldest
token). Each token is scored using the longest retained suffix of its history, with `trust` as the
interpolation weight:

    P(token | state) = trust * count(state, token) / count(state)
                       + (1 - trust) * P(token | parent)
    P(token | root)  = (count(token) + 1) / (tokens + distinct tokens + 1)

The tree grows with the corpus, so it is stored in DataFrames. A log probability is a sum of
weights: log(1 - trust) for each retained suffix of the history, plus a gain if the token followed
that suffix in training. A single key lookup therefore covers all depths.

An n-gram is identified by a 64-bit hash (`gram`) and consists of its `context` plus one token. Its
lower-order n-gram, or suffix, is the n-gram without its oldest token.

N-grams are bucketed by their last two tokens, which co-locates each with its lower-order n-grams.
Each bucket is counted, tested and scored with array operations, and its data is shuffled in packed
blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log2,
    struct,
    xxhash64,
    zeroifnull,
)

from tillsift.llm.blocks import (
    BLOCKS_SCHEMA,
    group_by_bucket,
    from_varints,
    map_tables,
    pack_blocks,
    run_starts,
    to_varints,
    unpack_blocks,
)
from tillsift.llm.tasks import (
    BloomFilter,
    materialize_with_row_id,
    flat_map_texts,
    shuffles_released,
    with_text_results,
)
from tillsift.llm.texts import (
    bounded_slices,
    find_sorted,
    hash_longs,
    hash_strings,
    group_into_lists,
    split_words,
    make_struct_array,
)
from tillsift.operators.frames import create_small_dataframe, union_all
from tillsift.operators.sketches import find_heavy_hitters
from tillsift.operators.skew import HOT_KEYS, MIN_HOT_ROWS, salted_join
from tillsift.session import get_shuffle_partitions
from tillsift.sources.scratch import ScratchDirectory, snapshot

# Words are never empty, so this cannot collide with one. As the oldest token of a context, it
# marks the start of a text.
END = ""

_TRUSTS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97)
_BATCH_BYTES = 4 << 20
_BUCKET_TOKENS = 750_000
_RANKED_WORDS = 1_000_000
_ROWS_PER_RANGE = 1 << 13
_MAX_WAVES = 4
_CONTEXTS = "context long, parent long, total long, word long"
_STATES = f"{_CONTEXTS}, trust double"
_PARTIAL_GAINS = "range long, place array<short>, gain array<double>"


class _Vocabulary:
    """Maps words to compact codes, and n-grams to buckets based on their second-to-last word.

    Frequent words are encoded by frequency rank, and all other words by hash.
    """

    def __init__(self, word_counts: DataFrame, tokens: int):
        freq_bin = floor(8 * log2("n"))
        bins = sorted(word_counts.groupBy(freq_bin).count().collect(), reverse=True)
        num_bins = np.count_nonzero(
            np.cumsum([bin_size for _, bin_size in bins]) <= _RANKED_WORDS
        )
        top_df = word_counts.where(
            freq_bin >= bins[num_bins - 1][0] if num_bins else lit(False)
        )
        ranked = top_df.toArrow().sort_by([("n", "descending"), ("gram", "ascending")])
        self.size = len(ranked)
        self._tokens = max(tokens, 1)
        # The last entry is a sentinel for all unranked words.
        self._hashes, self._counts = (
            np.append(c, 0) for c in _to_numpy_columns(ranked, "gram", "n")
        )
        self._starts = np.cumsum(self._counts) - self._counts
        self._ranks = np.argsort(self._hashes[:-1]).astype(np.int32)
        self._sorted = self._hashes[self._ranks]
        num_partitions = get_shuffle_partitions(word_counts.sparkSession)
        self.buckets = num_partitions * math.ceil(
            self._tokens / num_partitions / _BUCKET_TOKENS
        )
        first, last = self.span(np.arange(self.size))
        self._only_bucket = np.append(np.where(first == last, first, -1), -1).astype(
            np.int32
        )

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        # Search in sorted order for better CPU cache locality.
        order, codes = np.argsort(hashes), hashes.copy()
        matched, positions = find_sorted(hashes[order], self._sorted)
        codes[order[matched]] = self._ranks[positions]
        return codes

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Return each word's frequency rank, or `size` for unranked words."""
        return np.minimum(codes.view(np.uint64), np.uint64(self.size)).view(np.int64)

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        hashes = self._hashes.take(codes, mode="clip")
        np.copyto(hashes, codes, where=codes.view(np.uint64) >= self.size)
        return hashes

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Return each word's count, or zero for unranked words."""
        return self._counts[self.ranks(codes)]

    def span(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last bucket for n-grams whose context ends in each word."""
        start, length = self._stretch(codes)
        return self._bucket_at(start), self._bucket_at(start + length - 1)

    def bucket(self, prev_codes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the bucket for n-grams ending in each word pair."""
        bucket = self._only_bucket.take(self.ranks(prev_codes))
        idx = np.flatnonzero(bucket < 0)
        start, length = self._stretch(prev_codes[idx])
        bucket[idx] = self._bucket_at(start + self.hashes(codes[idx]) % length)
        return bucket

    def _stretch(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each word's range in the cumulative token counts.

        The range of a very frequent word spans many buckets.
        """
        ranks = self.ranks(codes)
        start = self._starts[ranks]
        rare_idx = np.flatnonzero(ranks == self.size)
        start[rare_idx] = codes[rare_idx] % self._tokens
        return start, np.maximum(self._counts[ranks], 1)

    def _bucket_at(self, offsets: np.ndarray) -> np.ndarray:
        return offsets // math.ceil(self._tokens / self.buckets)


class Tokens:
    """A tokenized batch of texts: flattened token `codes` and per-text token `counts`."""

    def __init__(self, encoded: pa.BinaryArray, vocab: _Vocabulary):
        self.codes, offsets = from_varints(encoded)
        self.counts, self._book = np.diff(offsets), vocab

    def histories(
        self, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (validity mask, context hashes, suffix hashes) for depths 1 through `depth`.

        The mask marks tokens whose history is long enough for that depth.
        """
        valid, is_word = np.ones((2, len(self.codes)), bool)
        is_word[np.cumsum(self.counts) - 1] = False
        suffix = self._book.hashes(self.codes)
        for remaining in reversed(range(depth)):
            context = np.roll(suffix, 1)
            yield valid, context, suffix
            if remaining:
                valid = np.roll(valid & is_word, 1)
                suffix = _ngram_hash(context, suffix)

    def runs(self, end_idx: np.ndarray, depth: int) -> list[np.ndarray]:
        """Return the n-grams ending at `end_idx` as one code array per position, oldest first."""
        return [self.codes[end_idx - lag] for lag in range(depth, -1, -1)]


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree with at most `depth` levels below the root.

    `states` has columns `context`, `parent`, `total`, `word` (the context's last word) and `trust`.
    `words` has each word's hash (`gram`) and count (`n`). `counts` holds packed blocks of n-grams:
    their token codes followed by their count.
    """

    states: DataFrame
    words: DataFrame
    counts: DataFrame
    codebook: Broadcast
    depth: int
    train_tokens: int
    vocabulary_size: int

    @property
    def unseen_probability(self) -> float:
        """The probability the root assigns to an out-of-vocabulary token."""
        return 1 / (self.train_tokens + self.vocabulary_size + 1)

    @property
    def weights(self) -> DataFrame:
        """The weights and count `n` per `key`: an n-gram hash or a context hash's bitwise NOT.

        `base_score` and `score` are the key's contributions to a text's scores.
        """
        vocab = self.codebook
        depth = self.depth
        unseen_prob = self.unseen_probability

        def compute_weights(counts: pa.Table, states: pa.Table) -> pa.Table:
            return _ngram_weights(counts, states, vocab.value, depth, unseen_prob)

        cogrouped = group_by_bucket(self.counts).cogroup(
            group_by_bucket(_replicate_to_buckets(self.states, vocab))
        )
        ngrams = cogrouped.applyInArrow(
            compute_weights, "key long, n long, score double"
        )
        states = self.states.selectExpr(
            "~context AS key", "total AS n", "log10(1 - trust) score"
        )
        tree = union_all([states, ngrams]).selectExpr(
            "key", "n", "0D AS base_score", "score"
        )
        return union_all([_word_weights(self.words), tree])


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_count: int = 20,
    min_divergence: float = 0.01,
) -> SuffixTreeModel:
    """Fit a suffix tree on all tokens in `docs` in two scans. Rows are not deduplicated.

    A context of up to `max_depth` tokens is retained if it occurs at least `min_count` times
    (regardless of corpus size) and diverges from its parent by at least `min_divergence` nats per
    token, or if it is a suffix of such a context. Empty input produces a root-only model that
    assigns probability 1 to every token.
    """
    spark = docs.sparkSession
    min_freq = max(min_count, 2)
    with ScratchDirectory(spark) as scratch, shuffles_released(spark):
        word_counts = snapshot(_count_words(docs))
        num_tokens, vocab_size = word_counts.agg(
            zeroifnull(F.sum("n")), count("*")
        ).first()
        vocab = spark.sparkContext.broadcast(_Vocabulary(word_counts, num_tokens))
        encoded_df = scratch.snapshot(_encode_docs(docs, vocab))
        candidates = word_counts.where(F.col("n") >= min_freq).selectExpr(
            "gram AS context", "0L AS parent", "n AS total", "gram AS word"
        )
        levels, counts = [], []
        for depth in range(1, max_depth + 1):
            if counts:
                candidates = scratch.snapshot(
                    _frequent_ngrams(counts[-1], min_freq, vocab)
                )
            if candidates.isEmpty():
                break
            levels.append(candidates.withColumn("depth", lit(depth)))
            context_filter = BloomFilter(candidates, "context")
            counts.append(
                snapshot(_count_ngrams(encoded_df, depth, context_filter, vocab))
            )
        states, ngrams = create_small_dataframe(
            spark, [], _STATES
        ), create_small_dataframe(spark, [], BLOCKS_SCHEMA)
        if levels:
            ngrams = union_all(
                [
                    snapshot(_rare_next_word_counts(counts[0], word_counts, vocab)),
                    *counts,
                ]
            )
            divergence_df = scratch.snapshot(
                _compute_divergence(union_all(levels), ngrams, num_tokens, vocab)
            )
            states = _prune(divergence_df, len(levels), min_divergence)
    return SuffixTreeModel(
        states, word_counts, ngrams, vocab, len(levels), num_tokens, vocab_size
    )


def score_texts(
    docs: DataFrame, model: SuffixTreeModel, head_size: int = 1_000_000
) -> DataFrame:
    """Score every row of `docs`, including duplicates. Only `doc_id` and `text` are read.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10
    probability under the root's unigram model), `score` (log10 probability under the full tree) and
    `perplexity`. A null or empty text is scored as a single end token.

    Weights for up to `head_size` of the most frequent words are summed map-side. The remaining
    words are scored with a join, which gives the same result. Context and n-gram weights are summed
    per bucket.
    """
    vocab = model.codebook
    unseen_log_prob = math.log10(model.unseen_probability)
    partial_df = with_text_results(
        docs.select("doc_id", "text"),
        lambda texts: _score_frequent_words(
            texts, vocab.value, head_size, unseen_log_prob
        ),
        "n_tokens long, n_known long, base_score double, rest array<long>, codes binary",
        _BATCH_BYTES,
    )
    indexed_df = materialize_with_row_id(partial_df.drop("text"), "row")
    tail_df = _score_by_join(
        indexed_df.select("row", explode("rest").alias("key")), model
    )
    sums = {
        name: F.col(name) + zeroifnull(f"rest_{name}")
        for name in ("n_known", "base_score")
    }
    unigram_df = (
        indexed_df.drop("rest", "codes").join(tail_df, "row", "left").withColumns(sums)
    )
    gains_df = _score_in_buckets(indexed_df.select("codes", "row"), model)
    score = F.col("base_score") + zeroifnull("gain")
    scored_df = unigram_df.join(gains_df, "row", "left").withColumn("score", score)
    perplexity = "pow(10, -score / n_tokens) AS perplexity"
    return scored_df.selectExpr("doc_id", "n_tokens", *sums, "score", perplexity)


def _ngram_hash(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    return hash_longs(context) ^ suffix


def _iter_suffix_hashes(
    runs: Sequence[np.ndarray], vocab: _Vocabulary
) -> Iterator[Sequence[np.ndarray]]:
    """Yield (context, suffix, n-gram) hashes for the trailing n-grams of `runs`, from depth 1."""
    ngrams = [vocab.hashes(codes) for codes in runs]
    while len(ngrams) > 1:
        lower_order, ngrams = ngrams[-2:], [
            _ngram_hash(*pair) for pair in pairwise(ngrams)
        ]
        yield *lower_order, ngrams[-1]


def _to_numpy_columns(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in columns]


def _make_lookup(
    keys: np.ndarray, values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a vectorized key-value lookup that returns zero for missing keys."""
    index = pd.Index(keys)
    padded = np.append(values, 0)
    return lambda query_keys: padded[index.get_indexer(query_keys)]


def _look_up(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return _make_lookup(keys, values)(query_keys)


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the sum of `values` per key, in ascending key order."""
    # Presort on the high bits with the indices packed into the low bits. This is fast and leaves
    # the argsort with nearly sorted input.
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~index_mask | np.arange(len(keys))
    order.sort()
    order &= index_mask
    sorted_keys = keys[order]
    if np.any(sorted_keys[:-1] > sorted_keys[1:]):
        permutation = np.argsort(sorted_keys, kind="stable")
        order = order[permutation]
        sorted_keys = sorted_keys[permutation]
    starts = run_starts(sorted_keys)
    return order[starts], np.add.reduceat(values[order], starts)


def _tokenize(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's dictionary index, the distinct token hashes and per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    ids, dictionary = words.encode()
    hashes = hash_strings(pa.concat_arrays([dictionary, pa.array([END])])).view(
        np.int64
    )
    offsets = words.bounds + np.arange(len(words.bounds))
    return np.insert(ids, words.bounds[1:], len(dictionary)), hashes, offsets


def _count_words(docs: DataFrame) -> DataFrame:
    num_buckets = 4 * get_shuffle_partitions(docs.sparkSession)

    def count_batch(texts: pa.StringArray) -> Iterator[pa.RecordBatch]:
        ids, hashes, _ = _tokenize(texts)
        yield from pack_blocks(
            hashes % num_buckets, [hashes, np.bincount(ids)]
        ).to_batches()

    def merge_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            _merge_counts(blocks, 1, lambda cols: cols[0]), ["gram", "n"]
        )

    partial_counts = flat_map_texts(
        docs.select("text"), count_batch, BLOCKS_SCHEMA, _BATCH_BYTES
    )
    return group_by_bucket(partial_counts).applyInArrow(
        merge_bucket, "gram long, n long"
    )


def _merge_counts(
    batches: Iterable[pa.RecordBatch], ngram_size: int, key: Callable
) -> list[np.ndarray]:
    """Merge blocks of partial counts incrementally, so only distinct n-grams stay in memory."""
    merged = [np.empty(0, np.int64)] * (ngram_size + 1)
    for batch in batches:
        step = math.ceil(len(batch) * _BATCH_BYTES / batch.nbytes)
        for start in range(0, len(batch), step):
            chunk = unpack_blocks(
                pa.Table.from_batches([batch.slice(start, step)]), ngram_size + 1
            )
            *code_cols, n = map(np.concatenate, zip(merged, chunk, strict=True))
            idx, n = _sum_by(key(code_cols), n)
            merged = [*(codes[idx] for codes in code_cols), n]
    return merged


def _encode_docs(docs: DataFrame, vocab: Broadcast) -> DataFrame:
    """Encode each text as token `codes`, which are much cheaper to rescan than raw text."""

    def encode_batch(texts: pa.StringArray) -> Iterator[dict]:
        ids, hashes, offsets = _tokenize(texts)
        yield {"codes": to_varints(vocab.value.codes(hashes)[ids], offsets)}

    return flat_map_texts(
        docs.select("text"), encode_batch, "codes binary", _BATCH_BYTES
    )


def _map_token_batches(
    encoded_df: DataFrame, vocab: Broadcast, func: Callable, schema: str
) -> DataFrame:
    """Flat-map `func` over size-limited batches of tokens and their remaining columns."""
    batch_bytes = _BATCH_BYTES // 2

    def process_table(encoded: pa.Table) -> Iterator[pa.Table]:
        codes, *other_cols = (column.combine_chunks() for column in encoded.columns)
        for chunk in bounded_slices(codes, batch_bytes):
            yield from func(
                Tokens(codes[chunk], vocab.value), *(col[chunk] for col in other_cols)
            )

    return map_tables(encoded_df, process_table, schema)


def _map_count_blocks(counts: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Map each block to a table by calling `func` with its bucket, code columns and counts."""

    def process_table(blocks: pa.Table) -> Iterator[pa.Table]:
        for i, bucket in enumerate(blocks["bucket"].to_pylist()):
            *code_cols, n = unpack_blocks(blocks.slice(i, 1), len(blocks["bases"][i]))
            yield func(bucket, code_cols, n)

    return map_tables(counts, process_table, schema)


def _count_ngrams(
    encoded_df: DataFrame, depth: int, context_filter: BloomFilter, vocab: Broadcast
) -> DataFrame:
    """Count the n-grams whose `depth`-token context passes the Bloom filter."""
    broadcast_filter = encoded_df.sparkSession.sparkContext.broadcast(context_filter)

    def count_batch(tokens: Tokens) -> Iterator[pa.Table]:
        *_, (valid, context, suffix) = tokens.histories(depth)
        idx = np.flatnonzero(valid & broadcast_filter.value.passes(context))
        unique_idx, n = _sum_by(
            _ngram_hash(context[idx], suffix[idx]), np.ones_like(idx)
        )
        code_cols = tokens.runs(idx[unique_idx], depth)
        yield pack_blocks(vocab.value.bucket(*code_cols[-2:]), [*code_cols, n])

    def hash_ngrams(runs: Sequence[np.ndarray]) -> np.ndarray:
        *_, (_, _, ngrams) = _iter_suffix_hashes(runs, vocab.value)
        return ngrams

    def merge_bucket(
        group_key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = _merge_counts(blocks, depth + 1, hash_ngrams)
        yield from pack_blocks(
            np.full(len(merged[0]), group_key[0].as_py()), merged
        ).to_batches()

    return group_by_bucket(
        _map_token_batches(encoded_df, vocab, count_batch, BLOCKS_SCHEMA)
    ).applyInArrow(merge_bucket, BLOCKS_SCHEMA)


def _frequent_ngrams(counts: DataFrame, min_freq: int, vocab: Broadcast) -> DataFrame:
    """Return n-grams seen at least `min_freq` times as candidate contexts for the next level."""

    def filter_frequent(_: int, runs: Sequence[np.ndarray], n: np.ndarray) -> pa.Table:
        idx = np.flatnonzero(n >= min_freq)
        *_, (_, suffix, ngram) = _iter_suffix_hashes(
            [codes[idx] for codes in runs], vocab.value
        )
        word = vocab.value.hashes(runs[-1][idx])
        return pa.table(
            {"context": ngram, "parent": suffix, "total": n[idx], "word": word}
        )

    return _map_count_blocks(counts, filter_frequent, _CONTEXTS)


def _rare_next_word_counts(
    bigram_counts: DataFrame, word_counts: DataFrame, vocab: Broadcast
) -> DataFrame:
    """Return per-bucket blocks of word counts for the unranked words that end a bigram."""

    def find_rare_words(
        bucket: int, runs: Sequence[np.ndarray], _: np.ndarray
    ) -> pa.Table:
        rare_codes = np.unique(
            runs[-1][vocab.value.ranks(runs[-1]) == vocab.value.size]
        )
        return pa.table(
            {"bucket": np.full(len(rare_codes), bucket), "gram": rare_codes}
        )

    def pack_counts(counts: pa.Table) -> Iterator[pa.Table]:
        yield pack_blocks(
            counts["bucket"].to_numpy(), _to_numpy_columns(counts, "gram", "n")
        )

    rare_df = _map_count_blocks(bigram_counts, find_rare_words, "bucket int, gram long")
    return map_tables(
        rare_df.join(word_counts, "gram").sortWithinPartitions("bucket"),
        pack_counts,
        BLOCKS_SCHEMA,
    )


def _replicate_to_buckets(contexts: DataFrame, vocab: Broadcast) -> DataFrame:
    """Replicate each context to every `bucket` that may contain one of its n-grams."""

    def replicate(rows: pa.Table) -> Iterator[pa.Table]:
        bucket, last_bucket = vocab.value.span(
            vocab.value.codes(rows["word"].to_numpy())
        )
        while len(rows):
            yield rows.append_column("bucket", pa.array(bucket))
            mask = bucket < last_bucket
            rows = rows.filter(mask)
            bucket = bucket[mask] + 1
            last_bucket = last_bucket[mask]

    return map_tables(
        contexts, replicate, ", ".join([*map(" ".join, contexts.dtypes), "bucket int"])
    )


def _word_counts(codes: np.ndarray, counts: pa.Table, vocab: _Vocabulary) -> np.ndarray:
    """Look up the unigram counts of words that end n-grams in one bucket."""
    n = vocab.counts(codes)
    rare_idx = np.flatnonzero(n == 0)
    n[rare_idx] = _look_up(codes[rare_idx], *unpack_blocks(counts, 2))
    return n


def _compute_divergence(
    candidates: DataFrame, counts: DataFrame, tokens: int, vocab: Broadcast
) -> DataFrame:
    """Compute each context's KL divergence from its parent and the `trust` that maximizes it.

    With a large vocabulary, raw counts always appear to diverge. Leave-one-out estimation scores
    each occurrence against the counts of the others, which removes divergence due to chance.
    """
    columns = candidates.columns

    def compute_gains(blocks: pa.Table, contexts: pa.Table) -> pa.Table:
        context_keys, parent, total, depths = _to_numpy_columns(
            contexts, "context", "parent", "total", "depth"
        )
        scale = (
            np.where(depths > 1, _look_up(parent, context_keys, total), tokens) - 1
        ) / (total - 1)
        gains = np.zeros((len(context_keys), len(_TRUSTS)))
        prev_level = None
        for depth in range(1, depths.max(initial=0) + 1):
            block_cols = unpack_blocks(blocks, depth + 2)
            repeated_idx = np.flatnonzero(block_cols[-1] > 1)
            *code_cols, n = (column[repeated_idx] for column in block_cols)
            *_, (context, suffix, ngram) = _iter_suffix_hashes(code_cols, vocab.value)
            state_idx = pd.Index(context_keys).get_indexer(context)
            matched = np.flatnonzero(state_idx >= 0)
            if prev_level:
                suffix_counts = _look_up(suffix[matched], *prev_level)
            else:
                suffix_counts = _word_counts(
                    code_cols[-1][matched], blocks, vocab.value
                )
            prev_level = (ngram, n)
            state_idx = state_idx[matched]
            n = n[matched]
            ratio = scale[state_idx] * (n - 1) / (suffix_counts - 1)
            for gain, interp_weight in zip(gains.T, _TRUSTS, strict=True):
                gain += np.bincount(
                    state_idx,
                    n * np.log1p(ratio * (interp_weight / (1 - interp_weight))),
                    len(context_keys),
                )
        nonzero_idx = np.flatnonzero(gains.any(axis=1))
        contexts = contexts.select(columns).take(nonzero_idx)
        gains = gains[nonzero_idx]
        # If a context is confined to one bucket, only its best interpolation weight's gain matters.
        is_local = np.equal(
            *vocab.value.span(vocab.value.codes(contexts["word"].to_numpy()))
        )
        divergences = gains / total[nonzero_idx, None] + np.log1p(-np.array(_TRUSTS))
        gains[
            is_local[:, None] & (divergences < divergences.max(axis=1, keepdims=True))
        ] = 0
        group_ids = np.repeat(np.arange(len(nonzero_idx)), len(_TRUSTS))
        return contexts.append_column(
            "gains", group_into_lists(gains.ravel(), group_ids, len(nonzero_idx))
        )

    options = []
    gains = [lit(0.0), *(F.sum(F.col("gains")[i]) for i in range(len(_TRUSTS)))]
    for gain, interp_weight in zip(gains, (0.0, *_TRUSTS), strict=True):
        divergence = gain / F.col("total") + math.log1p(-interp_weight)
        options.append(
            struct(divergence.alias("divergence"), lit(interp_weight).alias("trust"))
        )
    cogrouped = group_by_bucket(counts).cogroup(
        group_by_bucket(_replicate_to_buckets(candidates, vocab))
    )
    gains_df = cogrouped.applyInArrow(
        compute_gains, f"{_CONTEXTS}, depth int, gains array<double>"
    )
    return (
        gains_df.groupBy(columns)
        .agg(greatest(*options).alias("best"))
        .select(*columns, "best.*")
    )


def _prune(
    divergence_df: DataFrame, num_levels: int, min_divergence: float
) -> DataFrame:
    """Keep the contexts that meet `min_divergence`, plus their ancestors, as the tree's states."""
    retained = []
    for depth in range(num_levels, 0, -1):
        level_df = divergence_df.where(F.col("depth") == depth)
        condition = F.col("divergence") >= min_divergence
        if retained:
            parents = (
                retained[0].selectExpr("parent AS context", "true AS needed").distinct()
            )
            level_df = level_df.join(parents, "context", "left")
            condition = condition | F.col("needed")
        states = level_df.where(condition).select(
            "context", "parent", "total", "word", "trust"
        )
        retained.insert(0, snapshot(states))
    return union_all(retained)


def _word_weights(word_counts: DataFrame) -> DataFrame:
    return word_counts.selectExpr(
        "gram AS key", "n", "log10(n + 1) AS base_score", "log10(n + 1) AS score"
    )


def _ngram_weights(
    counts: pa.Table,
    states: pa.Table,
    vocab: _Vocabulary,
    num_levels: int,
    unseen_prob: float,
) -> pa.Table:
    """Return `key`, count `n` and `score` for each n-gram in a bucket whose context is a state."""
    context_keys, totals, interp_weights = _to_numpy_columns(
        states, "context", "total", "trust"
    )
    weights, prev_level = [], None
    for depth in range(1, num_levels + 1):
        *code_cols, n = unpack_blocks(counts, depth + 2)
        *_, (context, suffix, ngram) = _iter_suffix_hashes(code_cols, vocab)
        state_idx = pd.Index(context_keys).get_indexer(context)
        matched = np.flatnonzero(state_idx >= 0)
        if prev_level:
            suffix_prob = _look_up(suffix[matched], *prev_level)
        else:
            suffix_prob = (
                _word_counts(code_cols[-1][matched], counts, vocab) + 1
            ) * unseen_prob
        state_idx = state_idx[matched]
        ngram = ngram[matched]
        n = n[matched]
        backoff_prob = (1 - interp_weights[state_idx]) * suffix_prob
        prob = interp_weights[state_idx] * n / totals[state_idx] + backoff_prob
        weights.append(
            pa.table({"key": ngram, "n": n, "score": np.log10(prob / backoff_prob)})
        )
        prev_level = ngram, prob
    return pa.concat_tables(weights)


def _score_frequent_words(
    texts: pa.StringArray, vocab: _Vocabulary, size: int, unseen_log_prob: float
) -> pa.StructArray:
    """Compute each text's partial unigram score from the `size` most frequent words.

    The result also holds the hashes of the remaining words (`rest`) and the token `codes`.
    """
    ids, hashes, offsets = _tokenize(texts)
    codes = vocab.codes(hashes)
    n_tokens = np.diff(offsets)
    weights = np.log10(np.where(vocab.ranks(codes) < size, vocab.counts(codes), 0) + 1)[
        ids
    ]
    tail_idx = np.flatnonzero(weights == 0)
    tail_offsets = np.searchsorted(tail_idx, offsets).astype(np.int32)
    return make_struct_array(
        n_tokens=n_tokens,
        n_known=n_tokens - np.diff(tail_offsets),
        base_score=n_tokens * unseen_log_prob + np.add.reduceat(weights, offsets[:-1]),
        rest=pa.ListArray.from_arrays(tail_offsets, hashes[ids[tail_idx]]),
        codes=to_varints(codes[ids], offsets),
    )


def _score_by_join(keys_df: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Join words to their weights on `key` and aggregate per `row`.

    Words that were too rare in training to be scored map-side may still be frequent here and skew
    the join. These hot keys are detected with a heavy-hitters sketch and salted.
    """
    heavy_hitters = find_heavy_hitters(
        keys_df.select(xxhash64("key").alias("hash")), "hash", 1 / HOT_KEYS
    )
    hot_hashes = [
        row.hash for row in heavy_hitters.collect() if row.approx_rows >= MIN_HOT_ROWS
    ]
    weighted_df = salted_join(
        keys_df, _word_weights(model.words), "key", "left", hot_hashes
    )
    return weighted_df.groupBy("row").agg(
        count_if(F.col("base_score") > 0).alias("rest_n_known"),
        F.sum("base_score").alias("rest_base_score"),
    )


def _bucket_salt_factors(rows: DataFrame, vocab: Broadcast) -> np.ndarray:
    """Compute each bucket's salt factor so that a hot bigram cannot overload a single task."""

    def count_batch(tokens: Tokens) -> Iterator[pa.Table]:
        n = np.bincount(vocab.value.bucket(np.roll(tokens.codes, 1), tokens.codes))
        yield pa.table({"bucket": np.flatnonzero(n), "n": n[n > 0]})

    counts = _map_token_batches(
        rows.select("codes"), vocab, count_batch, "bucket int, n long"
    )
    bucket, n = _to_numpy_columns(
        counts.groupBy("bucket").sum("n").toArrow(), "bucket", "sum(n)"
    )
    target_size = np.clip(
        n.sum() / get_shuffle_partitions(rows.sparkSession),
        MIN_HOT_ROWS,
        _BUCKET_TOKENS,
    )
    salt_factors = np.zeros(vocab.value.buckets, np.int64)
    salt_factors[bucket] = np.maximum(np.round(n / target_size), 1)
    return salt_factors


def _score_in_buckets(rows: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Sum context and n-gram weights to get each `row`'s `gain` over its unigram score.

    Each token is shuffled to its bucket once, with the longest history that may match a state. A
    bucket emits one partial sum per text, so with many buckets there is nearly one per token. To
    limit disk usage, buckets are scored in a few passes. Each pass aggregates to one row per text
    and deletes its shuffle files before the next starts.
    """
    spark, vocab = rows.sparkSession, model.codebook
    num_levels = model.depth
    unseen_prob = model.unseen_probability
    if not num_levels:
        return create_small_dataframe(spark, [], "row long, gain double")
    broadcast_filter = spark.sparkContext.broadcast(
        BloomFilter(model.states, "context")
    )
    salt_factors = _bucket_salt_factors(rows, vocab)
    salt_offsets = np.cumsum(salt_factors) - salt_factors

    def partition_tokens(tokens: Tokens, text_row_ids: pa.Array) -> Iterator[pa.Table]:
        row_ids = np.repeat(text_row_ids.to_numpy(), tokens.counts)
        match_depth = np.zeros(len(row_ids), np.int32)
        for parent_depth, (valid, context, _) in enumerate(
            tokens.histories(num_levels)
        ):
            idx = np.flatnonzero(valid & (match_depth == parent_depth))
            match_depth[idx] += broadcast_filter.value.passes(context[idx])
        for depth in range(1, num_levels + 1):
            idx = np.flatnonzero(match_depth == depth)
            code_cols = tokens.runs(idx, depth)
            bucket = vocab.value.bucket(*code_cols[-2:])
            yield pack_blocks(
                salt_offsets[bucket] + idx * salt_factors[bucket] // len(row_ids),
                [row_ids[idx], *code_cols],
            )

    def score_bucket(blocks: pa.Table, states: pa.Table) -> pa.Table:
        queries = blocks.filter(blocks["asked"])
        counts = blocks.filter(pc.invert(blocks["asked"]))
        weights = _ngram_weights(counts, states, vocab.value, num_levels, unseen_prob)
        context_keys, interp_weights = _to_numpy_columns(states, "context", "trust")
        context_lookup = _make_lookup(context_keys, np.log10(1 - interp_weights))
        ngram_lookup = _make_lookup(*_to_numpy_columns(weights, "key", "score"))
        partial_sums = []
        for depth in range(1, num_levels + 1):
            row_ids, *code_cols = unpack_blocks(queries, depth + 2)
            hashes = _iter_suffix_hashes(code_cols, vocab.value)
            gain = sum(
                context_lookup(context) + ngram_lookup(ngram)
                for context, _, ngram in hashes
            )
            # Tokens from the same text are contiguous within a block.
            starts = run_starts(row_ids)
            partial_sums.append((row_ids[starts], np.add.reduceat(gain, starts)))
        row_ids, gain = map(np.concatenate, zip(*partial_sums))
        idx, gain = _sum_by(row_ids, gain)
        ranges, group_ids = np.unique(
            row_ids[idx] // _ROWS_PER_RANGE, return_inverse=True
        )
        row_offsets = (row_ids[idx] % _ROWS_PER_RANGE).astype(np.int16)
        lists = [
            group_into_lists(values, group_ids, len(ranges))
            for values in (row_offsets, gain)
        ]
        return pa.table([ranges, *lists], ["range", "place", "gain"])

    source_buckets = np.repeat(np.arange(len(salt_factors)), salt_factors).tolist()
    salt_mapping = broadcast(
        create_small_dataframe(spark, enumerate(source_buckets), "copy int, bucket int")
    )
    counts, states = (
        df.join(salt_mapping, "bucket")
        .drop("bucket")
        .withColumnRenamed("copy", "bucket")
        for df in (
            model.counts,
            _replicate_to_buckets(model.states.drop("parent"), vocab).drop("word"),
        )
    )
    num_partitions = get_shuffle_partitions(spark)
    num_passes = min(max(len(source_buckets) // num_partitions, 1), _MAX_WAVES)
    results = []
    with ScratchDirectory(spark) as scratch, shuffles_released(spark):
        queries, states = map(
            scratch.snapshot,
            (_map_token_batches(rows, vocab, partition_tokens, BLOCKS_SCHEMA), states),
        )
        queries = queries.withColumn("asked", lit(True))
        blocks = queries.unionByName(counts.withColumn("asked", lit(False)))
        for pass_idx in range(num_passes):
            # Give every pass buckets for all shuffle partitions.
            condition = f"(bucket DIV {num_partitions}) % {num_passes} = {pass_idx}"
            cogrouped = group_by_bucket(blocks.where(condition)).cogroup(
                group_by_bucket(states.where(condition))
            )
            results.append(
                snapshot(
                    _sum_gains(cogrouped.applyInArrow(score_bucket, _PARTIAL_GAINS))
                )
            )
    return union_all(results).groupBy("row").agg(F.sum("gain").alias("gain"))


def _sum_gains(partial_gains: DataFrame) -> DataFrame:
    """Sum `gain` per `row`, dropping zero totals. Each row ID range uses one fixed-size array."""
    range_size = _ROWS_PER_RANGE

    def sum_range(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(range_size)
        for batch in batches:
            row_offsets, gain = (
                batch[name].flatten().to_numpy() for name in ("place", "gain")
            )
            sums += np.bincount(row_offsets, gain, range_size)
        idx = np.flatnonzero(sums)
        yield pa.record_batch(
            {"row": key[0].as_py() * range_size + idx, "gain": sums[idx]}
        )

    return partial_gains.groupBy("range").applyInArrow(
        sum_range, "row long, gain double"
    )
