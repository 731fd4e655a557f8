"""Deduplicate passages by hashing sliding windows (spans) of consecutive sentences."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnotnull,
    struct,
    when,
)

from tillsift.llm.tasks import document_key, flat_map_texts, with_struct_fields
from tillsift.llm.texts import (
    extend_hashes,
    hash_strings,
    split_words,
    make_struct_array,
)
from tillsift.operators.frames import get_unused_column_name
from tillsift.operators.skew import find_hot_key_hashes, salted_join
from tillsift.sources.scratch import ScratchDirectory, snapshot

# Terminal punctuation followed by whitespace, a line break, or a CJK sentence terminator.
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]{0,3}\s+|[\n。！？]\s*""", re.ASCII)
_WORD = re.compile(r"\S+", re.ASCII)

# Longer sentences are treated as run-ons and split into chunks of up to `_WINNOWING_WINDOW` words.
MAX_SENTENCE_WORDS = 50
_WINNOWING_WINDOW = 8


@dataclass(frozen=True)
class SpanConfig:
    """Length settings for the span that starts at each sentence.

    A span normally has `sentences` sentences. It is extended to at least `min_words` words, since
    shorter spans repeat by chance, and ends early once it reaches `enough_words`, so that passages
    of one or two long sentences are also detected.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 20

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(f"no span can have this shape: {self}")


def remove_duplicate_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove sentences covered by duplicate spans from `text`, keeping the first occurrence.

    Spans are compared by a 64-bit hash of their words. The first occurrence is the earliest one in
    the document with the lowest id. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.

    Adds `n_removed_sentences`, `n_removed_chars` and `removed`, the `start` and exclusive `end` of
    each removed range as code point offsets into the original text. All rows are retained, even if
    their text becomes empty. Null texts and texts without duplicates are unchanged.
    """
    key_col = get_unused_column_name(docs, "_key")
    spans_col = get_unused_column_name(docs, "_spans")
    with ScratchDirectory(docs.sparkSession) as scratch:
        duplicates = _find_duplicate_spans(
            scratch.snapshot(sentence_spans(docs, config)), scratch
        )
        by_document = duplicates.groupBy(col("key").alias(key_col))
        doc_spans = snapshot(
            by_document.agg(collect_set(struct("first", "end")).alias(spans_col))
        )
    joined = docs.withColumn(key_col, document_key()).join(doc_spans, key_col, "left")

    remove_sentences_udf = arrow_udf(
        _remove_sentences,
        "text string, n_removed_sentences long, n_removed_chars long,"
        " removed array<struct<start: long, end: long>>",
    )
    result = remove_sentences_udf(when(isnotnull(spans_col), col("text")), spans_col)
    result_with_fallback = result.withField("text", coalesce(result["text"], "text"))
    return with_struct_fields(joined, result_with_fallback).drop(key_col, spans_col)


def sentence_spans(docs: DataFrame, config: SpanConfig = SpanConfig()) -> DataFrame:
    """Return one row per span: `hash`, document `key` and the sentence range [`first`, `end`)."""

    def hash_spans(texts: pa.StringArray, keys: pa.Array) -> Iterator[dict]:
        sentences = pa.array(
            map(split_sentences, texts.to_pylist()), pa.list_(pa.string())
        )
        offsets = sentences.offsets.to_numpy()
        text_indices = pc.list_parent_indices(sentences).to_numpy()
        words = split_words(sentences.values)
        normalized = pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, words.values), " "
        )

        def find_span_ends(n_words: int) -> np.ndarray:
            return np.searchsorted(words.bounds, words.bounds[:-1] + n_words)

        end = np.arange(len(text_indices)) + config.sentences
        end = np.clip(
            end, find_span_ends(config.min_words), find_span_ends(config.enough_words)
        )
        first = np.flatnonzero((end <= offsets[text_indices + 1]) & (words.counts > 0))
        text_start = offsets[text_indices[first]]
        yield {
            "hash": _hash_ranges(hash_strings(normalized), first, end[first]).view(
                np.int64
            ),
            "key": keys.take(text_indices[first]),
            "first": first - text_start,
            "end": end[first] - text_start,
        }

    keyed = docs.select("text", document_key().alias("key"))
    key_type = keyed.schema["key"].dataType.simpleString()
    return flat_map_texts(
        keyed, hash_spans, f"hash long, key {key_type}, first int, end int"
    )


def split_sentences(text: str) -> list[str]:
    """Split `text` into sentences, keeping trailing whitespace so they concatenate back to it.

    Long unpunctuated text, such as a transcript, is split into chunks that are treated as
    sentences. With the default config, any duplicate of over 50 words in it contains a full span.
    """
    ends = [match.end() for match in _SENTENCE_END.finditer(text)]
    return [
        chunk
        for sentence in _split_at(text, ends)
        for chunk in _split_long_sentence(sentence)
    ]


def _split_long_sentence(sentence: str) -> list[str]:
    """Split before the word with the minimum hash in each window, as in winnowing.

    Boundaries depend only on nearby words, so a passage is split the same way wherever it occurs.
    """
    words = sentence.encode().split() if len(sentence) > 2 * MAX_SENTENCE_WORDS else ()
    if len(words) <= MAX_SENTENCE_WORDS:
        return [sentence]
    windows = sliding_window_view(
        np.fromiter(map(crc32, words), np.uint32), _WINNOWING_WINDOW
    )
    anchors = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    starts = [match.start() for match in _WORD.finditer(sentence)]
    return _split_at(
        sentence, [starts[anchor] for anchor in anchors.tolist() if anchor]
    )


def _split_at(text: str, offsets: list[int]) -> list[str]:
    return [
        text[start:end]
        for start, end in pairwise([0, *offsets, len(text)])
        if end > start
    ]


def _hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    combined = hashes[starts]
    for step in range(1, np.max(ends - starts, initial=0)):
        active = np.flatnonzero(starts + step < ends)
        combined[active] = extend_hashes(
            combined[active], hashes[starts[active] + step]
        )
    return combined


def _find_duplicate_spans(spans: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return all spans except the first occurrence of each hash.

    Counts and minima are partially aggregated before each shuffle, and hot hashes are salted, so a
    passage shared by many documents never ends up in a single task.
    """
    dup_hashes = scratch.snapshot(spans.groupBy("hash").count().filter("count > 1"))
    hot_keys = find_hot_key_hashes(dup_hashes, "hash", "count")
    repeated = scratch.snapshot(
        salted_join(spans, dup_hashes.select("hash"), "hash", "left_semi", hot_keys)
    )
    position = struct("key", "first")
    first_seen = scratch.snapshot(
        repeated.groupBy("hash").agg(F.min(position).alias("origin"))
    )
    return salted_join(repeated, first_seen, "hash", "inner", hot_keys).filter(
        position != col("origin")
    )


def _remove_sentences(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = [None] * len(texts)
    counts = [0] * len(texts)
    removed = [[]] * len(texts)
    for row in pc.indices_nonzero(texts.is_valid()).to_pylist():
        sentences = np.array(split_sentences(texts[row].as_py()), object)
        is_duplicate = np.zeros(len(sentences), bool)
        for first, end in zip(
            *(field.to_numpy() for field in spans[row].values.flatten())
        ):
            is_duplicate[first:end] = True
        offsets = np.cumsum([0, *map(len, sentences)])
        boundaries = offsets[
            np.diff(is_duplicate, prepend=False, append=False)
        ].tolist()
        cleaned[row], counts[row] = "".join(sentences[~is_duplicate]), int(
            is_duplicate.sum()
        )
        removed[row] = list(zip(boundaries[::2], boundaries[1::2], strict=True))
    return make_struct_array(
        text=pa.array(cleaned, texts.type),
        n_removed_sentences=pa.array(counts, pa.int64()),
        n_removed_chars=pa.array(
            [sum(b - a for a, b in ranges) for ranges in removed], pa.int64()
        ),
        removed=pa.array(
            removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
    )
