"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tillsift.llm.tasks import flat_map_texts
from tillsift.llm.texts import strings_of, strings_from_utf8

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BATCH_BYTES = 2 << 20
_MEMO_BYTES = 32 << 20
_MEMO_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})


def token_pieces(
    docs: DataFrame, max_length: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into pieces of at most `max_length`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian unsigned 32-bit integers. Only documents over `max_length` are split, and
    only their first piece may be shorter. A null or empty text yields one piece containing
    `end_id`. Duplicate rows yield duplicate pieces, null document ids are preserved, and other
    columns are ignored.

    The tokenizer is a `tokenizers` file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`. It is
    read on the driver and broadcast to the executors.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    definition = docs.sparkSession.sparkContext.broadcast(Path(path).read_text("utf-8"))

    def tokenize_batch(texts: pa.StringArray, doc_ids: pa.Array) -> Iterator[dict]:
        ids, offsets = _get_encoder(definition.value).encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // max_length)
        doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
        piece_idx = (
            np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
        )
        end = (
            doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
        )
        length = np.minimum(end, max_length)
        byte_offsets = np.cumsum(np.append(0, length)) * ID_TYPE.itemsize
        yield {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx,
            "start": end - length,
            "length": length,
            "ids": strings_of(ids.view(np.uint8), byte_offsets).view(pa.binary()),
        }

    return flat_map_texts(
        docs.select("text", "doc_id"), tokenize_batch, _PIECE_SCHEMA, _BATCH_BYTES
    )


class Encoder:
    """Tokenizer wrapper with a size-bounded cache of token ids per word.

    Byte-level BPE never merges across pre-tokenizer boundaries, so a text can be split at those
    boundaries and each distinct word encoded once. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = _splits_on_word_boundaries(tokenizer)
        self._memo = _MEMO_SCHEMA.empty_table()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._by_word:
            ids = [self._encode_one(text).ids for text in texts.to_pylist()]
            return np.fromiter(chain(*ids), ID_TYPE), np.cumsum([0, *map(len, ids)])
        data, text_offsets = strings_from_utf8(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        encoded = self._look_up(strings_of(data, word_offsets))
        id_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy().astype(ID_TYPE, copy=False), id_offsets.astype(
            np.int64
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word, encoding and storing any cache misses.

        The hash table is built on the batch's words and probed with the cached words, which avoids
        building one for the whole cache.
        """
        batch = words.dictionary_encode()
        batch_idx = pc.index_in(self._memo["word"], batch.dictionary)
        hit_idx = batch_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(batch.dictionary)), hit_idx)
        new_words = batch.dictionary.take(miss_idx)
        encoded = map(
            self._encode_words, batched(new_words.to_numpy(zero_copy_only=False), 512)
        )
        new_entries = pa.concat_tables(
            [_MEMO_SCHEMA.empty_table(), *encoded]
        ).combine_chunks()
        ids = pa.concat_tables([self._memo.filter(batch_idx.is_valid()), new_entries])[
            "ids"
        ]
        if self._memo.nbytes > _MEMO_BYTES:
            # Evict the newer half of the cache, since the most frequent words are seen first.
            self._memo = self._memo[: len(self._memo) // 2].combine_chunks()
        if len(new_entries):
            self._memo = pa.concat_tables([self._memo, new_entries])
        row_idx = np.argsort(np.concatenate([hit_idx, miss_idx]))
        return ids.combine_chunks().take(row_idx[batch.indices.to_numpy()])

    def _encode_words(self, words: tuple[str, ...]) -> pa.Table:
        encoding = self._encode_one(words, is_pretokenized=True)
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ids = pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
        return pa.table([words, ids], schema=_MEMO_SCHEMA)

    def _encode_one(self, source: str | tuple[str, ...], **options):
        return self._tokenizer.encode(source, add_special_tokens=False, **options)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one shared encoder per worker process, so its cache is reused across tasks."""
    return Encoder(Tokenizer.from_str(definition))


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is guaranteed to split wherever `_find_word_boundaries` does."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n,.")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level BPE regex always splits, regardless of context.

    These fall before a space followed by a non-whitespace character, and between an ASCII letter
    and a comma, period or newline.
    """
    previous, current = data[:-1], data[1:]
    # In UTF-8, every non-ASCII whitespace character starts with C2, E1, E2 or E3.
    is_non_space = (
        (current > 0x20) & (current != 0xC2) & ((current < 0xE1) | (current > 0xE3))
    )
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = after_letter & (
        (current == ord(",")) | (current == ord(".")) | (current == ord("\n"))
    )
    mask[:-2] |= (previous == ord(" ")) & is_non_space
    mask[text_offsets] = True
    return np.flatnonzero(mask)
