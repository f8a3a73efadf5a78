"""Batched byte-level BPE encoding that tokenizes each distinct word only once."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wickline.llm.arrays import counts_to_offsets
from wickline.llm.text import binary_array, flat_bytes, is_space, sanitize_utf8

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 256


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether the tokenizer is known to encode each word, with its leading whitespace, independently."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            definition["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not any(token["rstrip"] for token in definition["added_tokens"])
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries, where whitespace follows a known non-whitespace character. No token can span these."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 32)
    # Non-ASCII whitespace has the UTF-8 lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class BatchEncoder:
    """Encodes texts to the same token ids as the `tokenizers` library, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_spaces(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Nulls are treated as empty, and invalid UTF-8 as U+FFFD."""
        texts = sanitize_utf8(texts).fill_null("")
        if not self._by_words:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), counts_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, text_offsets = flat_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        id_bytes, id_offsets = flat_bytes(
            self._look_up(binary_array(data, word_offsets))
        )
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids(self, text: str | tuple[str, ...]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, tuple),
            "add_special_tokens": False,
        }
        return np.array(
            self._tokenizer.encode_batch_fast([text], **options)[0].ids, ID_TYPE
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Caches the first words seen, which include the frequent ones."""
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._tokenize(dict_encoded.dictionary[n_cached:])]
        )
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(dict_encoded.indices[n_cached:])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], pa.binary())
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        ids = np.concatenate(
            [self._ids(batch) for batch in batched(strings, _WORDS_PER_CALL)]
        )
        return binary_array(
            ids,
            np.searchsorted(
                counts_to_offsets(self._token_bytes[ids]), flat_bytes(words)[1]
            ),
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> BatchEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process so that tasks share its word cache."""
    return BatchEncoder(definition)
