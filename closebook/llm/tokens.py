"""Text tokenization using a ``tokenizers`` vocabulary file.

Tables store token ids as binary values of little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from closebook.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    sorted_distinct,
)
from closebook.llm.characters import decode_texts

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_FILE = "byte_bpe_50k.json"
DEFAULT_END_ID = 2

# Larger than the default block size, because the whole word cache is re-indexed for each block.
ENCODING_BLOCK_BYTES = 2 << 20
WORD_CACHE_BYTES = 4 << 20
WORDS_PER_CALL = 256

WORD_WHITESPACE = b" \n"
WORD_PUNCTUATION = b".,;:!?"
ASCII_LETTERS = bytes(byte for byte in range(128) if chr(byte).isalpha())

# UTF-8 lead bytes of all non-ASCII whitespace characters, keyed by encoded length.
WHITESPACE_LEAD_BYTES = {2: b"\xc2", 3: b"\xe1\xe2\xe3"}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized to executors with the job, and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int = DEFAULT_END_ID

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, end_id: int = DEFAULT_END_ID
    ) -> Vocabulary:
        """Load a ``tokenizers`` file. Defaults to the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
        vocab_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        return cls(vocab_path.read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        token_ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _TextEncoder:
    """Encoder that passes each text to the tokenizer unchanged."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one text per batch to keep the tokenizer single-threaded, since Spark already runs a task per core."""
        batches = ([text] for text in decode_texts(texts))
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0]
            for batch in batches
        )
        token_ids = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        return np.concatenate(
            [np.empty(0, TOKEN_DTYPE), *token_ids]
        ), lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64))


class _WordEncoder(_TextEncoder):
    """Encoder that caches token ids per distinct word, for byte-level tokenizers whose tokens never span words."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = self._ids = pa.array([], pa.large_binary())
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        split_points = sorted_distinct(np.concatenate([offsets, _find_word_ends(data)]))
        cache_indices = self._learn(binary_column(data, split_points))
        id_bytes, word_offsets = flatten_bytes(self._ids.take(cache_indices))
        return (
            id_bytes.view(TOKEN_DTYPE),
            word_offsets[np.searchsorted(split_points, offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Cache new words and return each word's cache index.

        The newest entries are evicted first, because frequent words tend to be seen early.
        """
        n_retained = (
            int(
                np.searchsorted(
                    flatten_bytes(self._words)[1], WORD_CACHE_BYTES, "right"
                )
            )
            - 1
        )
        encoded = pa.concat_arrays(
            [self._words[:n_retained], words]
        ).dictionary_encode()
        new_ids = self._tokenize(encoded.dictionary[n_retained:])
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids[:n_retained], new_ids]
        )
        return encoded.indices[n_retained:]

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Words are concatenated wherever the tokenizer is guaranteed to split them again, and the word boundaries are
        recovered from the token lengths.
        """
        data, offsets = flatten_bytes(words)
        unsafe_boundaries = np.setdiff1d(
            offsets, _find_word_ends(data), assume_unique=True
        )
        split_points = sorted_distinct(
            np.concatenate([unsafe_boundaries, offsets[::WORDS_PER_CALL]])
        )
        token_ids, _ = super().encode(binary_column(data, split_points))
        return binary_column(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _TextEncoder:
    """Return an encoder, cached per Python worker so that it and its word cache are reused across tasks."""
    return (
        _WordEncoder(definition)
        if _splits_at_word_boundaries(json.loads(definition))
        else _TextEncoder(definition)
    )


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether a tokenizer splits on the standard byte-level regex without any other preprocessing."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_plain, definition["added_tokens"]))
    )


def _is_plain(added_token: dict) -> bool:
    content = added_token["content"].encode()
    strips_whitespace = added_token["lstrip"] or added_token["rstrip"]
    return (
        content.isascii()
        and not strips_whitespace
        and set(content).isdisjoint(WORD_WHITESPACE + WORD_PUNCTUATION)
    )


def _isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    lookup_table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return positions where the byte-level regex is guaranteed to split.

    These are at the start of a whitespace run, or at punctuation that follows a letter.
    """
    positions = (
        np.flatnonzero(_isin_bytes(data[1:], WORD_WHITESPACE + WORD_PUNCTUATION)) + 1
    )
    previous_bytes = data[positions - 1]
    follows_non_space = previous_bytes > ord(" ")
    for length, lead_bytes in WHITESPACE_LEAD_BYTES.items():
        follows_non_space &= ~_isin_bytes(
            data.take(positions - length, mode="clip"), lead_bytes
        )
    return positions[
        _isin_bytes(previous_bytes, ASCII_LETTERS)
        | (follows_non_space & _isin_bytes(data[positions], WORD_WHITESPACE))
    ]
