"""Word shingles as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from closebook.llm.arrays import (
    GOLDEN_RATIO_MULTIPLIER,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

SHINGLE_WORDS = 5


def hash_shingles(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashes for all ``shingle_size``-word shingles, including duplicates, and per-text offsets.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than ``shingle_size``
    yields one shingle of all its words, and a text with no words yields none.
    """
    word_hashes, word_offsets = _hash_words(texts)
    word_counts = np.diff(word_offsets)
    starts = lengths_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes *= GOLDEN_RATIO_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return mix(hashes[concat_ranges(starts[:-1], shingle_counts)]), lengths_to_offsets(
        shingle_counts
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )
