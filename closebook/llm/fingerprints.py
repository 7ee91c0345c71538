"""Compact fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once and assigned to a single
bin. Empty bins are filled by optimal densification (Shrivastava, 2017), and only the lowest bits of each bin are
stored (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    lit,
    sequence,
    shiftright,
    substr,
    transform,
)

from closebook.functions.columns import ColumnOrName, column
from closebook.llm.arrays import binary_column, mix, lengths_to_run_ids
from closebook.llm.blocks import map_text_column
from closebook.llm.documents import select_texts
from closebook.llm.shingles import SHINGLE_WORDS, hash_shingles

EMPTY_BIN = np.iinfo(np.uint64).max

# Fingerprints are compared in chunks of this many bits.
CHUNK_BITS = 32

# Maximum number of bins for which the probe table is precomputed, since its size is quadratic in the bin count.
MAX_TABULATED_BINS = 1024


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares MinHash fingerprints of ``bins`` values with ``bits`` bits each.

    Identical texts have identical fingerprints. Null, empty and blank texts all share one, so their similarity is 1.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % CHUNK_BITS
        ):
            raise ValueError(
                f"bits must be 1, 2, 4 or 8, and bins * bits a multiple of {CHUNK_BITS}"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of ``text`` as a binary column."""
        return map_text_column(text, self.fingerprints_of, "binary")

    def similarity(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints, correcting for random collisions."""
        chunk_bytes = CHUNK_BITS // 8
        collision_prob = 2.0**-self.bits
        low_bit_mask = sum(1 << shift for shift in range(0, CHUNK_BITS, self.bits))

        def xor_chunks(position: Column) -> Column:
            chunks = (
                substr(column(value), position, lit(chunk_bytes))
                for value in (left, right)
            )
            left_chunk, right_chunk = (
                conv(F.hex(chunk), 16, 10).cast("bigint") for chunk in chunks
            )
            return left_chunk.bitwiseXOR(right_chunk)

        def add_mismatches(acc: Column, diff_bits: Column) -> Column:
            for power in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(shiftright(diff_bits, 2**power))
            return acc + bit_count(diff_bits.bitwiseAND(low_bit_mask))

        positions = sequence(lit(1), lit(self.bins * self.bits // 8), lit(chunk_bytes))
        # Spark re-evaluates an expression at every reference inside a lambda, so decode the chunks in a separate step.
        match_rate = (
            1
            - aggregate(transform(positions, xor_chunks), lit(0), add_mismatches)
            / self.bins
        )
        return greatest((match_rate - collision_prob) / (1 - collision_prob), lit(0.0))

    def fingerprints_of(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        min_hashes = np.full(len(texts) * self.bins, EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes,
            lengths_to_run_ids(np.diff(offsets)) * self.bins + self._bin_of(hashes),
            hashes,
        )
        low_bytes = (
            self._densify(min_hashes.reshape(-1, self.bins))
            .astype(np.uint8)
            .reshape(-1, 1)
        )
        packed = np.packbits(np.unpackbits(low_bytes, axis=1)[:, -self.bits :])
        return binary_column(
            packed, np.arange(len(texts) + 1) * (self.bins * self.bits // 8)
        ).cast(pa.binary())

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to bins by their high bits, so the stored low bits stay uniformly distributed."""
        return ((hashes >> 32) * self.bins >> 32).astype(np.int64)

    def _donors(self, attempt: int | np.ndarray) -> np.ndarray:
        """Return the source bin that each bin probes at ``attempt``, which is a scalar or a per-bin array."""
        return self._bin_of(
            mix(np.arange(self.bins, dtype=np.uint64) + attempt * self.bins)
        )

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        Each bin has its own pseudorandom sequence, shared by all texts. A short text would need hundreds of probes,
        so the first successful attempt is looked up in a precomputed table.
        """
        if self.bins > MAX_TABULATED_BINS:
            return self._densify_stepwise(min_hashes)
        is_filled = min_hashes != EMPTY_BIN
        probe_table = _build_first_probe_table(self)
        attempts = np.zeros_like(min_hashes)
        for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
            attempts[row] = probe_table[is_filled[row]].min(axis=0)
        return np.where(
            is_filled,
            min_hashes,
            np.take_along_axis(min_hashes, self._donors(attempts), axis=1),
        )

    def _densify_stepwise(self, min_hashes: np.ndarray) -> np.ndarray:
        dense = min_hashes.copy()
        is_empty = min_hashes == EMPTY_BIN
        rows, bins = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
        attempts = count(1)
        while len(rows):
            dense[rows, bins] = probed_hashes = min_hashes[
                rows, self._donors(next(attempts))[bins]
            ]
            rows = rows[probed_hashes == EMPTY_BIN]
            bins = bins[probed_hashes == EMPTY_BIN]
        return dense


@cache
def _build_first_probe_table(hasher: MinHasher) -> np.ndarray:
    """Build a lookup table whose ``[source, bin]`` entry is the first attempt at which ``bin`` probes ``source``."""
    probe_table = np.zeros((hasher.bins, hasher.bins), np.uint32)
    bins = np.arange(hasher.bins)
    attempt, remaining = 0, probe_table.size
    while remaining:
        attempt += 1
        source_bins = hasher._donors(attempt)
        is_new = probe_table[source_bins, bins] == 0
        probe_table[source_bins[is_new], bins[is_new]] = attempt
        remaining -= is_new.sum()
    return probe_table.astype(np.min_scalar_type(attempt))


def fingerprint_documents(
    docs: DataFrame, hasher: MinHasher | None = None
) -> DataFrame:
    """Return each ``doc_id`` with the binary ``fingerprint`` of its full text; null and blank texts share one.

    See ``closebook.llm`` for how null ids, duplicate rows, extra columns, very long texts and empty tables are handled.
    """
    return select_texts(docs).select(
        "doc_id", (hasher or MinHasher()).fingerprint("text").alias("fingerprint")
    )
