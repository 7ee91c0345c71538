"""Vectorized word tokenization, with offsets and hashed features for tagging."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.arrays import (
    GOLDEN_RATIO_MULTIPLIER,
    list_column,
    mix,
    lengths_to_run_ids,
)
from closebook.llm.characters import SEPARATOR, to_folded_code_points

PREFIX_LENGTHS = (4, 5, 6)
SUFFIX_LENGTH = 5
FEATURE_BITS = 22


class Words:
    """A batch of texts tokenized into words: lowercased runs of letters, marks and digits."""

    def __init__(self, texts: pa.Array):
        code_points, self.text_offsets = to_folded_code_points(texts)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(code_points != SEPARATOR, prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.rows = lengths_to_run_ids(np.diff(self.offsets))
        self.is_first = np.diff(self.rows, prepend=-1) != 0
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            _powers(int(GOLDEN_RATIO_MULTIPLIER), len(code_points)) * code_points,
            out=self._sums[1:],
        )
        self._inverse_powers = _powers(
            pow(int(GOLDEN_RATIO_MULTIPLIER), -1, 2**64), len(code_points)
        )
        self.hashes = mix(self._hash(self.starts, self.ends))

    def stems(self) -> list[np.ndarray]:
        """Return the hashes of each word and of its prefixes, one array per length."""
        prefix_hashes = (
            self._hash(self.starts, np.minimum(self.ends, self.starts + length))
            for length in PREFIX_LENGTHS
        )
        return [
            mix(hashes + salt)
            for salt, hashes in enumerate([self.hashes, *prefix_hashes])
        ]

    def features(self) -> np.ndarray:
        """Return indices into a weight table, one row per feature type: the stems, the suffix and the full word again.

        The full word gets two indices, so that a single hash collision cannot determine its tag.
        """
        suffix_hashes = self._hash(
            np.maximum(self.starts, self.ends - SUFFIX_LENGTH), self.ends
        )
        return np.array(
            [
                hashes >> (64 - FEATURE_BITS)
                for hashes in (*self.stems(), mix(~suffix_hashes), self.hashes)
            ],
            np.int32,
        )

    def spans(self, tags: np.ndarray) -> pa.Array:
        """Return the spans of consecutive tagged words in each text, as code point offsets."""
        is_continuation = tags & np.roll(tags, 1) & ~self.is_first
        first = np.flatnonzero(tags & ~is_continuation)
        last = np.flatnonzero(tags & ~np.roll(is_continuation, -1))
        text_starts = self.text_offsets[self.rows[first]]
        offsets = np.searchsorted(first, self.offsets)
        return list_column(
            offsets,
            start=self.starts[first] - text_starts,
            end=self.ends[last] - text_starts,
        )

    def tags(self, spans: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that start inside one of their text's spans."""
        row_indices = pc.list_parent_indices(spans).to_numpy()
        flat_spans = spans.flatten()
        text_starts = self.text_offsets[row_indices]
        lengths = np.diff(self.text_offsets)[row_indices]
        starts, ends = (
            text_starts
            + flat_spans.field(name).fill_null(0).to_numpy().clip(0, lengths)
            for name in ("start", "end")
        )
        return np.sort(starts).searchsorted(self.starts, "right") > np.sort(
            ends
        ).searchsorted(self.starts, "right")

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute polynomial substring hashes from prefix sums. The base must be odd to be invertible modulo 2**64."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
