"""Approximate string matching for many short patterns, based on Rasmussen, Stoye and Myers (2006).

By the q-gram lemma, a pattern of n characters that occurs with at most k edits shares at least n + 1 - q(k + 1)
q-grams with the text, and these lie on k + 1 adjacent diagonals. Shared q-grams are therefore counted in bands of
diagonals that overlap by k, and only the bands that reach the bound are aligned. There are no false negatives.

The patterns are the sliding windows (stride 1) of the indexed items. An item's windows share its q-gram hits: the
hits in each band are sorted by position in the item and scanned with a sliding range of the window length.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import concat_ranges, run_offsets, slice_by_size
from closebook.llm.characters import SEPARATOR, to_folded_code_points

BAND_STEP = 16
WINDOW_OVERLAP = 4
GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
FILTER_SLOTS_PER_GRAM = 16

# Padding between texts. Never matches a real character.
PADDING_SENTINEL = np.uint32(0xFFFFFFFF)

# Batch sizes that bound memory usage for texts with very many hits.
HITS_AT_ONCE = 200_000
BANDS_PER_BATCH = 2048


class NormalizedTexts:
    """Lowercased texts with one separator after each word, concatenated with ``margin`` padding around each."""

    def __init__(self, texts: pa.Array, margin: int):
        code_points, self._text_offsets = to_folded_code_points(texts)
        in_word = code_points != SEPARATOR
        self._kept = np.flatnonzero(in_word | np.roll(in_word, 1))
        self._kept_offsets = np.searchsorted(self._kept, self._text_offsets)
        self.lengths = np.maximum(np.diff(self._kept_offsets) - 1, 0)
        self.starts = self._kept_offsets[:-1] + margin * np.arange(1, len(texts) + 1)
        self.characters = np.insert(
            code_points[self._kept],
            np.repeat(self._kept_offsets, margin),
            PADDING_SENTINEL,
        )

    def original_offsets(self, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Map normalized positions to original text offsets, clamping padding to the text's first or last character."""
        relative_positions = np.clip(
            places - self.starts[rows], 0, self.lengths[rows] - 1
        )
        return (
            self._kept[self._kept_offsets[rows] + relative_positions]
            - self._text_offsets[rows]
        )


def _hash_qgrams(characters: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(len(characters) - q + 1, np.uint32)
    for offset in range(q):
        hashes += characters[offset : offset + len(hashes)]
        hashes *= GRAM_MULTIPLIER
    return hashes


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge matches (row, item, start, end, edits) by row and item, keeping the overall span and minimum edits."""
    rows, items, starts, ends, edits = matches[:, np.lexsort(matches[:2])]
    group_starts = np.union1d(run_offsets(rows), run_offsets(items))[:-1]
    spans = np.minimum.reduceat(starts, group_starts), np.maximum.reduceat(
        ends, group_starts
    )
    return np.stack(
        [
            rows[group_starts],
            items[group_starts],
            *spans,
            np.minimum.reduceat(edits, group_starts),
        ]
    )


class WindowIndex:
    """An inverted index of the items' q-gram positions, with each item's window length and edit budget.

    A window is identified by its start position.
    """

    def __init__(
        self, items: pa.Array, window: int, edit_rate: float, q: int, min_length: int
    ):
        self._q = q
        self._margin = 2 * window + 2 * BAND_STEP
        normalized = NormalizedTexts(items, margin=window)
        self._characters = normalized.characters
        lengths = np.where(
            normalized.lengths >= max(q, min_length), normalized.lengths, 0
        )
        self._lengths = np.minimum(lengths, window)
        self._first_window, self._last_window = (
            normalized.starts,
            normalized.starts + lengths - self._lengths,
        )
        self._budgets = np.minimum(
            (self._lengths * edit_rate).astype(np.int64), self._lengths // q - 1
        )
        self._min_shared = self._lengths + 1 - q * (self._budgets + 1)
        self._overlap = int(self._budgets.max(initial=0))
        self._step = max(BAND_STEP, self._overlap)
        self._index_grams(
            concat_ranges(normalized.starts, np.maximum(lengths - q + 1, 0))
        )

    def _index_grams(self, places: np.ndarray) -> None:
        hashes = _hash_qgrams(self._characters, self._q)[places]
        order = np.argsort(hashes)
        self._places, self._gram_offsets = places[order], run_offsets(hashes[order])
        self._grams = hashes[order][self._gram_offsets[:-1]]
        self._shift = 32 - (FILTER_SLOTS_PER_GRAM * (len(self._grams) + 1)).bit_length()
        self._may_occur = np.zeros(1 << (32 - self._shift), bool)
        self._may_occur[self._grams >> self._shift] = True

    def search(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return ``row``, ``item``, ``start``, ``end`` and ``edits`` for each matching (text, item) pair.

        A pair matches if one of the item's windows occurs in the text within its edit budget.
        """
        normalized = NormalizedTexts(texts, self._margin)
        matches = [np.empty((5, 0), np.int64)]
        for windows, diagonals in self._promising_bands(normalized.characters):
            edits, starts, ends = self._align(normalized.characters, windows, diagonals)
            rows = np.searchsorted(normalized.starts, ends - 1, "right") - 1
            items = self._items_at(windows)
            matches.append(
                _merge_matches(
                    np.stack([rows, items, starts, ends, edits])[
                        :, edits <= self._budgets[items]
                    ]
                )
            )
        rows, items, starts, ends, edits = _merge_matches(np.hstack(matches))
        return {
            "row": rows,
            "item": items,
            "start": normalized.original_offsets(rows, starts),
            "end": normalized.original_offsets(rows, ends - 1) + 1,
            "edits": edits,
        }

    def _items_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_window, places, "right") - 1

    def _promising_bands(self, characters: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (window, lowest diagonal) for the candidate bands with enough shared q-grams."""
        hashes = _hash_qgrams(characters, self._q)
        positions = np.flatnonzero(self._may_occur.take(hashes >> self._shift))
        gram_ids = np.minimum(
            np.searchsorted(self._grams, hashes[positions]), len(self._grams) - 1
        )
        is_shared = self._grams[gram_ids] == hashes[positions]
        positions = positions[is_shared]
        gram_ids = gram_ids[is_shared]
        for chunk in slice_by_size(np.diff(self._gram_offsets)[gram_ids], HITS_AT_ONCE):
            extended_chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + self._margin),
            )
            bands = self._full_bands(
                positions[extended_chunk], gram_ids[extended_chunk]
            )
            for batch_start in range(0, bands.shape[1], BANDS_PER_BATCH):
                yield bands[:, batch_start : batch_start + BANDS_PER_BATCH]

    def _hits_by_band(self, places: np.ndarray, gram_ids: np.ndarray) -> np.ndarray:
        """Return the sorted q-gram hits, each encoded as one integer from its band index and item position."""
        posting_counts = np.diff(self._gram_offsets)[gram_ids]
        item_positions = self._places[
            concat_ranges(self._gram_offsets[gram_ids], posting_counts)
        ]
        band_indices, band_offsets = np.divmod(
            np.repeat(places, posting_counts) - item_positions, self._step
        )
        hits = band_indices * len(self._characters) + item_positions
        return np.sort(
            np.concatenate(
                [hits, hits[band_offsets < self._overlap] - len(self._characters)]
            )
        )

    def _full_bands(self, places: np.ndarray, gram_ids: np.ndarray) -> np.ndarray:
        """Return the windows with enough hits in a single band, and the lowest diagonal of that band.

        Each hit generates the windows that start after the previous hit and cover both it and the last required hit.
        """
        hits = self._hits_by_band(places, gram_ids)
        band_indices, item_positions = np.divmod(hits, len(self._characters))
        items = self._items_at(item_positions)
        last_required_hit = np.arange(len(hits)) + self._min_shared[items] - 1
        slack = (
            self._lengths[items]
            - self._q
            - (hits.take(last_required_hit, mode="clip") - hits)
        )
        slack[1:] = np.minimum(slack[1:], np.diff(hits) - 1)
        first_window = np.maximum(item_positions - slack, self._first_window[items])
        last_window = np.minimum(item_positions, self._last_window[items])
        window_counts = np.where(
            last_required_hit < len(hits),
            np.maximum(last_window - first_window + 1, 0),
            0,
        )
        windows = concat_ranges(first_window, window_counts)
        return np.stack(
            [windows, np.repeat(band_indices, window_counts) * self._step + windows]
        )

    def _align(
        self, characters: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return the edit distance, start and end of each window's best alignment within its band.

        Each dynamic programming cell stores ``edits * band_width + start_diagonal`` for its path.
        """
        band_width = self._step + self._overlap
        lengths = self._lengths[self._items_at(windows)]
        cells = np.repeat(
            np.arange(band_width, dtype=np.int32)[:, None], len(windows), axis=1
        )
        final_cells = cells.copy()
        text = characters[
            diagonals + np.arange(lengths.max() + band_width - 1)[:, None]
        ]
        for row in range(lengths.max()):
            cost = cells + np.int32(band_width) * (
                text[row : row + band_width] != self._characters[windows + row]
            )
            np.minimum(cost[:-1], cells[1:] + band_width, out=cost[:-1])
            for previous, current in pairwise(cost):
                np.minimum(current, previous + band_width, out=current)
            cells = cost
            final_cells[:, lengths == row + 1] = cells[:, lengths == row + 1]
        edits, start_diagonal = np.divmod(final_cells.min(axis=0), band_width)
        return np.stack(
            [
                edits,
                diagonals + start_diagonal,
                diagonals + lengths + final_cells.argmin(axis=0),
            ]
        )
