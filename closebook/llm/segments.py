"""Partitioning of a corpus into small shards so that identical substrings of a given length are co-located.

A *window* is a substring of that length, and its *anchor* (minimizer) is the smallest hash among its half-length
substrings. Identical windows have the same anchor, and adjacent windows usually do too. Texts can therefore be split
into short overlapping *segments*, one per run of windows with the same anchor, and partitioned by anchor. To avoid
skew, windows with a hot anchor are instead partitioned individually by their own hash.

Segments are shuffled in compressed packets, one per block of documents and shard group (the ``crate`` column).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from closebook.llm.arrays import (
    GOLDEN_RATIO_MULTIPLIER,
    binary_column,
    flatten_bytes,
    mix,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
    slice_by_size,
)
from closebook.llm.blocks import BLOCK_BYTES, Columns
from closebook.llm.sharing import keys_to_buckets, keys_to_tags

PACKETS_SCHEMA = "crate bigint, places binary, segments binary"

# A segment's source location and its target shard within the shard group.
LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4"), ("shard", "u1")]
)
NO_DOCUMENT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class WindowRuns:
    """Runs of ``count`` consecutive windows beginning at ``start``, each with a partition ``key``."""

    key: np.ndarray
    start: np.ndarray
    count: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> WindowRuns:
        return WindowRuns(self.key[mask], self.start[mask], self.count[mask])

    def split(self, max_windows: np.ndarray | int) -> WindowRuns:
        max_windows = np.broadcast_to(max_windows, self.count.shape)
        chunk_counts = -(-self.count // max_windows)
        run = lengths_to_run_ids(chunk_counts)
        offsets = concat_ranges(0, chunk_counts) * max_windows[run]
        return WindowRuns(
            self.key[run],
            self.start[run] + offsets,
            np.minimum(self.count[run] - offsets, max_windows[run]),
        )


@dataclass(frozen=True)
class AnchoredWindows:
    length: int

    @property
    def anchor_length(self) -> int:
        return max(1, (self.length - 1) // 2)

    @property
    def usual_run(self) -> int:
        return (self.length - self.anchor_length + 2) // 2

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> WindowRuns:
        """Return the runs of consecutive windows that share an anchor and do not cross a text boundary."""
        anchors = _hash_substrings(data, self.anchor_length)
        span = 1
        target_span = self.length - self.anchor_length + 1
        while span < target_span:
            step = min(span, target_span - span)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            span = span + step
        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[offsets] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        first_runs = np.searchsorted(boundaries, offsets[:-1])
        valid_runs = concat_ranges(
            first_runs, np.searchsorted(boundaries, window_ends) - first_runs
        )
        return WindowRuns(
            mix(anchors[boundaries[valid_runs]]),
            boundaries[valid_runs],
            np.diff(boundaries)[valid_runs],
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, reading eight bytes at a time where possible."""
    word_size = 8 if length >= 8 else 1
    hashes = np.zeros(max(0, len(data) - length + 1), np.uint64)
    for offset in (
        [*range(0, length - word_size, word_size), length - word_size]
        if len(hashes)
        else []
    ):
        hashes ^= hashes >> 32
        hashes += np.ndarray(len(hashes), f"<u{word_size}", data, offset, (1,))
        hashes *= GOLDEN_RATIO_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class SegmentPartitioner:
    """Partitions segments into ``crates`` groups of ``shards`` shards. ``hot_tags`` holds the sorted hot anchor tags."""

    windows: AnchoredWindows
    crates: int
    shards: int
    hot_tags: np.ndarray

    def deal(self, block: pa.RecordBatch) -> Columns:
        """Build shuffle packets for the block's segments whose anchor is listed in its ``tags``.

        A segment that also occurs in an earlier document of the block is a known duplicate. Only its location is sent,
        in a packet with null ``segments``, so a very common passage reaches its shard just once per block.
        """
        (data, offsets), doc_ids = (
            flatten_bytes(block["text"]),
            block["doc_id"].to_numpy(),
        )
        runs = self.windows.runs(data, offsets)
        runs = runs[
            pc.is_in(keys_to_tags(runs.key), block["tags"].flatten()).to_numpy(
                zero_copy_only=False
            )
        ]
        duplicates = []

        def deduplicate_in_block(
            runs: WindowRuns,
        ) -> tuple[WindowRuns, np.ndarray, pa.Array]:
            rows = np.searchsorted(offsets, runs.start, "right") - 1
            lengths = runs.count + self.windows.length - 1
            fields = [
                doc_ids[rows],
                runs.start - offsets[rows],
                lengths,
                runs.key % self.shards,
            ]
            locations = np.rec.fromarrays(fields, LOCATION_DTYPE).view(np.ndarray)
            segments = _extract_segments(data, runs.start, lengths)
            _, segment_ids, min_doc_ids = deduplicate_segments(
                segments, locations["doc_id"]
            )
            is_first = locations["doc_id"] == min_doc_ids[segment_ids]
            duplicates.append(locations[~is_first].tobytes())
            return runs[is_first], locations[is_first], segments.filter(is_first)

        # Cap the windows per run at the window length, so the duplicates within a segment form a single span.
        runs, locations, segments = deduplicate_in_block(
            runs.split(self.windows.length)
        )
        if self._is_hot(runs).any():
            runs, locations, segments = deduplicate_in_block(
                self._split_hot(runs, data)
            )
        return self._packets(
            keys_to_buckets(runs.key, self.crates),
            locations,
            segments,
            b"".join(duplicates),
            int(doc_ids[0]),
        )

    def _is_hot(self, runs: WindowRuns) -> np.ndarray:
        tags = keys_to_tags(runs.key)
        return np.searchsorted(self.hot_tags, tags, "right") > np.searchsorted(
            self.hot_tags, tags
        )

    def _split_hot(self, runs: WindowRuns, data: np.ndarray) -> WindowRuns:
        runs = runs.split(np.where(self._is_hot(runs), 1, runs.count))
        is_hot = self._is_hot(runs)
        runs.key[is_hot] = mix(
            _hash_substrings(data, self.windows.length)[runs.start[is_hot]]
        )
        return runs

    def _packets(
        self,
        group_ids: np.ndarray,
        locations: np.ndarray,
        segments: pa.Array,
        duplicates: bytes,
        salt: int,
    ) -> Columns:
        """Build compressed packets. Locations in ``duplicates`` can go to any shard group, so ``salt`` spreads them."""
        order = np.argsort(group_ids, kind="stable")
        compress = zstandard.ZstdCompressor(level=1).compress
        group_offsets, (text, text_offsets) = run_offsets(
            group_ids[order]
        ), flatten_bytes(segments.take(order))
        return {
            "crate": [
                *group_ids[order[group_offsets[:-1]]].tolist(),
                salt % self.crates,
            ],
            "places": [
                *map(
                    compress, binary_column(locations[order], group_offsets).to_pylist()
                ),
                compress(duplicates),
            ],
            "segments": [
                *map(
                    compress,
                    binary_column(text, text_offsets[group_offsets]).to_pylist(),
                ),
                None,
            ],
        }


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    parts = (
        data.take(concat_ranges(starts[chunk], lengths[chunk]))
        for chunk in slice_by_size(lengths, BLOCK_BYTES)
    )
    return binary_column(
        np.concatenate([data[:0], *parts]), lengths_to_offsets(lengths)
    )


def deduplicate_segments(
    segments: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segments, each input's index into them, and the minimum ``doc_id`` per distinct segment."""
    encoded = segments.dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), NO_DOCUMENT)
    np.minimum.at(min_doc_ids, segment_ids, doc_ids)
    return encoded.dictionary, segment_ids, min_doc_ids


class ShardGroup:
    """Accumulates the locations and segments of each shard in a group, from packets arriving in any order.

    Identical segments are retained only for the earliest document, so a very common passage uses no more memory than
    a rare one.
    """

    def __init__(self) -> None:
        self.shards: dict[int, tuple[np.ndarray, pa.Array]] = {}

    def receive(self, packets: pa.RecordBatch) -> np.ndarray:
        """Merge packets and return the locations of newly identified duplicates, including any from earlier packets."""
        known_duplicates = packets["places"].filter(packets["segments"].is_null())
        segment_packets = packets.drop_null()
        locations = _unpack(segment_packets["places"], LOCATION_DTYPE)
        segments = binary_column(
            _unpack(segment_packets["segments"], np.uint8),
            lengths_to_offsets(locations["length"]),
        )
        duplicates = [_unpack(known_duplicates, LOCATION_DTYPE)]
        for shard in np.unique(locations["shard"]).tolist():
            is_in_shard = locations["shard"] == shard
            duplicates.append(
                self._add(shard, locations[is_in_shard], segments.filter(is_in_shard))
            )
        return np.concatenate(duplicates)

    def _add(self, shard: int, locations: np.ndarray, segments: pa.Array) -> np.ndarray:
        if shard in self.shards:
            stored_locations, stored_segments = self.shards[shard]
            locations = np.concatenate([stored_locations, locations])
            segments = pa.concat_arrays([stored_segments, segments])
        _, segment_ids, min_doc_ids = deduplicate_segments(
            segments, locations["doc_id"]
        )
        is_first = locations["doc_id"] == min_doc_ids[segment_ids]
        self.shards[shard] = locations[is_first], segments.filter(is_first)
        return locations[~is_first]


def _unpack(packets: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, packets.to_pylist())),
        dtype,
    )
