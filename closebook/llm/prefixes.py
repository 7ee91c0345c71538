"""Adaptive prefix filtering for set similarity joins (Wang, Li and Feng, 2012).

Tokens are ordered globally, rarest first. If a similar set may lack up to ``slack`` of a set's tokens, then the set's
first ``slack + m`` tokens are its *m-prefix*. The prefixes of two similar sets share at least ``min(m1, m2)`` tokens.
A longer prefix costs more to probe, but leaves fewer candidates to verify.

Tokens that occur in exactly the same sets are merged into an *atom*, weighted by its token count.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from closebook.llm.arrays import concat_ranges
from closebook.llm.blocks import Columns

ATOMS_PER_PRODUCT = 1024

Numbers = TypeVar("Numbers", int, np.ndarray, Column)


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold, stored as an integer percentage to keep all arithmetic exact."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")

    def min_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap with any similar set, which is also the minimum size of such a set."""
        return -(-size * self.percent // 100)

    def is_met(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        return overlap * 100 >= (size + other_size - overlap) * self.percent


def choose_prefix(
    frequencies: np.ndarray, weights: np.ndarray, size: int, threshold: JaccardThreshold
) -> tuple[int, int, int]:
    """Return the lengths in atoms of a set's shortest and cheapest prefixes, and the matches the cheapest requires.

    Tokens unique to the set come first and cost nothing. ``frequencies`` is the number of sets containing each atom.
    A prefix costs one probe per atom for each other set containing it, plus one verification per candidate. A candidate
    needs all the required matches, so the candidate count is at most the prefix's hits divided by the required matches.
    """
    required_matches = (
        size - weights.sum() + weights.cumsum() - (size - threshold.min_overlap(size))
    )
    shortest = int(np.argmax(required_matches >= 1))
    probes = (frequencies - 1.0).cumsum()
    hits = (weights * (frequencies - 1.0)).cumsum()
    cost = probes + len(weights) * np.minimum(
        probes, hits / np.maximum(required_matches, 1)
    )
    cheapest = shortest + int(cost[shortest:].argmin())
    return shortest + 1, cheapest + 1, int(required_matches[cheapest])


@dataclass(frozen=True)
class IncidenceMatrix:
    """A sparse, weighted row-by-key incidence matrix in coordinate (COO) format."""

    rows: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> IncidenceMatrix:
        return IncidenceMatrix(self.rows[mask], self.keys[mask], self.weights[mask])

    def shared_weight(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the total weight of the shared keys for each pair of ``left`` and ``right`` rows."""
        entries = self[np.isin(self.rows, np.concatenate([left, right]), kind="table")]
        _, key_indices, key_counts = np.unique(
            entries.keys, return_inverse=True, return_counts=True
        )
        is_shared = key_counts > 1
        num_columns = np.count_nonzero(key_counts > 1)
        entries = entries[is_shared[key_indices]]
        columns = (is_shared.cumsum() - 1)[key_indices[is_shared[key_indices]]]
        overlap = np.zeros((len(left), len(right)))
        for chunk_start in range(0, num_columns, ATOMS_PER_PRODUCT):
            in_chunk = (columns >= chunk_start) & (
                columns < chunk_start + ATOMS_PER_PRODUCT
            )
            dense = np.zeros(
                (
                    max(left[-1], right[-1]) + 1,
                    min(ATOMS_PER_PRODUCT, num_columns - chunk_start),
                )
            )
            dense[entries.rows[in_chunk], columns[in_chunk] - chunk_start] = (
                entries.weights[in_chunk]
            )
            overlap += dense[left] @ np.sign(dense[right]).T
        return overlap


def links_in_tile(threshold: JaccardThreshold, tile: pa.Table) -> Columns:
    """Find similar sets between two blocks of a hub, or within a single block.

    For each linked ``node``, returns the smallest node of its connected component in the tile (``root``) and the total
    document count of its neighbors (``links``). Pairs that share an earlier hub are skipped, so each link counts once.
    """
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    block_ids, nodes, doc_counts = (
        tile[name].to_numpy() for name in ("block", "node", "documents")
    )
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    src, dst = (
        _find_similar_pairs(tile, left, right, threshold)
        if len(left) and len(right)
        else (left[:0], right[:0])
    )
    link_counts = np.bincount(src, doc_counts[dst], len(tile)) + np.bincount(
        dst, doc_counts[src], len(tile)
    )
    is_linked = link_counts > 0
    roots = _find_component_roots(len(tile), src, dst)
    return {
        "node": nodes[is_linked],
        "root": nodes[roots[is_linked]],
        "links": link_counts[is_linked].astype(np.int64),
    }


def _find_similar_pairs(
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    threshold: JaccardThreshold,
) -> tuple[np.ndarray, np.ndarray]:
    sizes, required_matches, prefix_lengths = (
        tile[name].to_numpy() for name in ("n_shingles", "matches", "prefix")
    )
    flat_atoms = tile["atoms"].flatten()
    atom_rows = pc.list_parent_indices(tile["atoms"]).to_numpy()
    atoms = IncidenceMatrix(
        atom_rows,
        flat_atoms.field("atom").to_numpy(),
        flat_atoms.field("weight").to_numpy(),
    )
    prefixes = atoms[
        concat_ranges(0, np.bincount(atom_rows)) < prefix_lengths[atom_rows]
    ]
    hub_ids = tile["earlier_hubs"].flatten().to_numpy()
    earlier_hubs = IncidenceMatrix(
        pc.list_parent_indices(tile["earlier_hubs"]).to_numpy(),
        hub_ids,
        np.ones(len(hub_ids)),
    )

    is_candidate = prefixes.shared_weight(left, right) >= np.minimum.outer(
        required_matches[left], required_matches[right]
    )
    is_candidate &= threshold.is_met(
        np.minimum.outer(sizes[left], sizes[right]), sizes[left, None], sizes[right]
    )
    is_candidate &= earlier_hubs.shared_weight(left, right) == 0
    if left[0] == right[0]:
        is_candidate = np.triu(is_candidate, 1)

    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_candidate = is_candidate[left_mask][:, right_mask]
    is_similar = is_candidate & threshold.is_met(
        atoms.shared_weight(left, right), sizes[left, None], sizes[right]
    )
    left_indices, right_indices = np.nonzero(is_similar)
    return left[left_indices], right[right_indices]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
