"""Bin packing of documents into fixed-capacity training sequences with little padding.

A sequence holds at most two pieces longer than a third of its capacity, so placing those is a matching problem,
which is solved greedily. The smaller pieces are then placed using best-fit decreasing.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from closebook.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from closebook.llm.blocks import Columns, map_blocks, map_groups
from closebook.llm.documents import select_texts
from closebook.llm.tokens import ENCODING_BLOCK_BYTES, Vocabulary
from closebook.workspace import materialize

DEFAULT_CAPACITY = 1024

# Pieces are hash-partitioned into independently packed pools. A pool this large has many pieces of every length.
POOL_PIECES = 100_000


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Tokenize documents and return their pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split. The first piece holds the remainder and the rest are full.
    ``start`` is the piece's token offset in its document. A null or empty text yields one piece with only the end token.

    Missing ids, duplicate rows, extra columns, very long texts and empty tables follow the rules in ``closebook.llm``.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_blocks(
        select_texts(docs),
        partial(_split_block, vocabulary, capacity),
        schema,
        ENCODING_BLOCK_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece from ``split_into_pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces are laid out contiguously from offset 0. Packing uses only ``doc_id``, ``piece`` and ``length``. Other
    columns pass through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Ties in length are
    broken by ``doc_id`` and ``piece``, so the result does not depend on the partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    pools = max(1, math.ceil(pieces.count() / pool_pieces))
    pool = pmod(xxhash64("doc_id", "piece"), lit(pools))
    pooled = pieces.select("doc_id", "piece", "length", pool.alias("pool"))
    schema = "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    return pieces.join(
        map_groups(pooled, ["pool"], partial(_pack_pool, capacity, pools), schema),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def fill_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin as indices into ``lengths``, which must be sorted ascending."""
    if lengths and lengths[-1] > capacity:
        raise ValueError(
            f"a piece of {lengths[-1]} ids does not fit into a sequence of {capacity}"
        )
    num_small = bisect_right(lengths, capacity // 3)
    bins = _pair_large_items(lengths, num_small, capacity)
    free_space_index = _FreeSpaceIndex()
    for items in bins:
        free_space_index.add(capacity - sum(lengths[item] for item in items), items)
    for item in reversed(range(num_small)):
        free_space, items = free_space_index.take_tightest(lengths[item]) or (
            capacity,
            [],
        )
        if not items:
            bins.append(items)
        items.append(item)
        free_space_index.add(free_space - lengths[item], items)
    return bins


def _pair_large_items(
    lengths: list[int], first_large: int, capacity: int
) -> list[list[int]]:
    """Greedily pair items from index ``first_large`` on, largest first, each with the largest remaining one that fits."""
    bins, candidates = [], []
    smallest, largest = first_large, len(lengths) - 1
    while smallest <= largest or candidates:
        if smallest <= largest:
            item, largest = largest, largest - 1
        else:
            item = candidates.pop()
        while smallest <= largest and lengths[smallest] + lengths[item] <= capacity:
            candidates.append(smallest)
            smallest += 1
        bins.append([item, candidates.pop()] if candidates else [item])
    return bins


class _FreeSpaceIndex:
    """Bins indexed by remaining capacity, for best-fit lookups."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._bins: dict[int, list[list[int]]] = defaultdict(list)

    def add(self, free_space: int, items: list[int]) -> None:
        if not self._bins[free_space]:
            insort(self._sizes, free_space)
        self._bins[free_space].append(items)

    def take_tightest(self, length: int) -> tuple[int, list[int]] | None:
        index = bisect_left(self._sizes, length)
        if index == len(self._sizes):
            return None
        free_space = self._sizes[index]
        if len(self._bins[free_space]) == 1:
            del self._sizes[index]
        return free_space, self._bins[free_space].pop()


def _split_block(
    vocabulary: Vocabulary, capacity: int, block: pa.RecordBatch
) -> Columns:
    token_ids, offsets = vocabulary.encode(block["text"])
    token_counts = np.diff(offsets)
    piece_counts = -(-token_counts // capacity)
    row = lengths_to_run_ids(piece_counts)
    piece = concat_ranges(0, piece_counts)
    end = token_counts[row] - (piece_counts[row] - 1 - piece) * capacity
    length = np.minimum(end, capacity)
    return {
        "doc_id": block["doc_id"].take(row),
        "piece": piece,
        "start": end - length,
        "length": length,
        "ids": binary_column(token_ids, lengths_to_offsets(length)),
    }


def _pack_pool(capacity: int, pools: int, pool: pa.Table) -> Columns:
    pool = pool.sort_by([(name, "ascending") for name in ("length", "doc_id", "piece")])
    bins = fill_bins(pool["length"].to_pylist(), capacity)
    packed_pieces = pool.take([item for items in bins for item in items])
    piece_counts = np.fromiter(map(len, bins), np.int64)
    pool_offsets = lengths_to_offsets(packed_pieces["length"].to_numpy())[:-1]
    return {
        "doc_id": packed_pieces["doc_id"],
        "piece": packed_pieces["piece"],
        "sequence_id": lengths_to_run_ids(piece_counts) * pools
        + pool["pool"][0].as_py(),
        "offset": pool_offsets
        - np.repeat(pool_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts),
    }
