import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebook.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    fill_bins,
    pack_pieces,
)
from closebook.llm.queries import sequence_packing
from closebook.llm.tokens import TOKEN_DTYPE
from tests.llm.corpus import EDGE_CASE_TEXTS, edge_case_table, generate_text, table


def reference_packing(lengths, capacity):
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_items:
        bins.append([large_items.pop()])
        if candidates := [
            length for length in large_items if length + bins[-1][0] <= capacity
        ]:
            bins[-1].append(large_items.pop(large_items.index(candidates[-1])))
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if feasible_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(feasible_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


@given(st.lists(st.integers(1, 30), max_size=40).map(sorted))
def test_bin_loads_equal_reference_matching_and_best_fit(lengths):
    bins = fill_bins(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    loads = [sum(lengths[item] for item in items) for items in bins]
    assert sorted(loads) == sorted(map(sum, reference_packing(lengths, 30)))


def test_rejects_oversized_item():
    with pytest.raises(ValueError, match="does not fit"):
        fill_bins([3, 11], 10)


def sequences_of(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def expected_pieces(texts, tokenize, capacity):
    for doc_id, text in sorted(texts.items()):
        ids = np.array(tokenize(text), TOKEN_DTYPE)
        split_points = list(range(len(ids) % capacity or capacity, len(ids), capacity))
        for piece_idx, (start, chunk) in enumerate(
            zip([0, *split_points], np.split(ids, split_points), strict=True)
        ):
            yield doc_id, piece_idx, start, len(chunk), chunk.tobytes()


def test_packs_and_assembles_edge_case_documents_without_token_loss(
    spark, vocabulary, plain_ids
):
    packed_df = pack_pieces(
        split_into_pieces(edge_case_table(spark), vocabulary, 256), 256, pool_pieces=500
    )
    pieces = packed_df.collect()
    assert sorted(piece[:5] for piece in pieces) == list(
        expected_pieces(EDGE_CASE_TEXTS, plain_ids, 256)
    )
    expected = {
        sequence_id: b"".join(piece.ids for piece in parts)
        for sequence_id, parts in sequences_of(pieces, 256).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_tie_breaking_is_independent_of_partitioning(spark, vocabulary):
    docs_df = table(
        spark, {doc_id: generate_text(doc_id % 3, 8) for doc_id in range(60)}
    )
    first_df, second_df = (
        pack_pieces(
            split_into_pieces(docs_df.repartition(num_partitions), vocabulary, 64),
            64,
            25,
        )
        for num_partitions in (1, 3)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_empty_table_produces_no_sequences(spark, vocabulary):
    assert pack_pieces(split_into_pieces(table(spark, {}), vocabulary)).collect() == []


def test_sample_sequence_count_is_close_to_lower_bound(
    spark, sample_folder, sample_texts, plain_ids
):
    pieces = sequence_packing(spark, sample_folder).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(sample_texts, plain_ids, 1024)
    ]
    assert sorted(piece[:5] for piece in pieces) == expected
    assert len(sequences_of(pieces, 1024)) <= 1.01 * math.ceil(
        sum(piece.length for piece in pieces) / 1024
    )
