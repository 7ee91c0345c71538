import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.arrays import flatten_bytes
from closebook.llm.bwt import bounded_common_prefixes
from closebook.llm.queries import substring_dedup
from closebook.llm.segments import ShardGroup, SegmentPartitioner, AnchoredWindows
from closebook.llm.sharing import keys_to_tags
from closebook.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    edge_case_table,
    generate_text,
    table,
)


def reference_substring_removal(texts, length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"\x01" * length
        seen.update(windows)
        runs = [
            list(positions)
            for is_duplicate, positions in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        results[doc_id] = {
            "n_bytes": len(data),
            "removed": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
                if not is_duplicate
            ),
        }
    return results


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 30]), max_size=30
    ),
    st.integers(1, 50),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_limit(parts, limit):
    data = b"".join(parts)
    suffix_array, lcp = bounded_common_prefixes(np.frombuffer(data, np.uint8), limit)
    prefixes = [data[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(
        data[start : start + limit] for start in range(len(data) + 1)
    )
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip(prefixes, prefixes[1:], strict=False)
    ]


def test_removes_duplicates_of_at_least_50_bytes_from_later_documents_only(spark):
    passage = "".join(chr(ord("A") + i) for i in range(50))
    texts = {
        1: f"{passage} {passage}",
        2: f"({passage[:49]})",
        3: f"<{passage}|{passage}{passage}>",
        4: "." * 30 + passage[:25],
        5: passage[25:] + "," * 30,
    }
    deduped_texts = {
        doc_id: row["kept"].decode()
        for doc_id, row in collect_by_id(
            remove_duplicate_substrings(table(spark, texts))
        ).items()
    }
    assert deduped_texts == texts | {3: "<|>"}


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 1 << 20), (50, 1500), (9, 400), (1, 3000)]
)
def test_shuffled_passages_match_brute_force(spark, as_if_large, length, shard_bytes):
    rng = random.Random(length)
    passages = [generate_text(seed, rng.randint(2, 25)) for seed in range(30)] + [
        "ab" * 90,
        "x" * 200,
    ]
    texts = {
        doc_id: passages[0][: doc_id % 3 * 40].join(
            text[rng.randrange(9) :] for text in rng.choices(passages, k=3)
        )
        for doc_id in rng.sample(range(-500, 500), 120)
    }
    texts |= dict.fromkeys(range(600, 660), passages[3] * 3)
    result_df = remove_duplicate_substrings(
        table(spark, texts).repartition(3), length, shard_bytes
    )
    assert collect_by_id(result_df) == reference_substring_removal(texts, length)


def test_shard_group_deduplicates_segments_across_blocks():
    text = pa.array([generate_text(1, 40)])
    windows = AnchoredWindows(50)
    shard_group = ShardGroup()
    runs = windows.runs(*flatten_bytes(text))
    partitioner = SegmentPartitioner(windows, 1, 4, np.empty(0, np.int32))
    duplicate_ids = []
    for doc_id in random.Random(0).sample(range(200), 200):
        block = pa.record_batch(
            {"doc_id": [doc_id], "text": text, "tags": [keys_to_tags(runs.key)]}
        )
        duplicate_ids += shard_group.receive(pa.record_batch(partitioner.deal(block)))[
            "doc_id"
        ].tolist()
        stored_ids = np.concatenate(
            [locations["doc_id"] for locations, _ in shard_group.shards.values()]
        )
        assert len(stored_ids) == len(runs.key)
    assert set(stored_ids) == {0}
    assert sorted(duplicate_ids) == np.arange(1, 200).repeat(len(runs.key)).tolist()


def test_edge_case_documents_match_brute_force(spark):
    assert collect_by_id(
        remove_duplicate_substrings(edge_case_table(spark))
    ) == reference_substring_removal(EDGE_CASE_TEXTS, 50)


@pytest.mark.parametrize("texts", [{}, {1: "", 2: "", 3: "short"}])
def test_removes_nothing_from_empty_table_or_short_texts(spark, texts):
    assert collect_by_id(
        remove_duplicate_substrings(table(spark, texts))
    ) == reference_substring_removal(texts, 50)


def test_sample_matches_brute_force(spark, sample_folder, sample_texts):
    assert collect_by_id(substring_dedup(spark, sample_folder)) == {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in reference_substring_removal(sample_texts, 50).items()
    }
