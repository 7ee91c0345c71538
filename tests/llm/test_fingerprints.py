from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from closebook.llm.arrays import mix
from closebook.llm.fingerprints import (
    MAX_TABULATED_BINS,
    MinHasher,
    fingerprint_documents,
)
from closebook.llm.shingles import hash_shingles
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    edge_case_table,
    generate_text,
    table,
)
from tests.test_query_plans import get_query_plan


def estimate_similarities(spark, pairs, hasher):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *(hasher.fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    return np.array(
        [
            row[0]
            for row in fingerprints_df.select(
                hasher.similarity("one", "other")
            ).collect()
        ]
    )


def make_overlapping_texts(seed, num_shared, num_unique):
    tokens = [f"w{seed}-{i}" for i in range(num_shared + 2 * num_unique + 4)]
    return " ".join(tokens[: num_shared + num_unique + 4]), " ".join(
        tokens[num_unique:]
    )


def test_bins_store_low_bits_of_own_or_donor_min_hash():
    texts = pa.array([generate_text(1, 60)])
    min_hashes = {
        hash_value >> 58: hash_value
        for hash_value in sorted(hash_shingles(texts)[0].tolist(), reverse=True)
    }
    fingerprint = MinHasher(bins=64, bits=8).fingerprints_of(texts)[0].as_py()
    assert len(min_hashes) < len(fingerprint) == 64
    assert all(
        fingerprint[bin_idx] == hash_value % 256
        for bin_idx, hash_value in min_hashes.items()
    )
    assert set(fingerprint) == {hash_value % 256 for hash_value in min_hashes.values()}


@pytest.mark.parametrize(
    "bins", [4, 100, 256, MAX_TABULATED_BINS, MAX_TABULATED_BINS + 4]
)
def test_densification_uses_first_non_empty_bin_in_probe_order(bins):
    texts = pa.array(
        [
            "",
            " ",
            "one",
            "one",
            *(
                generate_text(num_words, num_words)
                for num_words in (5, 6, 9, 60, 900, 9000)
            ),
        ]
    )
    probes = (mix(np.arange(bins * bins * 20, dtype=np.uint64)) >> 32) * bins >> 32
    probes[:bins] = np.arange(bins)
    for text, fingerprint in zip(
        texts, MinHasher(bins, bits=8).fingerprints_of(texts).to_pylist(), strict=True
    ):
        hashes = sorted(hash_shingles(pa.array([text]))[0].tolist(), reverse=True)
        bin_values = {
            (hash_value >> 32) * bins >> 32: hash_value % 256 for hash_value in hashes
        } or dict.fromkeys(range(bins), 255)
        donors = (
            next(donor for donor in probes[bin_idx::bins] if donor in bin_values)
            for bin_idx in range(bins)
        )
        assert fingerprint == bytes(bin_values[donor] for donor in donors)


def test_short_texts_take_one_hash_pass_regardless_of_probe_count():
    hasher = MinHasher()
    texts = pa.array(["one", generate_text(1, 7), generate_text(2, 60)])
    expected = hasher.fingerprints_of(texts)
    with patch("closebook.llm.fingerprints.mix", wraps=mix) as mix_spy:
        assert hasher.fingerprints_of(texts) == expected
    assert mix_spy.call_count == 1


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize(("shared", "own"), [(800, 100), (300, 300), (10, 5)])
def test_estimates_are_unbiased_even_if_most_bins_are_empty(spark, bits, shared, own):
    estimates = estimate_similarities(
        spark,
        [make_overlapping_texts(seed, shared, own) for seed in range(100)],
        MinHasher(bits=bits),
    )
    assert estimates.mean() == pytest.approx(
        shared / (shared + 2 * own), abs=0.04 if bits == 1 else 0.02
    )


def test_similarity_uses_full_text_and_is_near_zero_for_unrelated_texts(spark):
    first_half = LONG_TEXT[: len(LONG_TEXT) // 2]
    pairs = [
        (None, " "),
        ("Same  words", "same WORDS"),
        (LONG_TEXT, first_half),
        make_overlapping_texts(1, 0, 500),
        ("", generate_text(1, 500)),
    ]
    assert estimate_similarities(spark, pairs, MinHasher()) == pytest.approx(
        [1, 1, 0.5, 0, 0], abs=0.1
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_similarity_counts_differing_bins_exactly_and_decodes_each_side_once(
    spark, bits
):
    hasher = MinHasher(64 // bits, bits)
    collision_prob = 2.0**-bits
    fingerprints = [bytes(8), b"\x80" + bytes(6) + b"\x01", b"\xff" * 8, b"", None]
    pairs_df = spark.createDataFrame(
        [(bytes(8), other) for other in fingerprints], "one binary, other binary"
    )
    similarity_df = pairs_df.select(hasher.similarity("one", "other").alias("alike"))
    assert [row.alike for row in similarity_df.collect()] == [
        1,
        (1 - 2 / hasher.bins - collision_prob) / (1 - collision_prob),
        0,
        0,
        0,
    ]
    assert get_query_plan(similarity_df).count("conv(") == 2


def test_edge_case_documents_get_one_fingerprint_based_only_on_text(spark):
    actual = collect_by_id(
        fingerprint_documents(edge_case_table(spark).withColumn("fingerprint", lit(1)))
    )
    expected = {
        doc_id: MinHasher().fingerprints_of(pa.array([text]))[0].as_py()
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {doc_id: row["fingerprint"] for doc_id, row in actual.items()} == expected
    assert fingerprint_documents(table(spark, {})).collect() == []


def test_rejects_sizes_that_cannot_be_bit_packed():
    with pytest.raises(ValueError, match="bits"):
        MinHasher(bins=100, bits=3)
