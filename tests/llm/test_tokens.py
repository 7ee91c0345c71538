import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm.queries import token_shards
from closebook.llm.token_store import TokenStore, write_token_store
from closebook.llm.tokens import TOKEN_DTYPE, Vocabulary
from closebook.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    edge_case_table,
    generate_text,
    table,
)

EDGE_CASE_FRAGMENTS = [
    *"ab st'1.,!?<é© \n\t\r\x1c\x85\xa0\u2003\u3000\u1680あ😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    " the",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == [
        plain_ids(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  Words, and MORE.\n"
    ids, _ = Vocabulary.load(path, end_id=7).encode(pa.array([text, ""]))
    assert ids.tolist() == [
        *Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids,
        7,
        7,
    ]


@pytest.mark.parametrize(
    ("length", "symbols"),
    [(0, 1), (1, 1), (512, 2), (1023, 5), (40_000, 2), (5000, 70_000)],
)
def test_wavelet_matrix_queries_match_source_array(length, symbols):
    sequence = np.random.default_rng(length).integers(
        symbols, size=length, dtype=np.uint32
    )
    matrix = WaveletMatrix.build(sequence)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == sequence.tolist()
    )
    for symbol in [0, 1, symbols, 2**20, *sequence[:3].tolist()]:
        assert (
            matrix.occurrences(symbol).tolist()
            == np.flatnonzero(sequence == symbol).tolist()
        )
        assert (
            matrix.count(symbol, length // 3, length // 2)
            == (sequence[length // 3 : length // 2] == symbol).sum()
        )


def expected_documents(texts, tokenize):
    expected, start = {}, 0
    for doc_id in sorted(texts):
        ids = np.array(tokenize(texts[doc_id]), TOKEN_DTYPE)
        expected[doc_id] = {"start": start, "n_tokens": len(ids), "ids": ids.tobytes()}
        start += len(ids)
    return expected


def test_edge_case_documents_round_trip(spark, vocabulary, plain_ids, output):
    store = write_token_store(edge_case_table(spark), output, vocabulary)
    assert collect_by_id(store.documents()) == expected_documents(
        EDGE_CASE_TEXTS, plain_ids
    )


def test_multi_shard_store_is_queried_in_place(spark, vocabulary, plain_ids, output):
    texts = {doc_id: generate_text(doc_id, 40) for doc_id in range(90, 0, -3)}
    stream = [
        (doc_id, *token)
        for doc_id in sorted(texts)
        for token in enumerate(plain_ids(texts[doc_id]))
    ]
    write_token_store(
        table(spark, texts), f"file://{output}", vocabulary, shard_tokens=500
    )
    Path(output, "shards", "left-by-a-lost-executor.wavelet").write_bytes(
        b"half a file"
    )
    store = TokenStore(spark, output)
    token = stream[5][2]
    occurrences = [
        (position, doc_id, offset)
        for position, (doc_id, offset, token_id) in enumerate(stream)
        if token_id == token
    ]

    assert store.manifest.count() > 4
    assert sorted(store.tokens_between(400, 1500).collect()) == [
        (position, stream[position][2]) for position in range(400, 1500)
    ]
    assert sorted(store.occurrences(token).collect()) == occurrences
    assert dict(store.counts([token, 2, 50_000]).collect()) == {
        token: len(occurrences),
        2: len(texts),
        50_000: 0,
    }
    with pytest.raises(FileExistsError):
        write_token_store(table(spark, texts), output, vocabulary)


def test_empty_table_writes_empty_store(spark, vocabulary, output):
    assert (
        write_token_store(table(spark, {}), output, vocabulary).documents().collect()
        == []
    )


def test_sample_round_trips_with_matching_checksums(
    spark, sample_folder, sample_texts, plain_ids
):
    expected = expected_documents(sample_texts, plain_ids)
    for row in expected.values():
        row["ids_crc32"] = zlib.crc32(row.pop("ids"))
    assert collect_by_id(token_shards(spark, sample_folder)) == expected
