"""Decontamination tests. The benchmark items defined here are synthetic."""

import random
from dataclasses import asdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebook.llm import qgrams
from closebook.llm.decontamination import MatchRule, drop_contaminated, find_leaks
from closebook.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    edge_case_table,
    generate_text,
    table,
)


def min_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", f"x{text[pos]}"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [50, 100_000])
def test_qgram_search_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(5)
    items = ["".join(rng.choices("abcd", k=length)) for length in (20, 31, 40, 65)]
    noise = ["".join(rng.choices("abcd", k=rng.randrange(25))) for _ in range(151)]
    excerpts = [
        apply_random_edits(
            rng.choice(items)[rng.choice([0, 0, 8]) :], rng.randrange(8), rng
        )
        for _ in range(150)
    ]
    texts = [
        noise[row] + excerpt + noise[row + 1] for row, excerpt in enumerate(excerpts)
    ]

    expected = {}
    for item_idx, item in enumerate(items):
        windows = {
            item[start : start + 40] for start in range(max(0, len(item) - 40) + 1)
        }
        min_edits = {
            row: min(min_edit_distance(window, text) for window in windows)
            for row, text in enumerate(texts)
        }
        expected |= {
            (row, item_idx): edits
            for row, edits in min_edits.items()
            if edits <= min(len(item), 40) // 10
        }

    matches = qgrams.WindowIndex(
        pa.array(items), window=40, edit_rate=0.1, q=6, min_length=20
    ).search(pa.array(texts))
    by_edits_desc = sorted(
        zip(matches["edits"], matches["row"], matches["item"], strict=True),
        reverse=True,
    )
    assert {(row, item): edits for edits, row, item in by_edits_desc} == expected
    assert 40 < len(expected) < 140


@pytest.mark.parametrize("edits", [0, 6, 7])
def test_window_match_is_independent_of_start_offset(edits):
    item = "".join(random.Random(3).choices("abcdefghijklmnop", k=200))
    excerpts = [list(item[start : start + 80]) for start in range(121)]
    # Each synthetic edit breaks ten q-grams, so six edits leave exactly the minimum the filter requires.
    for excerpt in excerpts:
        excerpt[9 : 10 * edits : 10] = "x" * edits
    index = qgrams.WindowIndex(pa.array([item]), **asdict(MatchRule()))
    matches = index.search(
        pa.array([f"zzzzzzzz{''.join(excerpt)}zzzzzzzz" for excerpt in excerpts])
    )
    expected = {(row, edits) for row in range(len(excerpts)) if edits <= 6}
    assert set(zip(matches["row"], matches["edits"], strict=True)) == expected


def test_drops_documents_containing_any_benchmark_window(spark):
    item = generate_text(1, 40)
    filler = generate_text(3, 30)
    texts = {
        start: f"{filler} {item[start : start + 80]} {filler}"
        for start in range(len(item) - 79)
    }
    clean_df = drop_contaminated(
        table(spark, texts | {-1: filler}), table(spark, {1: item}, "item_id")
    )
    assert set(collect_by_id(clean_df)) == {-1}


def test_finds_exact_edited_reformatted_and_partial_leaks(spark):
    item = generate_text(1, 40)
    short_item = generate_text(2, 7)
    filler = generate_text(3, 30)
    benchmark = [
        (1, item),
        (1, item),
        (2, short_item),
        (3, None),
        (4, ""),
        (5, "ka lo"),
        (None, generate_text(9, 20)),
        (6, short_item),
    ]
    texts = {
        1: f"😀 {filler} {item}",
        2: f"{filler} {apply_random_edits(item, 10, random.Random(1))} {filler}",
        3: item.upper().replace(" ", " ,\n "),
        4: f"{filler} {item[50:170]} {filler}",
        5: f"{filler} {item[50:105]} ka lo {filler}",
        6: f"{LONG_TEXT} {short_item}",
        7: generate_text(9, 20),
        8: f"{filler} {item[:60]}",
        9: f"{item[60:120]} {filler}",
    }
    leaks = find_leaks(
        table(spark, texts).coalesce(1),
        table(spark, benchmark, "item_id"),
        part_chars=200,
    ).collect()
    assert {leak[:2] for leak in leaks} == {
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (6, 2),
        (6, 6),
        (7, None),
    }
    (exact_match,) = (leak for leak in leaks if leak.doc_id == 1)
    assert (texts[1][exact_match.start : exact_match.end], exact_match.edits) == (
        item,
        0,
    )


def test_keeps_edge_case_documents_unless_contaminated(spark):
    clean_df = drop_contaminated(
        edge_case_table(spark),
        table(spark, {1: EDGE_CASE_TEXTS[4], 2: "a" * 100}, "item_id"),
    )
    assert clean_df.columns == edge_case_table(spark).columns
    assert set(collect_by_id(clean_df)) == set(EDGE_CASE_TEXTS) - {4, 5, 2**63 - 1}


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(
            table(spark, {}), table(spark, {1: generate_text(1, 30)}, "item_id")
        ).collect()
        == []
    )
    assert (
        find_leaks(
            table(spark, {1: generate_text(1, 30)}), table(spark, {}, "item_id")
        ).collect()
        == []
    )


def test_sample_leaks_match_exact_substring_search(spark, sample_folder, sample_texts):
    items = pq.read_table(f"{sample_folder}/benchmark.parquet").to_pylist()
    expected = {
        (doc_id, item["item_id"])
        for doc_id, text in sample_texts.items()
        for item in items
        if item["text"] in text
    }
    assert expected
    assert {
        leak[:2] for leak in benchmark_leaks(spark, sample_folder).collect()
    } == expected
