import random
from itertools import combinations

import numpy as np
import pytest

from closebook.llm import hubs
from closebook.llm.jaccard import drop_near_duplicates, find_near_duplicates
from closebook.llm.prefixes import JaccardThreshold, choose_prefix
from closebook.llm.queries import near_copy_groups
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    edge_case_table,
    table,
    with_clashing_columns,
    words,
)


def shingles(text, width):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_jaccard_join(texts, percent=80, width=5, count_links=True):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    degrees, components = dict.fromkeys(texts, 0), {
        doc_id: {doc_id} for doc_id in texts
    }
    for left, right in combinations(texts, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min(components[doc_id]),
        }
        | ({"n_links": degrees[doc_id]} if count_links else {})
        for doc_id in texts
    }


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def test_threshold_and_normalization_boundary_cases(spark):
    texts = {
        1: make_numbered_words("a", 0, 14),
        2: make_numbered_words("A", 0, 12),
        3: make_numbered_words("b", 0, 104),
        4: make_numbered_words("b", 0, 83),
        5: make_numbered_words("c", 20, 124),
        6: make_numbered_words("c", 10, 114),
        7: make_numbered_words("c", 0, 104),
        8: "Two  words",
        9: "\x0btwo\nWORDS ",
        10: "two\xa0words",
        11: "É",
        12: "é",
        13: f"{make_numbered_words('d', 0, 24)} x y z",
        14: f"{make_numbered_words('d', 0, 24)} u v w",
    }
    actual = collect_by_id(find_near_duplicates(table(spark, texts), count_links=True))
    assert [actual[doc_id]["component_id"] for doc_id in texts] == [
        1,
        1,
        3,
        4,
        5,
        5,
        5,
        8,
        8,
        10,
        11,
        12,
        13,
        14,
    ]
    assert actual == reference_jaccard_join(texts)


@pytest.mark.parametrize(
    ("percent", "width", "count_links"), [(80, 5, False), (80, 5, True), (50, 1, True)]
)
def test_large_near_duplicate_clusters_match_brute_force(
    spark, as_if_large, percent, width, count_links
):
    rng, texts = random.Random(percent), {}
    for doc_id in rng.sample(range(1000), 400):
        cluster = rng.choice([0, 0, 1, rng.randrange(40)])
        tokens = words(cluster, 90 - 2 * cluster)[rng.choice([0, 0, 0, 3, 9]) :]
        for _ in range(rng.choice([0, 1, 1, 2, 3, 12])):
            tokens[rng.choice([-1, rng.randrange(len(tokens))])] = rng.choice(
                ["edit", f"own{doc_id}"]
            )
        texts[doc_id] = " ".join(tokens + words(99, rng.choice([0, 12])))
    actual = collect_by_id(
        find_near_duplicates(
            table(spark, texts), percent, width, count_links, block_nodes=16
        )
    )
    assert actual == reference_jaccard_join(texts, percent, width, count_links)


def test_large_cluster_is_connected_with_few_visits_per_node(spark, monkeypatch):
    rng, base_words = random.Random(1), words(1, 250)
    texts = {}
    for doc_id in range(1500):
        edit_positions = rng.sample(range(len(base_words)), 2)
        texts[doc_id] = " ".join(
            f"own{doc_id}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )
    visit_counts = []
    original_map_groups = hubs.map_groups

    def count_visits(tiles_df, *args):
        visit_counts.extend(
            row["count"] for row in tiles_df.groupBy("hub", "node").count().collect()
        )
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(hubs, "map_groups", count_visits)
    assert {
        row.component_id
        for row in find_near_duplicates(table(spark, texts), block_nodes=64).collect()
    } == {0}
    assert max(visit_counts) == 2


def test_edge_case_documents_match_brute_force(spark):
    extra_texts = {8: LONG_TEXT[5000:], 9: None}
    docs_df = with_clashing_columns(
        table(spark, [*EDGE_CASE_ROWS, *extra_texts.items()])
    )
    assert collect_by_id(
        find_near_duplicates(docs_df, count_links=True)
    ) == reference_jaccard_join(EDGE_CASE_TEXTS | extra_texts | {9: ""})


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    deduped_df = drop_near_duplicates(edge_case_table(spark))
    assert deduped_df.columns == edge_case_table(spark).columns
    assert set(collect_by_id(deduped_df)) == set(EDGE_CASE_TEXTS) - {5}


def test_empty_table_has_no_components(spark):
    assert find_near_duplicates(table(spark, {})).collect() == []


def test_prefix_extends_over_rare_atoms_and_stops_at_frequent_ones():
    weights = np.ones(50, np.int64)
    threshold = JaccardThreshold(80)
    assert choose_prefix(
        np.array([3] * 11 + [10_000] * 39), weights, 50, threshold
    ) == (11, 11, 1)
    assert choose_prefix(
        np.array([3] * 16 + [10_000] * 34), weights, 50, threshold
    ) == (11, 16, 6)


def test_near_copy_groups_counts_direct_links_per_document(spark, tmp_path):
    chain = {
        start: " ".join(f"w{number}" for number in range(start, start + 100))
        for start in (0, 8, 16)
    }
    table(spark, chain | {20: chain[0], 21: "on its own"}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    groups_df = near_copy_groups(spark, str(tmp_path))
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert {row.doc_id: row.n_links for row in groups_df.collect()} == {
        0: 2,
        8: 3,
        16: 1,
        20: 2,
        21: 0,
    }


def test_sample_matches_brute_force(spark, sample_folder, sample_texts):
    assert collect_by_id(
        near_copy_groups(spark, sample_folder)
    ) == reference_jaccard_join(sample_texts)
