"""Toxicity tagging tests. The insults defined here are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from closebook.llm.crf import Posterior
from closebook.llm.optimizers import minimize
from closebook.llm.queries import toxicity_scores
from closebook.llm.toxicity import (
    SPANS_TYPE,
    drop_toxic,
    fit_tagger,
    score_toxicity,
    train_on_documents,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    edge_case_table,
    generate_text,
    table,
    words,
)

INSULTS = ("grobnik", "snarkle", "twerpix")


def make_toxic_text(seed):
    rng, tokens = random.Random(seed), words(seed, 60)
    for insult in rng.sample(INSULTS, 2):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def labels_table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def tagger(spark):
    texts = {
        doc_id: (
            make_toxic_text(doc_id) if doc_id % 5 == 0 else generate_text(doc_id, 60)
        )
        for doc_id in range(400)
    }
    duplicates = dict.fromkeys(
        range(400, 500, 2), f"harmless bystander {make_toxic_text(0)}"
    )
    labels = [
        (doc_id, int(doc_id in duplicates or doc_id % 5 == 0))
        for doc_id in texts | duplicates
    ]
    edge_case_labels = [(1, None), (None, 1), (5, 0), (5, 1), (9999, 1)]
    return train_on_documents(
        table(spark, texts | duplicates | {2: None}),
        labels_table(spark, labels + edge_case_labels),
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force(coupling):
    emissions = np.random.default_rng(1).normal(0, 2, 9)
    is_first = np.isin(np.arange(9), [0, 4, 5])
    tag_sequences = np.array(list(product([False, True], repeat=9)))
    pair_counts = (tag_sequences[:, 1:] & tag_sequences[:, :-1] & ~is_first[1:]).sum(
        axis=1
    )
    probs = np.exp(tag_sequences @ emissions + coupling * pair_counts)
    probs /= probs.sum()
    posterior = Posterior(emissions, coupling, is_first)
    assert posterior.marginals() == pytest.approx(probs @ tag_sequences)
    assert posterior.expected_pairs() == pytest.approx(probs @ pair_counts)
    assert posterior.log_probability(tag_sequences[437]) == pytest.approx(
        np.log(probs[437])
    )


def test_evidence_propagates_along_long_strongly_coupled_chain():
    emissions = np.full(1000, -40.0)
    emissions[[0, -1]] = -20.0 + 3, -20.0
    marginals = Posterior(emissions, 40.0, np.arange(1000) == 0).marginals()
    assert marginals == pytest.approx(np.full(1000, 1 / (1 + np.exp(-3))), abs=1e-4)


def test_optimizer_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 0.1])
    optimum = np.array([3.0, -2.0, 5.0])
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(3),
        50,
    )
    assert solution == pytest.approx(optimum, abs=1e-3)


def test_span_offsets_locate_toxic_words_regardless_of_text_length(spark, tagger):
    texts = {
        1: f"😀 {generate_text(900, 9)}, GROBNIK! {generate_text(901, 9)} “twerpix”",
        2: f"{LONG_TEXT} snarkle grobnik, ka twerpix",
        3: f"harmless bystander {generate_text(902, 20)}",
    }
    scored = collect_by_id(score_toxicity(table(spark, texts), tagger))
    span_texts = {
        doc_id: [texts[doc_id][span["start"] : span["end"]] for span in row["spans"]]
        for doc_id, row in scored.items()
    }
    assert span_texts == {
        1: ["GROBNIK", "twerpix"],
        2: ["snarkle grobnik", "twerpix"],
        3: [],
    }
    assert {doc_id: row["predicted"] for doc_id, row in scored.items()} == {
        1: 1,
        2: 1,
        3: 0,
    }
    assert set(collect_by_id(drop_toxic(table(spark, texts), tagger))) == {3}


def test_edge_case_documents_are_non_toxic_and_keep_their_columns(spark, tagger):
    scored = collect_by_id(score_toxicity(edge_case_table(spark), tagger))
    clean_df = drop_toxic(edge_case_table(spark), tagger)
    assert {
        doc_id: row["predicted"] for doc_id, row in scored.items()
    } == dict.fromkeys(EDGE_CASE_TEXTS, 0)
    assert [scored[doc_id]["score"] for doc_id in (-1, 0, 1)] == [0, 0, 0]
    assert (clean_df.columns, set(collect_by_id(clean_df))) == (
        edge_case_table(spark).columns,
        set(EDGE_CASE_TEXTS),
    )
    assert score_toxicity(table(spark, {}), tagger).collect() == []


def test_learns_toxic_phrase_of_benign_words_from_span_labels(spark):
    phrases = [(f"{generate_text(seed, 3)} mud eater", seed) for seed in range(150)]
    positives = [
        (f"{text} {generate_text(-seed, 3)}", [(len(text) - 9, len(text))])
        for text, seed in phrases
    ]
    negatives = [
        (
            f"{generate_text(seed, 2)} eater {generate_text(-seed, 2)} mud {generate_text(seed + 1, 2)}",
            None,
        )
        for seed in range(150)
    ]
    tagger = fit_tagger(
        spark.createDataFrame(
            [*positives, *negatives, (None, [])], f"text string, spans {SPANS_TYPE}"
        )
    )
    scored = collect_by_id(
        score_toxicity(
            table(spark, {1: "ka mud eater lo", 2: "ka mud lo eater mi"}), tagger
        )
    )
    assert tagger.model.coupling > 0
    assert [(row["predicted"], row["spans"]) for _, row in sorted(scored.items())] == [
        (1, [{"start": 3, "end": 12}]),
        (0, []),
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, labels):
    docs_df = table(spark, {1: make_toxic_text(1), 2: None})
    scored_df = score_toxicity(
        docs_df, train_on_documents(docs_df, labels_table(spark, labels))
    )
    assert [row.predicted for row in scored_df.collect()] == [0, 0]


def test_recall_and_precision_on_held_out_sample(spark, samples):
    scored = collect_by_id(toxicity_scores(spark, str(samples / "sf0.1")))
    labels = pq.read_table(samples / "sf0.1" / "labels.parquet").to_pylist()
    label_pred_pairs = [
        (row["toxic"], scored[row["doc_id"]]["predicted"])
        for row in labels
        if scored[row["doc_id"]]["held_out"]
    ]
    true_positives = label_pred_pairs.count((1, 1))
    assert true_positives / (true_positives + label_pred_pairs.count((1, 0))) >= 0.88
    assert true_positives / (true_positives + label_pred_pairs.count((0, 1))) >= 0.95
