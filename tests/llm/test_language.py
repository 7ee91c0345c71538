from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from closebook.llm.language import ByteNetwork, fit_identifier, identify_languages
from closebook.llm.queries import language_id
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    edge_case_table,
    generate_text,
    table,
)

# Syllables for three synthetic languages.
LANGUAGES = {
    "ka": SYLLABLES,
    "wy": ("wy", "th", "oo", "ck", "bw", "ej"),
    "жи": ("жи", "ла", "до", "ры"),
}


@pytest.fixture(scope="module")
def identifier(spark):
    labels = ["ka"] * 300 + ["wy"] * 20 + ["жи"] * 20
    rows = [
        (doc_id, generate_text(doc_id, 30, LANGUAGES[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]
    edge_case_rows = [
        (-1, None, "ka"),
        (-2, "123", "digits"),
        (-3, generate_text(3, 30), None),
        (None, "lost", "lost"),
        rows[0],
    ]
    docs_df = spark.createDataFrame(
        rows + edge_case_rows, "doc_id bigint, text string, lang string"
    )
    return fit_identifier(docs_df, max_documents=60, steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = ByteNetwork(
        *(
            values.astype(float)
            for values in vars(ByteNetwork.random(3, 2, rng)).values()
        )
    )
    windows = rng.integers(97, 123, (12, 5))
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss(name, delta):
        perturbed = replace(network, **{name: getattr(network, name) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        delta = (
            1e-6
            * rng.normal(size=gradient.shape)
            * (network.filters != 0 if name == "filters" else 1)
        )
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_learns_rare_languages_and_predicts_from_full_text(spark, identifier):
    texts = {
        doc_id: generate_text(500, 12, syllables)
        for doc_id, syllables in enumerate(LANGUAGES.values())
    }
    texts[3] = f"{generate_text(501, 2000)} {generate_text(502, 9000, LANGUAGES['wy'])}"
    predictions = collect_by_id(identify_languages(table(spark, texts), identifier))
    assert identifier.languages == tuple(LANGUAGES)
    assert [predictions[doc_id]["lang_pred"] for doc_id in texts] == [*LANGUAGES, "wy"]
    assert 0.6 < predictions[3]["score"] < 0.9 < predictions[1]["score"] <= 1


def test_texts_without_letters_are_undetermined(spark, identifier):
    symbols_df = table(spark, {10: "12 — 34 € 😀", 11: "漢"})
    predictions = collect_by_id(
        identify_languages(
            edge_case_table(spark).unionByName(symbols_df, allowMissingColumns=True),
            identifier,
        )
    )
    assert set(predictions) == {*EDGE_CASE_TEXTS, 10, 11}
    undetermined = {
        doc_id: row["score"]
        for doc_id, row in predictions.items()
        if row["lang_pred"] not in LANGUAGES
    }
    assert undetermined == dict.fromkeys([-1, 0, 1, 10], 0)
    assert predictions[7]["lang_pred"] == "ka"
    assert predictions[0]["lang_pred"] == "und"


def test_handles_empty_training_and_inference_tables(spark, identifier):
    untrained = fit_identifier(table(spark, {}).withColumn("lang", lit("ka")))
    assert identify_languages(table(spark, {1: "words"}), untrained).collect() == [
        (1, "und", 0)
    ]
    assert identify_languages(table(spark, {}), identifier).collect() == []


def test_accuracy_on_held_out_sample(spark, sample_folder):
    predictions = collect_by_id(language_id(spark, sample_folder))
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    is_correct = [
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert len(is_correct) > len(docs) / 5
    assert np.mean(is_correct) >= 0.98
