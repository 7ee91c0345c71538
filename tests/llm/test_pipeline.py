"""End-to-end pipeline tests. The corpus, toxic term and benchmark are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from closebook.llm.tokens import TOKEN_DTYPE
from closebook.workspace import materialize
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    edge_case_table,
    generate_text,
    table,
)

FOOTER = generate_text(800, 60)
BENCHMARK_ITEM = generate_text(801, 30)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 50) for doc_id in range(100, 200)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 20)} grobnik {generate_text(-doc_id - 1, 20)} grobnik"
    for doc_id in range(200, 230)
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | {doc_id: f"{CLEAN_DOCS[doc_id]}\n{FOOTER}" for doc_id in range(100, 112)}
    )
    texts |= {50: f"{CLEAN_DOCS[150]} grobnik grobnik", 300: f"{CLEAN_DOCS[100]} more"}
    texts |= {301: f"{generate_text(301, 40)} {BENCHMARK_ITEM}", 302: None}
    path = tmp_path_factory.mktemp("corpus")
    table(spark, texts).withColumn("n_chars", length("text")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    table(spark, {1: BENCHMARK_ITEM}, "item_id").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder, plain_ids):
    """Document 150 is kept over its toxic near-duplicate 50, and 300 matches 100 only after footer removal."""
    expected = {
        doc_id: zlib.crc32(np.array(plain_ids(text), TOKEN_DTYPE))
        for doc_id, text in (CLEAN_DOCS | {302: ""}).items()
    }
    assert {
        doc_id: piece["ids_crc32"]
        for doc_id, piece in collect_by_id(run(spark, folder)).items()
    } == expected


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_case_and_empty_tables(spark, folder, is_empty):
    docs_df = (
        edge_case_table(spark)
        .withColumn("n_chars", lit(None).cast("bigint"))
        .filter(lit(not is_empty))
    )
    input_dtypes, (*filter_stages, (_, pack)) = docs_df.dtypes, STAGES
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    packed_doc_ids = {piece.doc_id for piece in pack(spark, docs_df, folder).collect()}
    assert packed_doc_ids == (set() if is_empty else {*EDGE_CASE_TEXTS} - {5})
