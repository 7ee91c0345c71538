import duckdb
import pyarrow.parquet as pq

from closebook.llm.lines import drop_duplicate_lines, build_keep_bitmaps
from closebook.llm.queries import LINE_DEDUP_SQL, line_dedup
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    edge_case_table,
    table,
)


def run_line_dedup(spark, texts, **options):
    return {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            drop_duplicate_lines(table(spark, texts), **options)
        ).items()
    }


def test_drops_lines_at_document_frequency_threshold(spark):
    texts = {
        1: "Menu\nrare\nrare\n\nÉ",
        2: " MENU\t\r\nrare\n \né\nmenu",
        3: "\x0bmenu\x0c",
        4: "\u00a0menu\n\nÉ",
    }
    assert run_line_dedup(spark, texts, min_documents=3) == {
        1: "rare\nrare\n\nÉ",
        2: "rare\n \né",
        3: "",
        4: texts[4],
    }


def test_keep_first_retains_first_occurrence(spark):
    texts = {7: "a\nb", 5: "c\nb\nb\na", 9: "b\nd"}
    assert run_line_dedup(spark, texts, min_documents=2, keep_first=True) == {
        5: "c\nb\na",
        7: "",
        9: "d",
    }


def test_stores_only_bitmap_words_with_dropped_lines(spark):
    lines = [f"line {number}" for number in range(200)]
    docs_df = table(
        spark, {1: "\n".join(lines), 2: "line 0\nline 63\nline 129", 3: "other"}
    )
    assert collect_by_id(build_keep_bitmaps(docs_df, min_documents=2)) == {
        1: {"n_dropped": 3, "keep": [(0, 2**63 - 2), (2, ~2)]},
        2: {"n_dropped": 3, "keep": [(0, ~7)]},
    }


def test_drops_hot_key_line_shared_by_all_documents(spark, as_if_large):
    texts = {doc_id: f"footer\nown {doc_id}\nfooter" for doc_id in range(200)}
    assert run_line_dedup(spark, texts) == {doc_id: f"own {doc_id}" for doc_id in texts}


def test_preserves_columns_of_edge_case_documents(spark):
    actual = collect_by_id(
        drop_duplicate_lines(edge_case_table(spark), min_documents=2)
    )
    extra_columns = {name: name for name in CLASHING_NAMES}
    assert actual == {
        doc_id: {"text": text, **extra_columns}
        for doc_id, text in (EDGE_CASE_TEXTS | {-1: None, 4: "", 5: ""}).items()
    }


def test_empty_table_returns_no_rows(spark):
    assert run_line_dedup(spark, {}) == {}


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_folder):
    conn = duckdb.connect()
    conn.register("documents", pq.read_table(f"{sample_folder}/documents.parquet"))
    result_df = line_dedup(spark, sample_folder)
    assert sorted(result_df.collect()) == sorted(conn.sql(LINE_DEDUP_SQL).fetchall())
    assert not any(
        keyword in result_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )
