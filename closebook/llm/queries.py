"""Queries that run each operator with its production parameters on a folder of Parquet tables.

Texts and token ids are reduced to digests, which keeps the results small enough to compare between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from closebook.llm.decontamination import find_leaks
from closebook.llm.documents import in_fold, read_table, select_texts
from closebook.llm.jaccard import find_near_duplicates
from closebook.llm.language import fit_identifier, identify_languages
from closebook.llm.lines import build_keep_bitmaps, apply_keep_bitmap, split_lines
from closebook.llm.packing import split_into_pieces, pack_pieces
from closebook.llm.substrings import remove_duplicate_substrings
from closebook.llm.token_store import write_token_store
from closebook.llm.tokens import Vocabulary
from closebook.llm.toxicity import ToxicityTagger, score_toxicity, train_on_documents
from closebook.llm.warc.pages import archive_pages, read_archived_pages
from closebook.workspace import resolve_output_folder

# (held-out fold, number of folds) for each model.
TOXICITY_TEST_FOLD = (0, 5)
LANGUAGE_TEST_FOLD = (2, 4)

# Reference implementation of ``line_dedup`` in DuckDB SQL.
LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
), judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def fit_tagger_from_labels(spark: SparkSession, folder: str) -> ToxicityTagger:
    """Fit a toxicity tagger on the folder's labeled documents, excluding the test fold."""
    train_labels = read_table(spark, folder, "labels").filter(
        ~in_fold(*TOXICITY_TEST_FOLD)
    )
    return train_on_documents(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and tag toxic spans. ``held_out`` marks documents excluded from training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), fit_tagger_from_labels(spark, folder)
    )
    return scored.select(
        "doc_id",
        in_fold(*TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
        "spans",
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates (at least 80% Jaccard similarity on five-word shingles) and count links per document."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), count_links=True
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text. ``held_out`` marks documents excluded from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(*LANGUAGE_TEST_FOLD)
    predictions = identify_languages(docs, fit_identifier(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_packing(
    spark: SparkSession, folder: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Split documents into pieces and pack them into training sequences of at most 1024 tokens."""
    pieces = split_into_pieces(
        read_table(spark, folder, "documents"), Vocabulary.load(tokenizer)
    )
    return pack_pieces(replace_ids_with_checksum(pieces))


def token_shards(
    spark: SparkSession,
    folder: str,
    *,
    tokenizer: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Write the documents' token ids as searchable shards, then read them back and summarize each document."""
    docs = read_table(spark, folder, "documents")
    store = write_token_store(
        docs, resolve_output_folder(spark, output), Vocabulary.load(tokenizer)
    )
    return replace_ids_with_checksum(store.documents())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents contaminated by a benchmark item, and return the item and the location of the match."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, and summarize each remaining text."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and summarize each remaining text."""
    texts = select_texts(read_table(spark, folder, "documents"))
    return texts.join(build_keep_bitmaps(texts), "doc_id", "left").select(
        "doc_id",
        size(split_lines(col("text"))).cast("bigint").alias("n_lines"),
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        sha2(apply_keep_bitmap(col("text"), col("keep")), 256).alias("kept_sha256"),
    )


def page_archive(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write pages to WARC files with revisit records for duplicate payloads, then read back each page's metadata."""
    archive_folder = resolve_output_folder(spark, output)
    archive_pages(read_table(spark, folder, "pages"), archive_folder)
    return read_archived_pages(spark, archive_folder).drop("payload")
