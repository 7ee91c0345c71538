"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the folder containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage but the last preserves the input columns.

Every stage drops rows with a null id and treats rows that share an id as one document. Documents with null or empty
text pass all filters and are packed as a single EOS token. Text is never truncated, extra columns are passed
through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from closebook.llm.decontamination import drop_contaminated
from closebook.llm.documents import read_table
from closebook.llm.jaccard import drop_near_duplicates
from closebook.llm.lines import drop_duplicate_lines
from closebook.llm.packing import split_into_pieces, pack_pieces
from closebook.llm.queries import fit_tagger_from_labels, replace_ids_with_checksum
from closebook.llm.tokens import Vocabulary
from closebook.llm.toxicity import drop_toxic
from closebook.workspace import ScratchSpace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a toxic span, using a tagger trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, fit_tagger_from_labels(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and recompute ``n_chars``. No documents are dropped."""
    cleaned_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and its position in a packed sequence of at most 1024 tokens."""
    return pack_pieces(
        replace_ids_with_checksum(split_into_pieces(docs, Vocabulary.load()))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
