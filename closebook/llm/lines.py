"""Cross-document line deduplication for boilerplate such as menus and licence notices, using only Spark built-ins.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by hash, document and position, so that a line's
first occurrence in each document can be found in one streaming pass. The result is joined back to each document as
a compressed bitmap, and only then is the text read again.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bit_get,
    bit_or,
    bitwise_not,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from closebook.llm.documents import deduplicate_by_key, select_texts
from closebook.operators.joins import salted_join
from closebook.workspace import ScratchSpace, materialize

WHITESPACE = " \t\n\v\f\r"
WORD_BITS = 64
KEEP_ALL_MASK = -1


def split_lines(text: Column) -> Column:
    """Split text on line feeds; null or empty text yields one empty line."""
    return split(coalesce(text, lit("")), "\n")


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_dropped`` and the ``keep`` bitmap for each document with at least one dropped line.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line that appears in at least
    ``min_documents`` documents is dropped everywhere; ``keep_first`` retains its first occurrence in the document
    with the smallest id. Blank lines are always kept, so null and empty texts are unaffected. Duplicate rows count
    as one document, while identical texts with different ids count separately.

    ``keep`` maps ``n`` to a 64-bit word for the lines starting at ``64 * n``, least significant bit first, where 1
    means the line is kept. All-ones words are omitted. The result grows with the corpus, so it has a shuffle hash
    join hint to prevent a broadcast, however well its files compress.

    See ``closebook.llm`` for how null ids, duplicate rows, extra columns, very long texts and empty tables are handled.
    """
    first_occurrence = F.min("doc_id").alias("first_doc"), min_by(
        "position", "doc_id"
    ).alias("first_position")
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.materialize(_hash_lines(select_texts(docs)))
        frequent_lines = scratch.materialize(
            _deduplicate_within_documents(lines)
            .groupBy("hash", "check")
            .agg(count("*").alias("documents"), *first_occurrence)
            .filter(col("documents") >= min_documents)
        )
        dropped_lines = salted_join(
            lines,
            frequent_lines,
            ["hash", "check"],
            "inner",
            row_id=["doc_id", "position"],
        )
        if keep_first:
            dropped_lines = dropped_lines.filter(
                "doc_id != first_doc OR position != first_position"
            )
        return materialize(_aggregate_bitmaps(dropped_lines)).hint("shuffle_hash")


def drop_duplicate_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove the duplicate lines identified by ``build_keep_bitmaps``, preserving all documents and columns.

    A document whose lines are all dropped is kept with empty text. Null text stays null.
    """
    docs = deduplicate_by_key(docs)
    bitmaps = build_keep_bitmaps(docs, min_documents, keep_first)
    docs_with_bitmaps = docs.select("doc_id", struct("*").alias("row")).join(
        bitmaps, "doc_id", "left"
    )
    updated_row = col("row").withField(
        "text", apply_keep_bitmap(col("row.text"), col("keep"))
    )
    return docs_with_bitmaps.select(updated_row.alias("row")).select("row.*")


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Filter the lines of ``text`` by ``bitmap``; a null bitmap keeps all lines.

    The bitmap is unpacked once to avoid a map lookup per line.
    """
    word_indices = sequence(lit(0), array_max(map_keys(bitmap)))
    words = transform(
        word_indices, lambda i: coalesce(try_element_at(bitmap, i), lit(KEEP_ALL_MASK))
    )
    bit_positions = sequence(lit(0), lit(WORD_BITS - 1))
    bits = flatten(
        transform(
            words, lambda word: transform(bit_positions, lambda pos: bit_get(word, pos))
        )
    )
    masked_lines = zip_with(
        split_lines(text), bits, lambda line, bit: when(~bit.eqNullSafe(0), line)
    )
    return when(bitmap.isNull(), text).otherwise(array_join(masked_lines, "\n"))


def _hash_lines(texts: DataFrame) -> DataFrame:
    return (
        texts.select(
            "doc_id", posexplode(split_lines(col("text"))).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(col("line") != "")
        .withColumn("key", translate("line", ascii_uppercase, ascii_lowercase))
        .select(
            xxhash64("key").alias("hash"),
            xxhash64(lit(1), "key").alias("check"),
            "doc_id",
            "position",
        )
    )


def _deduplicate_within_documents(lines: DataFrame) -> DataFrame:
    """Keep the first occurrence of each line within each document.

    The range partitioning key includes ``doc_id`` to avoid skew from very common lines. The window reuses this
    partitioning and sort order, so it adds no shuffle.
    """
    partition_keys = ["hash", "check", "doc_id"]
    return (
        lines.repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys, "position")
        .withColumn(
            "occurrence",
            row_number().over(Window.partitionBy(*partition_keys).orderBy("position")),
        )
        .filter("occurrence = 1")
    )


def _aggregate_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), col("position") % WORD_BITS
    )
    return (
        dropped_lines.groupBy(
            "doc_id", (col("position") / WORD_BITS).cast("int").alias("word")
        )
        .agg(bitwise_not(bit_or(bit_mask)).alias("bits"), count("*").alias("lines"))
        .groupBy("doc_id")
        .agg(
            F.sum("lines").alias("n_dropped"),
            map_from_entries(sort_array(collect_list(struct("word", "bits")))).alias(
                "keep"
            ),
        )
    )
