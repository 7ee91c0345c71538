"""Benchmark contamination detection that tolerates partial matches, small edits, and case or punctuation changes.

The benchmark is broadcast in partitions of bounded size, so corpus text is not shuffled.
"""

import math
from dataclasses import asdict, dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from closebook.llm.blocks import Columns, map_blocks
from closebook.llm.documents import (
    deduplicate_by_key,
    text_or_empty,
    select_texts,
    exclude_documents,
)
from closebook.llm.qgrams import WindowIndex
from closebook.workspace import materialize

# The index uses about 60 bytes per character. Larger benchmarks are partitioned, with one corpus scan per partition.
PART_CHARS = 2_000_000

LEAKS_SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"


@dataclass(frozen=True)
class MatchRule:
    """Fuzzy matching criteria for benchmark items.

    A document matches an item if it contains one of the item's windows with at most ``edit_rate`` edits per character.

    Texts are lowercased, and each run of whitespace and punctuation is collapsed to one character. Sliding windows
    are ``window`` characters long with a stride of 1. A shorter item forms a single window, and items shorter than
    ``min_length`` are ignored as too common. The edit budget is capped so that at least one q-gram of a window stays
    intact.
    """

    window: int = 80
    edit_rate: float = 0.08
    q: int = 10
    min_length: int = 24


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule | None = None,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Return one row per matching (``doc_id``, ``item_id``) pair; ``benchmark`` needs ``item_id`` and ``text``.

    ``start`` and ``end`` are code point offsets spanning all matches, and ``edits`` is the edit distance of the best
    window. Null and empty texts never match. Duplicate rows count once, identical items with different ids are all
    reported, and items without an id are reported with a null ``item_id``.

    See ``closebook.llm`` for how null ids, duplicate rows, extra columns, very long texts and empty tables are handled.
    """
    texts = select_texts(docs)
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    num_partitions = max(
        1, math.ceil((items.agg(F.sum(length("text"))).first()[0] or 0) / part_chars)
    )
    partition_id = pmod(xxhash64("text"), lit(num_partitions))
    matches = (
        _search(texts, items.filter(partition_id == i), rule or MatchRule())
        for i in range(num_partitions)
    )
    return (
        reduce(DataFrame.union, matches)
        .groupBy("doc_id", "item_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("edits").alias("edits"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule | None = None
) -> DataFrame:
    """Drop documents that match a benchmark item, preserving all columns. Documents without text are kept."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(docs, find_leaks(docs, benchmark, rule))


def _search(texts: DataFrame, items: DataFrame, rule: MatchRule) -> DataFrame:
    items_table = items.toArrow()
    index = WindowIndex(items_table["text"].combine_chunks(), **asdict(rule))
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index, items_table["item_id"].combine_chunks())
    )
    try:
        return materialize(
            map_blocks(texts, partial(_search_block, broadcast_index), LEAKS_SCHEMA)
        )
    finally:
        broadcast_index.destroy()


def _search_block(shared: Broadcast, block: pa.RecordBatch) -> Columns:
    index, item_ids = shared.value
    matches = index.search(block["text"])
    return {
        "doc_id": block["doc_id"].take(matches.pop("row")),
        "item_id": item_ids.take(matches.pop("item")),
        **matches,
    }
