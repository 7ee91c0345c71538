"""Exact substring deduplication across documents, using one suffix array per shard.

1. Find the anchors (see ``segments``) shared by multiple texts. Segments with other anchors contain no duplicates.
2. Partition the remaining segments into small shards. Equal strings of the minimum length always share a shard.
3. In each shard, compute longest common prefixes from the Burrows-Wheeler transform, capped at the minimum length.
   Suffixes that are still tied start with the same string, which is kept only in their earliest document.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from closebook.llm.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    merge_spans,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from closebook.llm.blocks import Columns, map_blocks, stream_groups
from closebook.llm.bwt import bounded_common_prefixes
from closebook.llm.documents import select_texts
from closebook.llm.segments import (
    NO_DOCUMENT,
    PACKETS_SCHEMA,
    ShardGroup,
    SegmentPartitioner,
    AnchoredWindows,
    deduplicate_segments,
)
from closebook.llm.sharing import ensure_deterministic_order, find_shared_keys
from closebook.operators.joins import salted_join
from closebook.session import get_shuffle_parallelism
from closebook.workspace import ScratchSpace, materialize

MIN_LENGTH = 50

# Sorting a shard takes about 50 bytes of memory per input byte.
SHARD_BYTES = 1 << 20
SHARDS_PER_GROUP = 16
SHARD_GROUPS_PER_TASK = 4

# Maximum number of hot anchors sent to every task for splitting. Any beyond this only make their shards larger.
MAX_HOT_ANCHORS = 4_000_000

SPANS_SCHEMA = "doc_id bigint, start int, end int"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per ``doc_id`` with ``n_bytes``, the maximal ``removed`` spans as byte offsets into its UTF-8 text,
    and the ``kept`` bytes, which may begin or end mid-character. Substrings are matched against the original input
    and never cross document boundaries. Duplicates within a single document are kept. Null and empty texts, and those
    shorter than ``min_length``, are left intact even if they are exact duplicates.

    Missing ids, duplicate rows, extra columns, very long texts and empty tables follow the rules in ``closebook.llm``.
    """
    if min_length < 1:
        raise ValueError("the minimum length must be positive")
    texts = select_texts(docs)
    windows = AnchoredWindows(min_length)
    with ScratchSpace(docs.sparkSession) as scratch:
        digests = scratch.materialize(
            _compute_digests(texts).filter(col("n_bytes") >= min_length)
        )
        originals = scratch.materialize(
            digests.groupBy("owner", "digest").agg(F.min("doc_id").alias("original"))
        )
        exact_duplicates = materialize(_find_exact_duplicates(digests, originals))
        anchor_count = (
            digests.agg(F.sum("n_bytes")).first()[0] or 0
        ) // windows.usual_run
        hashed_texts = texts.withColumn("owner", xxhash64("text"))
        shared_anchors = scratch.materialize(
            find_shared_keys(
                hashed_texts, partial(_extract_block_anchors, windows), anchor_count
            )
        )
        partitioner = _plan_shards(shared_anchors, windows, shard_bytes)
        tags = (
            shared_anchors.dropna(subset="owner")
            .groupBy("owner")
            .agg(collect_set("tag").alias("tags"))
        )
        candidates = materialize(
            tags.join(originals, "owner").select(
                col("original").alias("doc_id"), "tags"
            )
        )
    packets = map_blocks(
        ensure_deterministic_order(texts.join(candidates, "doc_id")),
        partitioner.deal,
        PACKETS_SCHEMA,
    )
    duplicate_spans = stream_groups(
        packets,
        ["crate"],
        partial(_find_duplicates_in_shard_group, min_length),
        SPANS_SCHEMA,
    )
    spans_by_doc = (
        duplicate_spans.union(exact_duplicates).repartition("doc_id").groupBy("doc_id")
    )
    texts_with_spans = texts.join(
        spans_by_doc.agg(collect_list(struct("start", "end")).alias("spans")),
        "doc_id",
        "left",
    )
    return map_blocks(texts_with_spans, _remove_spans_from_block, RESULT_SCHEMA)


def _compute_digests(texts: DataFrame) -> DataFrame:
    digest = unhex(sha2("text", 256))
    n_bytes = octet_length("text")
    return texts.select(
        "doc_id",
        xxhash64("text").alias("owner"),
        digest.alias("digest"),
        n_bytes.alias("n_bytes"),
    )


def _find_exact_duplicates(digests: DataFrame, originals: DataFrame) -> DataFrame:
    """Return a full-length span for each exact duplicate of an earlier text. Only the first occurrence is sharded."""
    return (
        salted_join(digests, originals, ["owner", "digest"], "inner", row_id="doc_id")
        .filter("doc_id > original")
        .select("doc_id", lit(0).alias("start"), col("n_bytes").alias("end"))
    )


def _extract_block_anchors(
    windows: AnchoredWindows, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    text_hashes, first_indices = np.unique(block["owner"].to_numpy(), return_index=True)
    data, offsets = flatten_bytes(block["text"].take(first_indices))
    runs = windows.runs(data, offsets)
    return runs.key, text_hashes.repeat(np.diff(np.searchsorted(runs.start, offsets)))


def _plan_shards(
    shared_anchors: DataFrame, windows: AnchoredWindows, shard_bytes: int
) -> SegmentPartitioner:
    """Build a partitioner for the target shard size. An anchor is hot if its segments alone would fill a shard."""
    segments_per_shard = max(1, shard_bytes // (windows.length + windows.usual_run))
    n_segments = shared_anchors.agg(count("owner")).first()[0]
    hot_anchors = shared_anchors.filter(col("occurrences") > segments_per_shard)
    if hot_anchors.count() > MAX_HOT_ANCHORS:
        hot_anchors = hot_anchors.orderBy(desc("occurrences")).limit(MAX_HOT_ANCHORS)
    n_shards = max(1, math.ceil(n_segments / segments_per_shard))
    n_groups = max(
        min(
            n_shards,
            SHARD_GROUPS_PER_TASK
            * get_shuffle_parallelism(shared_anchors.sparkSession),
        ),
        math.ceil(n_shards / SHARDS_PER_GROUP),
    )
    return SegmentPartitioner(
        windows,
        n_groups,
        math.ceil(n_shards / n_groups),
        np.sort(hot_anchors.select("tag").toArrow()["tag"].to_numpy()),
    )


def _find_duplicates_in_shard_group(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard_group = ShardGroup()
    for packets in batches:
        yield _locations_to_spans(shard_group.receive(packets))
    for locations, segments in shard_group.shards.values():
        yield _locations_to_spans(
            _find_duplicates_in_shard(locations, segments, min_length)
        )


def _locations_to_spans(locations: np.ndarray) -> Columns:
    doc_ids, starts, lengths = (
        locations[name].copy() for name in ("doc_id", "start", "length")
    )
    return {"doc_id": doc_ids, "start": starts, "end": starts + lengths}


def _find_duplicates_in_shard(
    locations: np.ndarray, segments: pa.Array, min_length: int
) -> np.ndarray:
    """Return locations with duplicates, trimmed to the duplicate span. Only a segment's earliest copy is indexed."""
    unique_segments, segment_ids, min_doc_ids = deduplicate_segments(
        segments, locations["doc_id"]
    )
    starts, ends = find_duplicate_spans(unique_segments, min_doc_ids, min_length)
    is_earliest = locations["doc_id"] == min_doc_ids[segment_ids]
    locations["start"][is_earliest] += starts[segment_ids[is_earliest]]
    locations["length"][is_earliest] = (ends - starts)[segment_ids[is_earliest]]
    return locations[locations["length"] > 0]


def find_duplicate_spans(
    segments: pa.Array, doc_ids: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per segment, the start and end of the windows also found in an earlier document (end is 0 if none)."""
    data, offsets = flatten_bytes(segments)
    suffix_array, lcp = bounded_common_prefixes(data, min_length)
    matches_previous = lcp == min_length
    tied_ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    group_ids = np.cumsum(~matches_previous[tied_ranks])
    positions = suffix_array[tied_ranks]
    segment_ids = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + min_length <= offsets[segment_ids + 1]

    min_doc_ids = np.full(len(tied_ranks) + 1, NO_DOCUMENT)
    np.minimum.at(min_doc_ids, group_ids[in_bounds], doc_ids[segment_ids[in_bounds]])
    is_duplicate = in_bounds & (doc_ids[segment_ids] > min_doc_ids[group_ids])
    segment_ids, relative_starts = (
        segment_ids[is_duplicate],
        (positions - offsets[segment_ids])[is_duplicate],
    )
    starts = np.diff(offsets)
    ends = np.zeros(len(segments), np.int64)
    np.minimum.at(starts, segment_ids, relative_starts)
    np.maximum.at(ends, segment_ids, relative_starts + min_length)
    return starts, ends


def _remove_spans_from_block(block: pa.RecordBatch) -> Columns:
    """Merge and remove each text's spans. Texts are spaced one position apart so spans never merge across documents."""
    data, offsets = flatten_bytes(block["text"])
    padded_offsets = offsets + np.arange(len(offsets))
    spans = block["spans"].flatten()
    base_offsets = padded_offsets[pc.list_parent_indices(block["spans"]).to_numpy()]
    starts, ends = merge_spans(
        base_offsets + spans.field("start").to_numpy(),
        base_offsets + spans.field("end").to_numpy(),
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    row_ids = lengths_to_run_ids(np.diff(span_offsets))
    kept_bytes = np.delete(data, concat_ranges(starts - row_ids, ends - starts))
    return {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": list_column(
            span_offsets,
            start=starts - padded_offsets[row_ids],
            end=ends - padded_offsets[row_ids],
        ),
        "kept": binary_column(
            kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
