"""Detection of hashed keys with more than one owner in a large corpus, shuffling only a few bytes per key.

A key's high bits determine its bucket. Only its low 32 bits, its *tag*, are shuffled, packed into one row with the
block's other tags for that bucket. A key duplicated within a block counts as shared regardless of other blocks. Such
keys are pre-aggregated to one count per block, which the bucket sums incrementally, so hot keys do not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebook.llm.arrays import binary_column, flatten_bytes, run_offsets
from closebook.llm.blocks import Columns, map_blocks, stream_groups
from closebook.session import get_shuffle_parallelism

KEYS_PER_BUCKET = 1_000_000

# Packed row kinds, by what ``values`` holds: owners of keys that are unique in their block (ALONE), counts of keys
# duplicated in their block (COUNTED), or owners of those duplicated keys (SETTLED).
ALONE, COUNTED, SETTLED = range(3)

BlockKeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def keys_to_tags(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32).view(np.int32)


def keys_to_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))


def ensure_deterministic_order(texts: DataFrame) -> DataFrame:
    """Sort within partitions so a retried task builds the same blocks and emits the same rows as the failed attempt."""
    return texts.sortWithinPartitions("doc_id")


def find_shared_keys(
    texts: DataFrame, keys_of: BlockKeyExtractor, expected_keys: int
) -> DataFrame:
    """Return an (``owner``, ``tag``) row per occurrence of a shared key, and a (``tag``, ``occurrences``) row per key.

    ``keys_of`` returns a block's uniformly distributed 64-bit keys and their owners. Each row's unused column is null.
    There are no false negatives, but tag collisions make about one in 4,000 unshared keys a false positive. An owner
    that appears in several blocks does not share keys with itself, but is reported for each of those blocks.
    """
    buckets = max(
        get_shuffle_parallelism(texts.sparkSession),
        math.ceil(expected_keys / KEYS_PER_BUCKET),
    )
    schema = "bucket bigint, kind tinyint, tags binary, values binary"
    packed = map_blocks(
        ensure_deterministic_order(texts),
        partial(_pack_block, keys_of, buckets),
        schema,
    )
    return stream_groups(
        packed,
        ["bucket"],
        _find_duplicates_in_bucket,
        "owner bigint, tag int, occurrences bigint",
    )


def _pack_block(
    keys_of: BlockKeyExtractor, buckets: int, block: pa.RecordBatch
) -> Columns:
    keys, owners = keys_of(block)
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.diff(offsets).repeat(np.diff(offsets))
    is_singleton = counts == 1
    duplicate_indices = order[offsets[:-1][np.diff(offsets) > 1]]
    key_buckets = keys_to_buckets(keys, buckets)
    salted_buckets = keys_to_buckets(keys.sum(keepdims=True), buckets).repeat(len(keys))
    parts = [
        _pack_rows(
            ALONE, key_buckets[is_singleton], keys[is_singleton], owners[is_singleton]
        ),
        _pack_rows(
            COUNTED,
            key_buckets[duplicate_indices],
            keys[duplicate_indices],
            counts[duplicate_indices],
        ),
        _pack_rows(
            SETTLED,
            salted_buckets[~is_singleton],
            keys[~is_singleton],
            owners[~is_singleton],
        ),
    ]
    return {name: pa.concat_arrays([part[name] for part in parts]) for name in parts[0]}


def _pack_rows(
    kind: int, buckets: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> Columns:
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    return {
        "bucket": pa.array(buckets[order[offsets[:-1]]]),
        "kind": pa.array(np.full(len(offsets) - 1, kind, np.int8)),
        "tags": binary_column(keys_to_tags(keys)[order], offsets),
        "values": binary_column(values[order], offsets),
    }


def _unpack_rows(batch: pa.RecordBatch, kind: int) -> tuple[np.ndarray, np.ndarray]:
    rows = batch.filter(pc.equal(batch["kind"], kind))
    return flatten_bytes(rows["tags"])[0].view(np.int32), flatten_bytes(rows["values"])[
        0
    ].view(np.int64)


def _concat_parts(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    tags, values = zip(*parts, strict=True)
    return np.concatenate(tags), np.concatenate(values)


def _sum_counts_by_tag(
    tags: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(tags)
    run_starts = run_offsets(tags[order])[:-1]
    return tags[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _build_owner_rows(tags: np.ndarray, owners: np.ndarray) -> Columns:
    return {
        "owner": owners,
        "tag": tags,
        "occurrences": pa.nulls(len(owners), pa.int64()),
    }


def _find_duplicates_in_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    singletons = []
    tag_counts = (np.empty(0, np.int32), np.empty(0, np.int64))
    for batch in batches:
        singletons.append(_unpack_rows(batch, ALONE))
        tag_counts = _sum_counts_by_tag(
            *_concat_parts(tag_counts, _unpack_rows(batch, COUNTED))
        )
        yield _build_owner_rows(*_unpack_rows(batch, SETTLED))
    tags, values = _concat_parts(*singletons, tag_counts)
    singletons.clear()
    order = np.argsort(tags)
    offsets = run_offsets(tags[order])
    run_starts = offsets[:-1]
    is_singleton = order < len(tags) - len(tag_counts[0])
    sorted_values = values[order]
    is_duplicate = ~is_singleton | (
        sorted_values != sorted_values[run_starts].repeat(np.diff(offsets))
    )
    is_shared = np.logical_or.reduceat(is_duplicate, run_starts)
    totals = np.add.reduceat(np.where(is_singleton, 1, sorted_values), run_starts)
    shared_indices = np.sort(order[is_singleton & is_shared.repeat(np.diff(offsets))])
    yield _build_owner_rows(tags[shared_indices], values[shared_indices])
    shared_tags = tags[order[run_starts[is_shared]]]
    yield {
        "owner": pa.nulls(len(shared_tags), pa.int64()),
        "tag": shared_tags,
        "occurrences": totals[is_shared],
    }
