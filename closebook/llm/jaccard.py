"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Each stage reduces the work without introducing false negatives:

1. Documents with identical shingle sets are deduplicated into one *set*.
2. Sets that overlap too little with the rest of the corpus to have any match are pruned.
3. The remaining shingles are counted and merged into atoms (see ``prefixes``). Sets that differ only in shingles
   unique to them, such as the same page with different timestamps, are collapsed into one *node*.
4. Each node's prefix is extended while doing so lowers its estimated cost.
5. Nodes that share a prefix atom are grouped (see ``hubs``), and pairs with enough prefix matches are verified.

Shingles are compared by 64-bit hashes.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from closebook.llm.arrays import mix, lengths_to_offsets, sorted_distinct
from closebook.llm.blocks import Columns, map_blocks
from closebook.llm.documents import deduplicate_by_key, select_texts, exclude_documents
from closebook.llm.hubs import BLOCK_NODES, Linker
from closebook.llm.prefixes import JaccardThreshold
from closebook.llm.sharing import find_shared_keys
from closebook.llm.shingles import SHINGLE_WORDS, hash_shingles
from closebook.operators.joins import broadcast_if_small, salted_join
from closebook.workspace import ScratchSpace, materialize

DEFAULT_PERCENT = 80

# The screening prefix requires one match for every this many shingles in a set.
SHINGLES_PER_SCREENING_MATCH = 5


def find_near_duplicates(
    docs: DataFrame,
    percent: int = DEFAULT_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = False,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per ``doc_id`` with ``n_shingles``, the size of its shingle set, and ``component_id``, the smallest
    id in its connected component. A text with fewer than ``shingle_words`` words forms a single shingle. Null and
    blank texts have no shingles and are never linked, even to each other.

    ``count_links`` adds ``n_links``, the number of directly linked documents. Unlike computing the components alone,
    this is quadratic in the number of distinct near-duplicates in a cluster.

    See ``closebook.llm`` for how null ids, duplicate rows, extra columns, very long texts and empty tables are handled.
    """
    texts = select_texts(docs)
    threshold = JaccardThreshold(percent)
    with ScratchSpace(docs.sparkSession) as scratch:
        schema = "doc_id bigint, n_shingles bigint, owner bigint, check bigint"
        digests = scratch.materialize(
            map_blocks(texts, partial(_describe_block, shingle_words), schema)
        )
        set_keys = ["owner", "check", "n_shingles"]
        docs_by_set = digests.filter("n_shingles > 0").groupBy(*set_keys)
        sets = scratch.materialize(
            docs_by_set.agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
        )
        candidates = scratch.materialize(
            _filter_candidate_sets(texts, sets, shingle_words, threshold)
        )
        profiles = scratch.materialize(
            _build_profiles(texts, candidates, shingle_words, threshold, scratch)
        )
        linked_sets = _link_sets(
            profiles, Linker(threshold, block_nodes, scratch), count_links
        )
        joined = salted_join(
            digests, sets.join(linked_sets, "set_id", "left"), set_keys, row_id="doc_id"
        )
        component = coalesce("component", "set_id", "doc_id").alias("component_id")
        link_cols = (
            [(zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links")]
            if count_links
            else []
        )
        return materialize(joined.select("doc_id", "n_shingles", component, *link_cols))


def drop_near_duplicates(
    docs: DataFrame, percent: int = DEFAULT_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Documents without words are always kept.
    """
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs,
        find_near_duplicates(docs, percent, shingle_words).filter(
            "component_id != doc_id"
        ),
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, offsets = hash_shingles(texts, shingle_words)
    return [sorted_distinct(hashes[start:end]) for start, end in pairwise(offsets)]


def _compute_set_digests(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's 128-bit digest as two 64-bit halves."""
    return (
        np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64).reshape(-1, 2).T
    )


def _describe_block(shingle_words: int, block: pa.RecordBatch) -> Columns:
    sets = _build_shingle_sets(block["text"], shingle_words)
    set_hashes, check_hashes = _compute_set_digests(sets)
    return {
        "doc_id": block["doc_id"],
        "n_shingles": list(map(len, sets)),
        "owner": set_hashes,
        "check": check_hashes,
    }


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Keep the sets whose extended, hash-ordered prefix has enough matches across all other prefixes combined.

    Hash order needs no frequency counts, so only the prefixes are shuffled. The required match count is a lower
    bound based on the smallest set that could match.
    """
    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    extract_prefixes = partial(_screening_prefixes, shingle_words, threshold)
    shared_keys = find_shared_keys(
        texts, extract_prefixes, _screening_length(total_shingles, threshold)
    ).dropna(subset="owner")
    is_candidate = (
        col("count") * SHINGLES_PER_SCREENING_MATCH * 100
        >= col("n_shingles") * threshold.percent
    )
    return (
        sets.join(shared_keys.groupBy("owner").count(), "owner")
        .filter(is_candidate)
        .select("set_id", "n_shingles", "copies")
    )


def _screening_length(size: int, threshold: JaccardThreshold) -> int:
    return size - threshold.min_overlap(size) + size // SHINGLES_PER_SCREENING_MATCH + 1


def _screening_prefixes(
    shingle_words: int, threshold: JaccardThreshold, block: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    sets = _build_shingle_sets(block["text"], shingle_words)
    set_hashes, distinct_rows = np.unique(
        _compute_set_digests(sets)[0], return_index=True
    )
    prefixes = [
        sets[row][: _screening_length(len(sets[row]), threshold)]
        for row in distinct_rows
    ]
    return mix(np.concatenate(prefixes)), set_hashes.repeat(list(map(len, prefixes)))


def _list_shingles(shingle_words: int, block: pa.RecordBatch) -> Columns:
    sets = _build_shingle_sets(block["text"], shingle_words)
    offsets = pa.array(lengths_to_offsets(list(map(len, sets))), pa.int32())
    return {
        "set_id": block["doc_id"],
        "shingles": pa.ListArray.from_arrays(offsets, np.hstack(sets).view(np.int64)),
    }


def _build_profiles(
    texts: DataFrame,
    candidates: DataFrame,
    shingle_words: int,
    threshold: JaccardThreshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add each set's ``atoms``, sorted by ascending frequency, and a ``profile`` hash of its size and atoms."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select(col("set_id").alias("doc_id"))), "doc_id"
    )
    shingle_sets = map_blocks(
        candidate_texts,
        partial(_list_shingles, shingle_words),
        "set_id bigint, shingles array<bigint>",
    )
    postings = scratch.materialize(shingle_sets).select(
        "set_id", explode("shingles").alias("shingle")
    )
    atoms = postings.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("set_id")).alias("atom")
    )
    return (
        salted_join(
            postings, atoms.filter("holders > 1"), "shingle", "inner", row_id="set_id"
        )
        .groupBy("set_id", "holders", "atom")
        .agg(count("*").alias("weight"))
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("holders", "atom", "weight"))).alias(
                "atoms"
            ),
            F.sum("weight"),
        )
        .toDF("set_id", "atoms", "shared")
        .join(candidates, "set_id")
        .filter(threshold.is_met(col("shared"), col("n_shingles"), col("shared")))
        .withColumn(
            "profile", unhex(sha2(to_json(struct("n_shingles", "atoms.atom")), 256))
        )
    )


def _link_sets(profiles: DataFrame, linker: Linker, count_links: bool) -> DataFrame:
    """Return each linked ``set_id`` with its ``component`` and, optionally, its ``links`` to other sets' documents.

    Sets in the same node share all their atoms. They are linked to each other only if that overlap meets the
    threshold, but are always linked to the same other nodes.
    """
    nodes = profiles.groupBy("profile").agg(
        F.min("set_id").alias("node"), F.sum("copies").alias("documents")
    )
    members = linker.scratch.materialize(
        salted_join(profiles, nodes, "profile", "inner", row_id="set_id")
    )
    representatives = members.filter("set_id = node").select(
        "node", "documents", "n_shingles", "atoms"
    )
    components = (
        linker.components_with_links(representatives)
        if count_links
        else linker.components(representatives)
    )
    meets_threshold = linker.threshold.is_met(
        col("shared"), col("n_shingles"), col("n_shingles")
    )
    intra_node_links = when(
        meets_threshold, col("documents") - col("copies")
    ).otherwise(0)
    link_cols = (
        [(intra_node_links + zeroifnull("links")).alias("links")] if count_links else []
    )
    return (
        salted_join(members, components, "node", row_id="set_id")
        .filter(meets_threshold | col("component").isNotNull())
        .select("set_id", coalesce("component", "node").alias("component"), *link_cols)
    )
