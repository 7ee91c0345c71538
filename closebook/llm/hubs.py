"""Blocking for the similarity join: partitions candidate sets into groups of bounded size.

Nodes that share a prefix atom are grouped under that atom's *hub*, the smallest of their ids. A hub's members are
hash-partitioned into blocks, and a *tile* compares two blocks, or one block with itself. Each tile returns one row
per node rather than per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from closebook.llm.arrays import lengths_to_offsets
from closebook.llm.blocks import Columns, map_batches, map_groups
from closebook.llm.prefixes import JaccardThreshold, choose_prefix, links_in_tile
from closebook.operators.graphs import connected_components
from closebook.operators.joins import salted_join
from closebook.workspace import ScratchSpace

# Approximate upper bounds on the number of nodes and atoms per block.
BLOCK_NODES = 256
BLOCK_ATOMS = 250_000


@dataclass(frozen=True)
class Linker:
    """Links similar nodes. Input columns are ``node`` (id), ``documents`` (count), ``n_shingles`` and ``atoms``."""

    threshold: JaccardThreshold
    block_nodes: int
    scratch: ScratchSpace

    def components(self, nodes: DataFrame) -> DataFrame:
        """Return each linked ``node`` with its ``component``, skipping comparisons of already connected nodes.

        The first pass compares each block only with its two neighbours, which is enough to connect a large cluster
        of near-duplicates. The second compares only the members outside their hub's largest component with all others.
        """
        members = self._guests(nodes)
        partitioned = self._deal(members.withColumn("is_open", lit(True)))
        adjacent_blocks = array(
            *(pmod(col("block") + offset, "open_blocks") for offset in (-1, 1))
        )
        components = _build_components(
            self._compare(partitioned, array_distinct(adjacent_blocks))
        )
        large_hub_members = partitioned.filter("open_blocks > 1").select(
            members.columns
        )
        if large_hub_members.isEmpty():
            return components
        edges = self._compare(
            self._deal(self._mark_outsiders(large_hub_members, components)),
            _block_pairs_to_compare(),
        )
        return (
            components
            if edges.isEmpty()
            else _build_components(edges.select("node", "root").union(components))
        )

    def components_with_links(self, nodes: DataFrame) -> DataFrame:
        """Return the components plus ``links``, the total document count of each node's directly linked nodes.

        This requires comparing every pair of blocks within a hub.
        """
        edges = self._compare(
            self._deal(self._guests(nodes).withColumn("is_open", lit(True))),
            _block_pairs_to_compare(),
        )
        return _build_components(edges).join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node"
        )

    def _guests(self, nodes: DataFrame) -> DataFrame:
        """Choose each node's prefix and return one row for each hub of the node's shortest prefix."""
        schema = f"{nodes.schema.toDDL()}, shortest int, prefix int, matches bigint"
        nodes = self.scratch.materialize(
            map_batches(nodes, partial(_choose_prefixes, self.threshold), schema)
        )
        postings = nodes.select(
            "node", explode(F.slice("atoms.atom", 1, col("shortest"))).alias("atom")
        )
        hubs = (
            postings.groupBy("atom")
            .agg(F.min("node").alias("hub"), count("*").alias("nodes"))
            .filter("nodes > 1")
        )
        hubs_by_node = salted_join(
            postings, hubs, "atom", "inner", row_id="node"
        ).groupBy("node")
        nodes_with_hubs = nodes.join(
            hubs_by_node.agg(sort_array(collect_set("hub")).alias("hubs")), "node"
        )
        members = self.scratch.materialize(nodes_with_hubs).select(
            "*", posexplode("hubs").alias("visit", "hub")
        )
        return members.select(
            *nodes.columns,
            "hub",
            F.slice("hubs", 1, col("visit")).alias("earlier_hubs"),
        )

    def _mark_outsiders(self, members: DataFrame, components: DataFrame) -> DataFrame:
        labelled = members.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        labelled = self.scratch.materialize(labelled)
        sizes = labelled.groupBy("hub", "component").count()
        largest = sizes.groupBy("hub").agg(
            F.max(struct("count", "component"))["component"].alias("largest")
        )
        return salted_join(labelled, largest, "hub", row_id="node").withColumn(
            "is_open", expr("component != largest")
        )

    def _deal(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``block`` by hash. ``is_open`` members get a hub's first blocks, the others the rest."""

        def count_blocks(condition: Column) -> Column:
            num_atoms = F.sum(when(condition, F.size("atoms")))
            return ceil(
                greatest(
                    count_if(condition) / self.block_nodes, num_atoms / BLOCK_ATOMS
                )
            )

        is_open = col("is_open")
        node_hash = xxhash64("node")
        counts = members.groupBy("hub").agg(
            count_blocks(is_open).alias("open_blocks"),
            count_blocks(~is_open).alias("rest"),
        )
        block = when(is_open, pmod(node_hash, "open_blocks")).otherwise(
            col("open_blocks") + pmod(node_hash, "rest")
        )
        return salted_join(
            members, counts.filter("open_blocks > 0"), "hub", "inner", row_id="node"
        ).withColumn("block", block)

    def _compare(self, partitioned: DataFrame, other_blocks: Column) -> DataFrame:
        tiles = partitioned.withColumn("other", explode(other_blocks)).withColumns(
            {
                "left_block": least("block", "other"),
                "right_block": greatest("block", "other"),
            }
        )
        group_keys = ["hub", "left_block", "right_block"]
        schema = "node bigint, root bigint, links bigint"
        return self.scratch.materialize(
            map_groups(
                tiles, group_keys, partial(links_in_tile, self.threshold), schema
            )
        )


def _block_pairs_to_compare() -> Column:
    """Return the block ids to compare against: all blocks for an open block, otherwise only the open ones."""
    return sequence(
        lit(0), col("open_blocks") + when(col("is_open"), col("rest")).otherwise(0) - 1
    )


def _build_components(edges: DataFrame) -> DataFrame:
    non_root_nodes = connected_components(edges.select("node", "root"))
    return non_root_nodes.union(
        non_root_nodes.select("component", "component").distinct()
    )


def _choose_prefixes(
    threshold: JaccardThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        atoms, offsets = batch["atoms"].flatten(), lengths_to_offsets(
            batch["atoms"].value_lengths()
        )
        frequencies, weights = (
            atoms.field("holders").to_numpy(),
            atoms.field("weight").to_numpy(),
        )
        prefix_params = [
            choose_prefix(frequencies[start:end], weights[start:end], size, threshold)
            for (start, end), size in zip(
                pairwise(offsets), batch["n_shingles"].to_pylist(), strict=True
            )
        ]
        columns = [*batch.columns, *np.array(prefix_params, np.int64).reshape(-1, 3).T]
        yield dict(
            zip(
                [*batch.schema.names, "shortest", "prefix", "matches"],
                columns,
                strict=True,
            )
        )
