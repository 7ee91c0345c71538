"""Graph algorithms implemented as iterative joins.

The number of iterations is logarithmic in the length of the longest path. Each iteration is materialized to shared
storage, so losing an executor costs at most one iteration. High-degree nodes are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from closebook.functions.columns import all_not_null
from closebook.operators.joins import salted_join
from closebook.operators.skew import HotKeys, find_hot_keys
from closebook.workspace import materialize


def _materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same job."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, count_if(condition).alias("rows"))
    )
    return materialized, observation.get["rows"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's smallest node id.

    ``edges`` has two id columns. Isolated nodes and the smallest node of each component are omitted. Implements
    the alternating large-star, small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014).
    """
    endpoint_cols = edges.columns
    current_edges = (
        edges.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .filter("high > low")
        .distinct()
    )
    current_edges, changed_count = _materialize_and_count(current_edges, lit(True))
    while changed_count:
        nodes = current_edges.select(
            "high", "low", explode(array("high", "low")).alias("node")
        )
        hot = find_hot_keys(nodes, ["node"], ["high", "low"])
        current_edges, changed_count = _materialize_and_count(
            _small_star(_large_star(current_edges, hot), hot), col("changed")
        )
    return current_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(bool_or("changed").alias("changed"))


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _min_neighbour(edges, "low"), "low", row_id="high", hot=hot
    )
    return _deduplicate_edges(
        joined.select(
            "high",
            coalesce("smallest", "low").alias("low"),
            all_not_null("smallest").alias("changed"),
        )
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(
        edges, _min_neighbour(edges, "high"), "high", row_id="low", hot=hot
    )
    is_reconnected = col("low") != col("smallest")
    return _deduplicate_edges(
        joined.select(
            when(is_reconnected, col("low")).otherwise(col("high")).alias("high"),
            col("smallest").alias("low"),
            (is_reconnected | col("changed")).alias("changed"),
        )
    )


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each node's ``root``, ``depth`` and the sum of each measure over its descendants.

    ``nodes`` has a unique ``id``, a ``parent`` that is null or an existing id, and non-null measures.
    Nodes that are in a cycle, or lead into one, have no root and get nulls.

    Each iteration doubles ``distance``: ``ancestor`` is the node that many levels up, and the sums cover descendants
    fewer than that many levels down. A node with no such ancestor is resolved and is not rewritten, so the active
    set shrinks quickly. Once an iteration resolves no more nodes, only cycles remain.
    """
    is_root = col("parent").isNull()
    is_active = all_not_null("ancestor")
    total_cols = {name: f"_below_{name}" for name in measures}
    initial_state = nodes.select(
        "id",
        col("parent").alias("ancestor"),
        when(is_root, col("id")).alias("root"),
        when(is_root, 0).alias("depth"),
        *measures,
        *((col(name) * 0).alias(total) for name, total in total_cols.items()),
    )
    state, active_count = _materialize_and_count(initial_state, is_active)
    accumulated = state
    distance = 1
    previous_count = None
    while active_count and active_count != previous_count:
        previous_count = active_count
        next_state = _pointer_jumping_step(
            state.filter(is_active),
            accumulated.filter(is_active | all_not_null("root")),
            total_cols,
            distance,
        )
        state, active_count = _materialize_and_count(next_state, is_active)
        accumulated = accumulated.filter(~is_active).unionByName(state)
        distance = distance * 2
    return accumulated.groupBy("id").agg(
        F.max("root").alias("root"),
        F.max("depth").alias("depth"),
        *(
            when(all_not_null(F.max("root")), F.sum(total)).alias(name)
            for name, total in total_cols.items()
        ),
    )


def _pointer_jumping_step(
    active_nodes: DataFrame,
    all_nodes: DataFrame,
    total_cols: dict[str, str],
    distance: int,
) -> DataFrame:
    """Return the active nodes' next state, plus a row of partial sums for each resolved node that receives any."""
    ancestors = all_nodes.select(
        col("id").alias("ancestor"), col("ancestor").alias("next"), "root", "depth"
    )
    updated_nodes = salted_join(
        active_nodes.drop("root", "depth"), ancestors, "ancestor", "inner"
    ).select(
        "id",
        col("next").alias("ancestor"),
        "root",
        (col("depth") + distance).alias("depth"),
        *total_cols,
        *total_cols.values(),
    )
    contributions = active_nodes.select(
        col("ancestor").alias("id"),
        *((col(name) + col(total)).alias(total) for name, total in total_cols.items()),
    )
    return (
        updated_nodes.unionByName(contributions, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("ancestor", "root", "depth", *total_cols)
            ),
            *(F.sum(total).alias(total) for total in total_cols.values()),
        )
    )
