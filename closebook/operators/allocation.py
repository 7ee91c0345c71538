"""Allocate spends to credit grants, earliest-expiring grant first.

Allocation is sequential: the grants a spend consumes depend on every earlier spend. A regular account is
allocated with running sums where possible, and otherwise replayed in one task. A hot account is split into time
slices and solved exactly in four parallel steps, using the fact that the allocation is a maximum matching in a
convex bipartite graph (Glover 1967; Dekel and Sahni 1984):

1. Replay each slice independently. Treat the amount drawn from a grant as available from the start of that slice,
   and the remainder from the start of the next. Grants now start only on slice boundaries.
2. Regroup by the slice in which each grant expires, and replay that slice backwards to find how much of
   those grants it can consume. Amounts now also expire on slice boundaries.
3. Replay the account on totals per pair of slices. This gives the amount each slice's spends draw from
   the grants expiring in each later slice.
4. Replay each group from step 2 forwards, substituting those draws for the earlier slices' spends.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    inline,
    least,
    lit,
    struct,
    when,
)

from closebook.functions.money import negative_part, positive_part
from closebook.operators.replay import replay
from closebook.operators.skew import HotKeys, HotKeySlicer, find_hot_keys
from closebook.workspace import materialize

NO_EXPIRY = 2**62
GRANT_COLUMNS = ("account", "id", "at", "lapses", "granted")


def allocate_spends(movements: DataFrame) -> DataFrame:
    """Return each grant's ``account``, ``id``, ``at``, ``lapses``, ``granted`` and the amount ``used``.

    ``movements`` has non-null integer columns: ``account``, ``id``, the event time ``at``, signed ``cents``, and
    ``lapses`` (a grant's expiry time, or ``NO_EXPIRY``). Movements are applied in order of ``at`` and ``id``. A spend
    draws on earlier grants that expire after it; any amount they cannot cover is dropped.
    """
    movements = movements.filter(col("cents") != 0).withColumn("granted", col("cents"))
    hot = find_hot_keys(movements, ["account"])
    if not hot:
        return _allocate_unsliced(movements)
    movements = materialize(movements)
    is_hot = hot.covers(["account"])
    return _allocate_unsliced(movements.filter(~is_hot)).union(
        _allocate_sliced(_assign_slices(movements.filter(is_hot), hot))
    )


def _allocate_unsliced(movements: DataFrame) -> DataFrame:
    """Replay accounts that have both a spend and an expiring grant; use FIFO allocation for the rest."""
    account_window = Window.partitionBy("account")
    is_grant = col("cents") > 0
    has_spend, has_expiry = (
        bool_or(flag).over(account_window)
        for flag in (~is_grant, is_grant & (col("lapses") < NO_EXPIRY))
    )
    flagged = materialize(movements.withColumn("needs_replay", has_spend & has_expiry))
    replayed = _replay_forwards(flagged.filter("needs_replay"), ["account"])
    fifo_allocated = _allocate_fifo(flagged.filter("NOT needs_replay"))
    return replayed.select(*GRANT_COLUMNS, col("drawn").alias("used")).union(
        fifo_allocated
    )


def _allocate_fifo(movements: DataFrame) -> DataFrame:
    """Consume grants in FIFO order, ignoring expiry. The total drawn is total spend minus the largest overdraft."""
    account_window = Window.partitionBy("account")
    running_window = account_window.orderBy("at", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_drawn = F.sum(negative_part("cents")).over(account_window) - negative_part(
        F.min("balance").over(account_window)
    )
    granted_before = F.sum(positive_part("cents")).over(running_window) - col("cents")
    return (
        movements.withColumn("balance", F.sum("cents").over(running_window))
        .withColumn("used", least(positive_part(total_drawn - granted_before), "cents"))
        .filter("cents > 0")
        .select(*GRANT_COLUMNS, "used")
    )


def _assign_slices(movements: DataFrame, hot: HotKeys) -> DataFrame:
    """Add the ``slice`` in which a movement takes effect and the ``last_slice`` in which it expires.

    Expiries also count as events, so grants are distributed evenly by both start and expiry time.
    A task processes either one slice's rows or one row per pair of slices; the cube root balances the two sizes.
    """
    start_key = ["at", lit(1), "at", "id"]
    expiry_key = ["lapses", lit(0), "at", "id"]
    order_by = ["time", "phase", "opened", "id"]
    events = movements.select("account", *start_key).union(
        movements.filter("cents > 0").select("account", *expiry_key)
    )
    num_slices = min(hot.pieces, round(hot.rows ** (1 / 3)))
    slicer = HotKeySlicer(
        events.toDF("account", *order_by),
        ["account"],
        order_by,
        replace(hot, pieces=num_slices),
    )
    return slicer.number(
        slicer.number(movements, "slice", start_key), "last_slice", expiry_key
    )


def _allocate_sliced(movements: DataFrame) -> DataFrame:
    spends = materialize(
        movements.filter("cents < 0").withColumn("last_slice", col("slice"))
    )
    grant_parts = materialize(_split_grants_at_slice_boundaries(movements))
    cross_slice_spends = _compute_cross_slice_spends(grant_parts, spends)
    allocated = replay(
        _union_with_zero_fill(grant_parts, spends, cross_slice_spends).withColumn(
            "is_spend", col("cents") < 0
        ),
        pool=["account", "last_slice"],
        sequence=["slice", "is_spend", "at"],
        priority=["lapses", "at", "id"],
    )
    return allocated.groupBy(*GRANT_COLUMNS).agg(F.sum("drawn").alias("used"))


def _split_grants_at_slice_boundaries(movements: DataFrame) -> DataFrame:
    """Split each grant into the amount drawn in its own slice and the carryover to the next (step 1).

    The first part is kept even if it is zero, so that every grant appears in the result.
    """
    replayed = _replay_forwards(movements, ["account", "slice"])

    def build_part(slice_number: Column, cents: Column) -> Column:
        return struct(slice_number.alias("slice"), cents.alias("cents"))

    remaining = col("cents") - col("drawn")
    carryover = when(
        (col("last_slice") > col("slice")) & (remaining > 0),
        build_part(col("slice") + 1, remaining),
    )
    grant_parts = array_compact(
        array(build_part(col("slice"), col("drawn")), carryover)
    )
    return replayed.select(*GRANT_COLUMNS, "last_slice", inline(grant_parts))


def _compute_cross_slice_spends(grant_parts: DataFrame, spends: DataFrame) -> DataFrame:
    """Return one aggregated spend for each slice and each later expiry slice it draws on (steps 2 and 3)."""
    is_grant = col("cents") >= 0
    reversed_movements = _union_with_zero_fill(grant_parts, spends).select(
        "account",
        "slice",
        "last_slice",
        "cents",
        (-when(is_grant, col("lapses")).otherwise(col("at"))).alias("at"),
        lit(NO_EXPIRY).alias("lapses"),
        is_grant.alias("is_grant"),
        (-col("slice")).alias("latest_first"),
    )
    slice_totals = (
        replay(
            reversed_movements,
            pool=["account", "last_slice"],
            sequence=["at", "is_grant"],
            priority=["latest_first"],
        )
        .groupBy("account", col("slice").alias("at"), "last_slice")
        .agg(
            F.sum("drawn").alias("fits"),
            F.sum(col("cents") - col("drawn")).alias("does_not_fit"),
        )
    )
    supply = slice_totals.selectExpr(
        "account",
        "at",
        "last_slice",
        "stack(2, fits, last_slice + 1, does_not_fit, last_slice) AS (cents, lapses)",
    )
    demand = spends.groupBy("account", col("slice").alias("at")).agg(
        F.sum("cents").alias("cents")
    )
    draws = replay(
        _union_with_zero_fill(supply, demand).withColumn("is_spend", col("cents") < 0),
        pool=["account"],
        sequence=["at", "is_spend"],
        priority=["last_slice", "lapses"],
        itemise=True,
    )
    return (
        draws.filter(col("drawn_at") < col("last_slice"))
        .groupBy("account", col("drawn_at").alias("slice"), "last_slice")
        .agg((-F.sum("drawn")).alias("cents"))
        .withColumn("at", lit(-NO_EXPIRY))
    )


def _union_with_zero_fill(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with 0."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df.fillna(0)


def _replay_forwards(movements: DataFrame, pool: Sequence[str]) -> DataFrame:
    return replay(
        movements, pool, sequence=["at", "id"], priority=["lapses", "at", "id"]
    )
