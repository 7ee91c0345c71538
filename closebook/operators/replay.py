"""Sequential replay of grants and spends per pool, the only credit allocation step that SQL cannot express."""

from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def replay(
    rows: DataFrame,
    pool: Sequence[str],
    sequence: Sequence[str],
    priority: Sequence[str],
    itemise: bool = False,
) -> DataFrame:
    """Process each pool's rows in ``sequence`` order, allocating spends to grants in ``priority`` order.

    Rows have signed ``cents``, an event time ``at`` and a grant expiry time ``lapses``. Returns the grants with the
    cents ``drawn`` from each or, if ``itemise`` is set, one row per draw with the spend's time as ``drawn_at``.
    The caller must first split any pool that is too large for one task.
    """
    pool, priority = list(pool), list(priority)

    def replay_pools(pdf: pd.DataFrame) -> pd.DataFrame:
        row_by_rank = pdf.sort_values(priority).index.to_numpy()
        rank_by_row = np.argsort(row_by_rank).tolist()
        row_by_rank = row_by_rank.tolist()
        is_pool_start = (~pdf.duplicated(pool)).tolist()
        remaining, event_times, expiry_times = (
            pdf[name].tolist() for name in ("cents", "at", "lapses")
        )
        grant_heap, draws = [], []
        for row_idx, cents in enumerate(pdf["cents"].tolist()):
            if is_pool_start[row_idx]:
                grant_heap = []
            if cents > 0:
                heappush(grant_heap, rank_by_row[row_idx])
            while cents < 0 and grant_heap:
                grant_idx = row_by_rank[grant_heap[0]]
                drawn = (
                    min(remaining[grant_idx], -cents)
                    if expiry_times[grant_idx] > event_times[row_idx]
                    else 0
                )
                remaining[grant_idx] -= drawn
                cents += drawn
                if itemise and drawn:
                    draws.append((grant_idx, drawn, event_times[row_idx]))
                if cents < 0:
                    heappop(grant_heap)
        if itemise:
            grant_indices, drawn, drawn_at = (
                np.array(draws, dtype=np.int64).reshape(-1, 3).T
            )
            return pdf.take(grant_indices).assign(drawn=drawn, drawn_at=drawn_at)
        return pdf.assign(drawn=pdf["cents"] - np.array(remaining, dtype=np.int64))[
            pdf["cents"] >= 0
        ]

    extra_fields_ddl = "drawn bigint, drawn_at bigint" if itemise else "drawn bigint"
    sorted_df = rows.repartition(*pool).sortWithinPartitions(*pool, *sequence)
    return sorted_df.mapInPandas(
        _map_complete_pools(replay_pools, pool),
        f"{rows.schema.toDDL()}, {extra_fields_ddl}",
    )


def _map_complete_pools(
    func: Callable[[pd.DataFrame], pd.DataFrame], pool: list[str]
) -> Callable:
    """Wrap ``func`` for ``mapInPandas`` so that it receives only complete pools.

    Each batch's last pool is buffered until complete, so a task holds only one batch and one pool in memory.
    """

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            in_last_pool = (batch[pool] == batch[pool].iloc[-1]).all(axis="columns")
            if not in_last_pool.all():
                yield func(
                    pd.concat([*buffer, batch[~in_last_pool]], ignore_index=True)
                )
                buffer = []
            buffer.append(batch[in_last_pool])
        if buffer:
            yield func(pd.concat(buffer, ignore_index=True))

    return process_batches
