"""A small choice of rows that together have every feature of all rows.

Always taking the row with the most features still missing gives a small choice,
but needs all rows at once. Here each batch of rows is first cut down to such a
choice for the features of that batch; then the rows left meet in groups, which
are cut down alike, until they fit into one group. No feature is lost on the way.
What a group leaves depends on the number of features, not of rows, so this
needs features of which a task can hold all.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksynth.session import kept

GROUP_ROWS = 40_000


def chosen(keys: np.ndarray, features: Iterable[np.ndarray]) -> tuple[list[int], np.ndarray]:
    """The places of the rows taken one by one, each with the most features still missing (of equals that with the smallest
    key), less those that turn out to be spare; and how many features each of them has alone."""
    features = list(features)
    ids = np.unique(np.concatenate([*features, np.empty(0, np.int64)]), return_inverse=True)[1]
    rows = np.split(ids, np.cumsum([len(f) for f in features])[:-1]) if features else []
    missing = np.ones(ids.max(initial=-1) + 1, bool)
    # Rows only ever lose missing features, so one whose number is still right when it comes first is the best.
    heap = [(-len(r), key, i) for i, (key, r) in enumerate(zip(keys.tolist(), rows)) if len(r)]
    heapq.heapify(heap)
    taken = []
    while heap:
        had, key, i = heap[0]
        has = int(missing[rows[i]].sum())
        if has == -had:
            taken.append(i)
            missing[rows[i]] = False
            has = 0
        if has:
            heapq.heapreplace(heap, (-has, key, i))
        else:
            heapq.heappop(heap)
    times = np.zeros(len(missing), np.int64)
    for i in taken:
        times[rows[i]] += 1
    needed = []
    for i in reversed(taken):
        if (times[rows[i]] > 1).all():
            times[rows[i]] -= 1
        else:
            needed.append(i)
    return needed, np.array([(times[rows[i]] == 1).sum() for i in needed], np.int64)


def _cut_down(rows: pd.DataFrame) -> pd.DataFrame:
    places, alone = chosen(rows["key"].to_numpy(), rows["features"])
    return rows.iloc[places][["key", "features"]].assign(only_here=alone)


def _each_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return map(_cut_down, batches)


def covering_rows(rows: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``key`` and ``only_here``, the number of features that no other chosen row has, for a choice of ``rows``.

    ``rows`` has a ``key`` (unique, long) and ``features`` (different longs). The chosen rows have all features of all rows,
    and none of them can be spared. Rows without features are never chosen.
    """
    schema = "key long, features array<long>, only_here long"
    left = kept(rows.select("key", "features").sortWithinPartitions("key").mapInPandas(_each_batch, schema), "cover")
    groups = -(-left.count() // group_rows)
    while True:
        left = kept(left.groupBy(F.pmod(F.xxhash64("key", F.lit(groups)), F.lit(max(groups, 1)))).applyInPandas(_cut_down, schema), "cover")
        if groups <= 1:
            return left.select("key", "only_here")
        # Fewer groups each time, even if the rows don't get fewer.
        groups = min(-(-left.count() // group_rows), groups // 2)
