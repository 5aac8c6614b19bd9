"""Exact top-k search: every query against every row, one term at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksynth.session import kept

#: Rows that one task scores together.
QUERY_BLOCK, ROW_BLOCK = 4096, 4096


def whole_parts(vector: Column, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down. Null for a vector that is null or has a null, NaN or infinite one."""
    x = F.transform(vector, lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(sound, F.transform(x, lambda v: F.floor(v * scale)))


def _postings(vectors: list[np.ndarray]) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, the rows in which it isn't 0 and its weights there. Of a frequent term, all rows."""
    wide = np.zeros((max(map(len, vectors), default=0), len(vectors)), np.int64)
    for i, v in enumerate(vectors):
        wide[: len(v), i] = v
    rare = 8 * np.count_nonzero(wide, axis=1) < wide.shape[1]
    return [(at := np.flatnonzero(w), w[at]) if few else (slice(None), w) for w, few in zip(wide, rare)]


def best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[tuple]:
    """The ``k`` best of ``rows`` for each query, as (query_id, vec_id, score); of equal scores, the smallest ids."""
    rows = rows.sort_values("vec_id")
    ids, postings = rows["vec_id"].to_numpy(), _postings(list(rows["terms"]))
    scores, part = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
    for query, terms in zip(queries["vec_id"], queries["terms"]):
        scores[:] = 0
        for (at, weights), weight in zip(postings, terms):
            if weight:
                if isinstance(at, slice):
                    scores += np.multiply(weights, weight, out=part)
                else:
                    scores[at] += weights * weight
        others = ids != query
        own, from_ = (scores, ids) if others.all() else (scores[others], ids[others])
        if len(own) > k:
            least = np.partition(own, -k)[-k]
            above = np.flatnonzero(own > least)
            chosen = np.concatenate([above, np.flatnonzero(own == least)[: k - len(above)]])
        else:
            chosen = np.arange(len(own))
        yield from zip([query] * len(chosen), from_[chosen].tolist(), own[chosen].tolist())


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, query_block: int = QUERY_BLOCK,
          row_block: int = ROW_BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for each query the ``k`` other rows with the largest
    inner products, or all if there are fewer.

    ``vectors`` has ``vec_id`` and ``terms`` (whole numbers by term; a shorter row has 0 in the others). Queries are the
    rows for which ``is_query`` holds. Both sides are cut into blocks, and each pair of blocks is one group: the rows'
    terms become posting lists, and each of a query's terms adds its part to an array with the score of every row. Then
    only the best of each block are merged. Ties go to smaller ids. Rows with a null id or null terms take no part; rows
    that repeat an id are never matched with each other; an empty table gives an empty result.
    """
    rows = kept(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "terms", is_query.alias("is_query")).filter(
        "vec_id is not null and terms is not null"), "vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    row_blocks, query_blocks = max(1, -(-n // row_block)), max(1, -(-n_queries // query_block))
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    left = rows.filter("is_query").select("vec_id", "terms", block(query_blocks).alias("q"), every(row_blocks).alias("r"))
    right = rows.select("vec_id", "terms", every(query_blocks).alias("q"), block(row_blocks).alias("r"))

    def scored(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(best(queries, candidates, k), columns=["query_id", "vec_id", "score"])

    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(
        scored, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
