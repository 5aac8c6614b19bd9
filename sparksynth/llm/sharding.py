"""Shards of equal bytes, words and rows: groups of equal texts are packed as vectors into what each shard has left."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksynth.llm.tables import running_total, words
from sparksynth.session import kept

#: Groups that one task packs, about.
GROUPS_AT_ONCE = 50_000
#: No piece of a group takes more than this part of a shard's room in one task, so that copies of one text can be evened out.
LARGEST_PIECE = 1 / 16
#: What a fair share of bytes, words and rows counts: where texts make it impossible to level all three, bytes come first.
WEIGHTS = np.array([64.0, 1.0, 1.0])
PIECE = ["_group", "_piece"]


def place_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each group of ``sizes`` (a row of bytes, words and rows): largest first, each where the product of its sizes and
    what the shard has left is highest, all as weighed parts of a fair share. Equal products go to the shard with the lower number."""
    fair = np.maximum(sizes.sum(axis=0), 1) / shards
    parts = sizes / fair
    left, out = np.ones((shards, sizes.shape[1])), np.zeros(len(sizes), dtype=np.int32)
    for i in np.argsort(-(parts @ WEIGHTS), kind="stable"):
        best = int(np.argmax(left @ (WEIGHTS * parts[i])))
        left[best] -= parts[i]
        out[i] = best
    return out


def balanced_shards(docs: DataFrame, text: Column, shards: int, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, its ``shard`` (from 0) and its ``slot`` there (from 0 without gaps, shuffled).

    Shards get equal sums of bytes, words and rows, as near as single texts allow. Rows with equal texts stay together,
    unless they are so many that they must be shared out; null counts as an empty text. Each row has 16 bytes more than its
    text. A table without rows gives none. Names that begin with ``_`` are for this function's own use.
    """
    content = F.coalesce(text, F.lit(""))
    rows = docs.select(*keep, F.xxhash64(content).alias("_group"), (F.octet_length(content) + 16).cast("long").alias("_bytes"),
                       F.size(words(content)).cast("long").alias("_words"))
    rows = kept(rows.withColumn("_salt", F.xxhash64(*keep)), "rows")
    total = rows.agg(F.count("*").alias("rows"), F.sum("_bytes").alias("bytes"), F.sum("_words").alias("words")).first()
    groups = kept(rows.groupBy("_group").agg(F.count("*").alias("_rows"), F.max("_bytes").alias("_bytes"), F.max("_words").alias("_words")), "groups")
    tasks = groups.count() // GROUPS_AT_ONCE + 1
    room = lambda x: max(1.0, (x or 0) / (shards * tasks) * LARGEST_PIECE)
    pieces = F.ceil(F.greatest(F.col("_rows") / room(total.rows), F.col("_rows") * F.col("_bytes") / room(total.bytes),
                               F.col("_rows") * F.col("_words") / room(total.words)))
    large = groups.withColumn("_pieces", F.least(pieces, "_rows")).filter("_pieces > 1").select("_group", "_pieces")
    # Each row meets one of 64 copies of its group's entry, so that no task gets all rows of a large group.
    part = F.pmod("_salt", F.lit(64))
    spread = large.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long"))))
    rows = rows.withColumn("_part", part).join(spread, ["_group", "_part"], "left").withColumn(
        "_piece", F.coalesce(F.pmod(F.xxhash64("_salt"), F.col("_pieces")), F.lit(0)))
    rows = kept(rows.drop("_part", "_pieces"), "pieces")

    packed = rows.groupBy(*PIECE).agg(F.sum("_bytes").alias("_bytes"), F.sum("_words").alias("_words"), F.count("*").alias("_rows"))

    def place(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(PIECE)
        return batch[PIECE].assign(shard=place_groups(batch[["_bytes", "_words", "_rows"]].to_numpy(dtype=float), shards))

    packed = packed.withColumn("_task", F.pmod(F.xxhash64(*PIECE), F.lit(tasks))).groupBy("_task").applyInPandas(
        place, "_group long, _piece long, shard int")
    placed = rows.join(kept(packed, "placed"), PIECE).select(*keep, "shard", F.col("_salt").bitwiseAND(F.lit(2**62 - 1)).alias("_order"))
    return running_total(kept(placed, "sharded"), "shard", "_order", 2**62, F.lit(1), total.rows, "slot").drop("_order")
