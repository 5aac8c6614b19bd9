"""Best-fit packing of texts into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096)
#: Words that are packed together, by one task at a time.
GROUP = 4_000_000


def cost(capacity: int) -> float:
    """What a sequence costs to train on, in word-sized units: its length, and attention's share that grows with its
    square."""
    return capacity + capacity**2 / 16_384


class _Unclaimed:
    """How many pieces of each size are still to come that no open bin counts on."""

    def __init__(self, sizes: list[int]):
        self.count = [0] * (max(sizes, default=0) + 1)
        for size in sizes:
            self.count[size] += 1
        self.below = list(range(len(self.count)))  # leads to the next smaller size of which there are some

    def largest(self, room: int) -> int:
        """The largest size that fits into ``room``, or 0."""
        at = end = min(room, len(self.count) - 1)
        while end and not self.count[end]:
            end = self.below[end] if self.below[end] < end else end - 1
        while at > end:
            self.below[at], at = end, self.below[at] if self.below[at] < at else at - 1
        return end

    def filling(self, room: int) -> list[tuple[int, int]]:
        """Sizes, and how many of each, that fill ``room`` if the largest that fits always comes next."""
        out = []
        while size := self.largest(room):
            n = min(self.count[size], room // size)
            out.append((size, n))
            room = min(room - n * size, size - 1)
        return out


def pack(sizes: list[int], capacities: tuple[int, ...] = CAPACITIES) -> list[tuple[int, int, int]]:
    """For each size (at most the largest capacity): its bin, its offset in the bin, and the bin's final capacity.

    Largest first, each goes where it leaves the least room. If it fits nowhere, a bin opens whose capacity costs least
    for each word that the sizes still to come can really place in it; other bins then don't count on those. At last
    every bin shrinks to the smallest capacity that holds its contents.
    """
    capacities = tuple(sorted(capacities))
    unclaimed, to_come = _Unclaimed(sizes), Counter(sizes)
    rest: list[tuple[int, int]] = []  # (room, bin) of all open bins, sorted
    filled: list[int] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        to_come[size] -= 1
        unclaimed.count[size] = min(unclaimed.count[size], to_come[size])
        if (at := bisect_left(rest, (size, -1))) < len(rest):
            room, bin_ = rest.pop(at)
        else:
            plans = [(c, unclaimed.filling(c - size)) for c in capacities if c >= size]
            room, claimed = min(plans, key=lambda p: (cost(p[0]) / (size + sum(s * n for s, n in p[1])), p[0]))
            for s, n in claimed:
                unclaimed.count[s] -= n
            bin_ = len(filled)
            filled.append(0)
        placed[i] = bin_, filled[bin_]
        filled[bin_] += size
        if room > size:
            insort(rest, (room - size, bin_))
    final = [next(c for c in capacities if c >= f) for f in filled]
    return [(b, offset, final[b]) for b, offset in placed]


def pack_texts(docs: DataFrame, size: Column, id_col: str = "doc_id", capacities: tuple[int, ...] = CAPACITIES,
               group: int = GROUP) -> DataFrame:
    """Every text cut into pieces of at most the largest capacity, and every piece placed in a sequence.

    ``size`` is a text's length in the unit of ``capacities``. Returns ``doc_id``, ``start`` and ``length`` of the piece,
    ``sequence``, ``offset`` in it and the sequence's ``capacity``. Pieces are dealt evenly into groups of about
    ``group`` units, which are packed apart, so a task holds a bounded part and sequences stay well filled. Texts of no
    size (null, empty) take no room and are left out; rows that repeat an id are each packed; an empty table gives an
    empty result.
    """
    longest = max(capacities)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(size.cast("long"), F.lit(0)).alias("_size")).filter("_size > 0")
    groups = max(1, -(-(rows.agg(F.sum("_size")).first()[0] or 0) // group))
    pieces = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("_size") - 1, F.lit(longest).cast("long"))))
    pieces = pieces.select("doc_id", "start", F.least(F.lit(longest), F.col("_size") - F.col("start")).alias("length"),
                           F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("group"))

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        places = pd.DataFrame(pack(part["length"].tolist(), capacities), columns=["bin", "offset", "capacity"])
        name = part["group"].astype(str) + "-" + places["bin"].astype(str)
        return part.assign(sequence=name, offset=places["offset"], capacity=places["capacity"])[list(names)]

    kind = docs.schema[id_col].dataType.simpleString()
    names = {"doc_id": kind, "start": "long", "length": "long", "sequence": "string", "offset": "long", "capacity": "long"}
    return pieces.groupBy("group").applyInPandas(packed, ", ".join(f"{k} {v}" for k, v in names.items()))
