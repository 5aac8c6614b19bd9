"""Near-duplicate documents: MinHash bands propose pairs, odd sketches weigh them, whole shingle sets confirm them."""

from __future__ import annotations

import math
from functools import cache, partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksynth.llm.components import components
from sparksynth.session import kept

WORDS = 5
THRESHOLD = 0.75
#: At a similarity of 0.75 a pair shares none of 40 bands of 5 values with a probability of 2 in 100,000.
BANDS, ROWS = 40, 5
SKETCH_BITS = 1024
#: Bits of the bitmap that is made of a text's whole set.
SET_BITS = 2048
#: Standard errors that an estimate may lie below the threshold before its pair is dropped unconfirmed.
MARGIN = 4.5


@cache
def _constants(n: int, seed: int) -> np.ndarray:
    """Odd random numbers."""
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) << np.uint64(1) | np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``h``; different numbers stay different."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def shingles(text: str | None, size: int = WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of ``size`` words, A-Z lower-cased.

    A text with fewer words counts as one run; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i, factor in enumerate(_constants(size, 1)):
        runs += hashes[i : i + len(runs)] * factor
    runs = np.sort(_mixed(runs))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def _samples(hashes: np.ndarray, n: int) -> np.ndarray:
    """The smallest of all hashes under each of ``n`` hash functions."""
    factors = (_constants(n, 2) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    short, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(n, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(least, (short[start : start + 1024, None] * factors).min(axis=0), out=least)
    return least


def _parity(places: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` (a power of 2) with those set in which an odd number of ``places`` fell, as 64-bit words."""
    odd = np.bincount((places & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _sketch(text: str | None, bands: int, rows: int, bits: int, size: int) -> tuple:
    hashes = shingles(text, size)
    if not len(hashes):
        return 0, 0, 0, [], [], []
    samples = _samples(hashes, bands * rows).astype(np.uint64)
    place = np.arange(1, len(samples) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keyed = _mixed(samples + place)
    keys = _mixed(keyed.reshape(bands, rows).sum(axis=1, dtype=np.uint64))
    prints = hashes.sum(dtype=np.uint64), _mixed(hashes + np.uint64(1)).sum(dtype=np.uint64)
    return (len(hashes), *(int(x.astype(np.int64)) for x in prints), keys.view(np.int64),
            _parity(keyed, bits), _parity(hashes, SET_BITS))


def sketches(text: Column, bands: int = BANDS, rows: int = ROWS, bits: int = SKETCH_BITS, size: int = WORDS) -> Column:
    """A struct per text: ``n_shingles``, fingerprints ``f`` and ``g`` of the set, ``bands`` and two parity bitmaps.

    A bitmap holds for each of its bits whether an odd number of values fell there. ``odd`` (the odd sketch) is made of
    the text's MinHash samples: the bits in which two sketches differ tell in how many samples the texts differ.
    ``whole`` is made of the whole set: two sets differ in at least as many shingles as their bitmaps in bits.
    """
    def sketched(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sketch(t, bands, rows, bits, size) for t in texts],
                            columns=["n_shingles", "f", "g", "bands", "odd", "whole"])

    return F.pandas_udf(sketched, "n_shingles long, f long, g long, bands array<long>, odd array<long>, whole array<long>")(text)


def most_different_bits(threshold: float, samples: int, bits: int, margin: float = MARGIN) -> int:
    """The bits in which the odd sketches of two texts at ``threshold`` differ at most, but for ``margin`` errors."""
    differ = 2 * samples * (1 - threshold)
    mean = bits / 2 * (1 - math.exp(-2 * differ / bits))
    slope = math.exp(-2 * differ / bits)
    error = math.hypot(2 * slope * math.sqrt(samples * threshold * (1 - threshold)),
                       math.sqrt(bits / 4 * (1 - math.exp(-4 * differ / bits))))
    return math.ceil(mean + margin * error)


def _similar(threshold: float):
    """A column function: whether two sorted hash sets, as bytes, overlap enough. Exact."""
    share = round(threshold * 100)

    def judged(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= share * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    return F.pandas_udf(judged, "boolean")


def _different(x: Column, y: Column) -> Column:
    """The number of bits in which two bitmaps differ."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, a: n + a)


def _alike(x: Column, y: Column, threshold: float, samples: int, bits: int) -> Column:
    """Whether the sketches of two texts allow the similarity ``threshold``."""
    share = round(threshold * 100)
    return (_different(x["odd"], y["odd"]) <= most_different_bits(threshold, samples, bits)) & (
        (100 + share) * _different(x["whole"], y["whole"]) <= (100 - share) * (x["n_shingles"] + y["n_shingles"]))


def _links(near: DataFrame, texts: DataFrame, threshold: float, size: int) -> DataFrame:
    """Those pairs of ids (``a``, ``b``) whose whole shingle sets are similar enough."""
    needed = near.select("a").union(near.select("b")).distinct().toDF("id")
    as_bytes = F.pandas_udf(lambda s: pd.Series([shingles(t, size).tobytes() for t in s], dtype=object), "binary")
    sets = kept(texts.join(needed, "id", "left_semi").select("id", as_bytes("text").alias("set")), "sets")
    judged = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return judged.filter(_similar(threshold)("set_a", "set_b")).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                    bands: int = BANDS, rows: int = ROWS, bits: int = SKETCH_BITS, size: int = WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when their sets of ``size``-word shingles have a Jaccard similarity of ``threshold`` or
    more; a component is what links join, named by its smallest id, and that document alone is kept.

    1. Texts with equal sets are one text from here on, so large groups of copies cost one row each.
    2. Texts that share a band form a bucket. Each is compared with the bucket's smallest id only, not with all.
    3. Where a bucket's texts are still in several components, those of different components are compared too, so
       no link that joins two components is missed.

    Every comparison goes through the odd sketches first and is confirmed on the whole sets. Null or empty texts, and
    texts of white space only, have no shingles and stay alone; rows that repeat an id share its component; a null id
    has none (component null, kept false).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    made = kept(texts.select("id", sketches(F.col("text"), bands, rows, bits, size).alias("s")).select("id", "s.*"), "sketches")
    groups = made.filter("n_shingles > 0 and id is not null").groupBy("f", "g", "n_shingles").agg(F.min("id").alias("id"))
    groups = kept(groups, "groups")
    one = made.join(groups, ["id", "f", "g", "n_shingles"], "left_semi").dropDuplicates(["id"])
    one = kept(one.select("id", F.struct("n_shingles", "odd", "whole", "bands").alias("of")), "distinct")
    alike = partial(_alike, threshold=threshold, samples=bands * rows, bits=bits)

    members = one.select("id", F.explode("of.bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    members = kept(members.join(shared.select("bucket", "first"), "bucket"), "buckets")
    stars = members.filter("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    near = stars.join(one.toDF("a", "x"), "a").join(one.toDF("b", "y"), "b").filter(alike(F.col("x"), F.col("y")))
    links = kept(_links(kept(near.select("a", "b"), "pairs"), texts, threshold, size), "links")
    found = components(links)

    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    open_ = kept(placed.join(split.select("bucket"), "bucket", "left_semi").join(one, "id")
                 .select("bucket", "id", "component", "of"), "open")
    x, y = open_.toDF("bucket", "a", "of_a", "x"), open_.toDF("bucket", "b", "of_b", "y")
    first_shared = F.array_min(F.array_intersect("x.bands", "y.bands")) == x["bucket"]
    rest = x.join(y, (x["bucket"] == y["bucket"]) & (F.col("of_a") < F.col("of_b")) & alike(F.col("x"), F.col("y"))
                  & first_shared).select("a", "b")
    more = _links(kept(rest, "pairs"), texts, threshold, size)
    found = components(links.union(more))

    place = groups.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "f", "g", "n_shingles", F.coalesce("component", "id").alias("component"))
    out = made.select("id", "f", "g", "n_shingles").join(place, ["f", "g", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
