"""Phrases whose words stand together far more often than chance: counted in suffix subtrees, one group of prefixes at a time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksynth.session import kept

LONGEST = 5
LEAST = 100
#: Words that a task holds before it hands their counts on, counts that it hands on at a time, and suffixes that one group of
#: prefixes may have.
WORDS_AT_ONCE, COUNTS_AT_ONCE, GROUP_SUFFIXES = 500_000, 100_000, 200_000
#: The set of frequent pairs that tasks look up takes this many bits, however many pairs there are.
PAIR_BITS = 2**26
BITMAP_BITS = 2**15  # of Spark's bitmap functions

#: A-Z in lower case, a space for a tab, and a line feed for the punctuation marks and line ends between pieces. It works on
#: UTF-8, in which other characters have none of these bytes.
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
COUNTS = "lang string, phrase string, f long"


class Vocabulary(dict):
    """Numbers for the words of one ``lang``, from 1 in the order of their coming; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({"\n": 0})

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        """The words of a text, A-Z in lower case, with a 0 after each piece between punctuation marks and line ends."""
        text = (text or "").encode().translate(CLEAN).decode().replace("\n", " \n ") + " \n"
        found = [w for w in text.split(" ") if w]
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


Found = Iterator[tuple[np.ndarray, np.ndarray]]


def _counted(phrases: Callable[[str, np.ndarray, list[str]], Found]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A pass over texts that hands on what ``phrases`` counts in the numbers of many texts: phrases of one length, a row for each
    with the numbers of its words, and how often each occurs."""
    def handed_on(langs: dict[str, tuple[Vocabulary, list[np.ndarray]]]) -> Iterator[pd.DataFrame]:
        for lang, (vocabulary, texts) in langs.items():
            names = np.array(list(vocabulary), dtype=object)
            for rows, counts in phrases(lang, np.concatenate(texts), names):
                for i in range(0, len(rows), COUNTS_AT_ONCE):
                    found = map(" ".join, zip(*(names[c].tolist() for c in rows[i : i + COUNTS_AT_ONCE].T)))
                    yield pd.DataFrame({"lang": lang, "phrase": list(found), "f": counts[i : i + COUNTS_AT_ONCE]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        langs, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                vocabulary, texts = langs.setdefault(lang, (Vocabulary(), []))
                texts.append(vocabulary.numbers(text))
                size += len(texts[-1])
                if size > WORDS_AT_ONCE:
                    yield from handed_on(langs)
                    langs, size = {}, 0
        yield from handed_on(langs)

    return count


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def words_and_pairs(_: str, numbers: np.ndarray, names: np.ndarray) -> Found:
    """Every word, and every pair of words that follow each other in a piece."""
    counts = np.bincount(numbers)
    counts[0] = 0
    yield np.flatnonzero(counts)[:, None], counts[counts > 0]
    first, second = numbers[:-1], numbers[1:]
    pairs, counts = np.unique((first << 32 | second)[(first > 0) & (second > 0)], return_counts=True)
    yield np.stack([pairs >> 32, pairs & 2**32 - 1], axis=1), counts


#: A pair's bit is made of its words' check sums, each times a prime, and its lang's.
FIRST, SECOND = 484_200_713, 327_680_021


def pair_bits(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bits of pairs, given the check sums of their words."""
    return (first * FIRST + second * SECOND + crc32(lang.encode())) % PAIR_BITS


def _bit() -> Column:
    """``pair_bits`` of a row."""
    return F.expr(f"""(crc32(substring_index(phrase, ' ', 1)) * {FIRST} + crc32(substring_index(phrase, ' ', -1)) * {SECOND}
                      + crc32(lang)) % {PAIR_BITS} + 1""")


def frequent_pairs(pairs: DataFrame) -> bytes:
    """A bitmap of ``pairs`` (``lang``, ``phrase``), at most 8 MB. Others may share a bit with one, which only costs some time."""
    maps = pairs.groupBy(F.bitmap_bucket_number(_bit()).alias("no")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(_bit())).alias("bits"))
    out = bytearray(PAIR_BITS // 8)
    for no, bits in maps.collect():
        start = (no - 1) * BITMAP_BITS // 8
        out[start : start + len(bits)] = bits
    return bytes(out)


def suffixes(bitmap: bytes, longest: int) -> Callable[[str, np.ndarray, np.ndarray], Found]:
    """Every suffix of a piece, cut after ``longest`` words or before its first rare pair; those below three words are left out."""
    bits = np.frombuffer(bitmap, dtype=np.uint8)

    def cut(lang: str, numbers: np.ndarray, names: np.ndarray) -> Found:
        sums = np.fromiter((crc32(name.encode()) for name in names), np.int64, len(names))[numbers]
        bit = pair_bits(lang, sums[:-1], sums[1:])
        common = (bits[bit >> 3] >> (bit & 7) & 1).astype(bool) & (numbers[:-1] > 0) & (numbers[1:] > 0)
        length = np.ones(len(numbers), dtype=np.int64)
        for _ in range(longest - 1):  # one more word each time, where the next suffix has it
            length[:-1] = np.where(common, 1 + length[1:], 1)
        for n in range(3, longest + 1):
            starts = np.flatnonzero(length == n)
            for i in range(0, len(starts), COUNTS_AT_ONCE):
                rows = numbers[starts[i : i + COUNTS_AT_ONCE, None] + np.arange(n)].astype(np.int32)
                yield np.unique(rows, axis=0, return_counts=True)

    return cut


def subtree(leaves: pd.DataFrame, least: int) -> pd.DataFrame:
    """The phrases of at least three words in the suffix subtree of one group of prefixes: a node has the total of its leaves."""
    nodes: Counter = Counter()
    for lang, phrase, f, depth in leaves[["lang", "phrase", "f", "depth"]].itertuples(index=False):
        found = phrase.split(" ")
        for end in range(max(3, depth), len(found) + 1):
            nodes[lang, " ".join(found[:end])] += f
    return pd.DataFrame([(*node, f) for node, f in nodes.items() if f >= least], columns=["lang", "phrase", "f"])


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, group: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """How often every phrase of up to ``longest`` words occurs in ``docs`` (``lang``, ``text``), from ``least`` times on (``lang``,
    ``phrase``, ``f``); and the words of each ``lang`` (``n``).

    The first pass counts words and pairs, the second the longer suffixes, which stand on frequent pairs only. Suffixes
    are dealt to groups by their first two words, and by one more word where these have more of them than a group may have.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text IS NOT NULL")
    short = kept(_summed(texts.mapInPandas(_counted(words_and_pairs), COUNTS)), "words-and-pairs")
    single = ~F.col("phrase").contains(" ")
    totals = short.filter(single).groupBy("lang").agg(F.sum("f").alias("n"))
    short = kept(short.filter(F.col("f") >= least), "short-phrases")
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent_pairs(short.filter(~single)))

    leaves = texts.mapInPandas(lambda batches: _counted(suffixes(bitmap.value, longest))(batches), COUNTS)
    leaves = kept(_summed(leaves).withColumn("depth", F.lit(2)), "suffixes")
    found = short
    prefix = lambda depth: F.substring_index("phrase", " ", depth)
    for depth in range(2, longest):
        sizes = leaves.filter(F.col("depth") == depth).groupBy("lang", prefix(depth).alias("prefix")).agg(
            F.count("*").alias("leaves"), F.sum("f").alias("f"))
        large = kept(sizes.filter(F.col("leaves") > group), "large-prefixes")
        if large.isEmpty():
            break
        if depth > 2:
            found = found.union(large.filter(F.col("f") >= least).select("lang", "prefix", "f"))
        marked = large.select("lang", "prefix", F.lit(depth).alias("depth"), F.lit(1).alias("more"))
        leaves = leaves.withColumn("prefix", prefix(depth)).join(marked, ["lang", "prefix", "depth"], "left").select(
            "lang", "phrase", "f", (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        leaves = kept(leaves, "suffixes")
    groups = leaves.count() // group + 1
    number = F.pmod(F.xxhash64("lang", F.expr("substring_index(phrase, ' ', depth)")), F.lit(groups))
    deep = leaves.withColumn("group", number).groupBy("group").applyInPandas(lambda g: subtree(g, least), COUNTS)
    return kept(found.union(deep), "phrases"), totals


def collocations(docs: DataFrame, best: int = 2000, least: int = LEAST, longest: int = LONGEST, group: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``best`` phrases of every ``lang`` by how much more often they occur than their parts would meet by chance.

    A phrase of ``a`` occurrences, cut into parts of ``l`` and ``r``, scores 1000 * a * n / (l * r), rounded down, where the lang
    has ``n`` words; its weakest cut counts, and of equal ones the first. A phrase that only occurs inside a longer one is left
    out. Null langs are ``und``; null texts have no words; an empty table has no phrases. Repeated rows count each time.
    """
    counts, totals = phrase_counts(docs, least, longest, group)
    count = F.size(F.split("phrase", " "))
    long = kept(counts.withColumn("words", count).filter("words > 1"), "candidates")
    cut = long.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumns({
        "first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    cut = cut.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).join(totals, "lang")
    wide = lambda c: f"CAST({c} AS DECIMAL(18, 0))"
    cut = cut.withColumn("score", F.expr(f"({wide('f')} * {wide('n')} * 1000) div ({wide('l')} * {wide('r')})"))
    weakest = cut.groupBy("lang", "phrase", F.col("f").alias("a"), "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = long.filter("words > 2").select("lang", "f", F.explode(F.expr("""
        flatten(transform(sequence(2, words - 1), size -> transform(sequence(0, words - size),
            start -> array_join(slice(split(phrase, ' '), start + 1, size), ' '))))""")).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    left = weakest.join(inside, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return left.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
