"""New prose that reads like given texts: each word follows the one before it as often as it does there.

Documents of a language are dealt into groups of a few million words. A group's
task learns from its documents which words follow each other and writes as many
new texts, so no task needs all words of a language, and the shares of all
groups together are those of the whole language. Only a document's last word can
have no follower in its group. Where other groups know one, the unfinished text
moves on to such a group; otherwise it starts anew.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksynth.session import kept

GROUP_WORDS = 4_000_000
WORD = re.compile(r"[^ \t\r\n]+")
PIECE = "doc_id long, tongue string, home long, no long, round int, text string, left long, at string"


class Followers:
    """The words of some texts, and all words that follow each of them, as often as they do."""

    def __init__(self, texts: Iterable[str | None], doors: Iterable[str]):
        self.ids = defaultdict()
        self.ids.default_factory = self.ids.__len__
        number = lambda t: np.fromiter(map(self.ids.__getitem__, WORD.findall(t or "")), np.int64)
        numbered = [number(t) for t in texts]
        self.sizes = np.array([len(t) for t in numbered], np.int64)
        words = np.concatenate([*numbered, np.empty(0, np.int64)])
        ends = np.cumsum(self.sizes)[self.sizes > 0]
        self.starts = words[ends - self.sizes[self.sizes > 0]]
        followed = np.delete(np.arange(len(words)), ends - 1)
        followed = followed[np.argsort(words[followed], kind="stable")]
        self.next = np.append(words[followed + 1], 0)
        doors = [self.ids[w] for w in doors]
        self.counts = np.bincount(words[followed], minlength=len(self.ids))
        self.first = np.cumsum(self.counts) - self.counts
        self.is_door = np.zeros(len(self.ids), bool)
        self.is_door[doors] = True

    def write(self, left: np.ndarray, at: list[str | None], rng: np.random.Generator) -> tuple[list[str], np.ndarray, list[str | None]]:
        """Texts of ``left`` words that go on after the words ``at`` (None: from the start), the words still missing where
        a text came to a door, and that door. All texts grow by one word at a time."""
        names = np.array(list(self.ids), object)
        word = np.array([-1 if w is None else self.ids[w] for w in at], np.int64)
        begin, done = np.cumsum(left) - left, np.zeros(len(left), np.int64)
        out = np.empty(int(left.sum()), np.int64)
        going = np.flatnonzero(left > 0)
        while len(going):
            now, chance = word[going], rng.random(len(going))
            count = np.where(now >= 0, self.counts[now], 0)
            follower = self.next[np.where(count > 0, self.first[now] + (chance * count).astype(np.int64), 0)]
            now = np.where(count > 0, follower, self.starts[(chance * len(self.starts)).astype(np.int64)])
            out[begin[going] + done[going]] = word[going] = now
            done[going] += 1
            going = going[(done[going] < left[going]) & ~self.is_door[now]]
        texts = [" ".join(names[out[b:b + n]]) for b, n in zip(begin, done)]
        return texts, left - done, [names[w] if more else None for w, more in zip(word, left > done)]


def _writer(seed: int, step: int):
    def written(key: tuple, docs: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        tongue, part = key
        docs = docs.sort_values(["doc_id", "text"], ignore_index=True)
        is_door = others["no"].isna()
        known = Followers(docs["text"], sorted(others["at"][is_door]))
        if step:
            texts = others[~is_door].sort_values(["home", "no"], ignore_index=True)
            left, at = texts["left"].to_numpy(np.int64), list(texts["at"])
        else:
            texts = docs[["doc_id"]].assign(home=part, no=range(len(docs)))
            left, at = known.sizes, [None] * len(docs)
        rng = np.random.default_rng([seed, step, int(part), zlib.crc32(tongue.encode())])
        new, left, at = known.write(left, at, rng)
        if not step:
            new = [None if pd.isna(old) else text for old, text in zip(docs["text"], new)]
        return pd.DataFrame({"doc_id": texts["doc_id"], "tongue": tongue, "home": texts["home"], "no": texts["no"], "round": step,
                             "text": new, "left": left, "at": at})
    return written


def new_prose(docs: DataFrame, seed: int = 42, group_words: int = GROUP_WORDS) -> DataFrame:
    """``doc_id``, ``lang`` and a new ``text`` of as many words for each row of ``docs``; a null text stays null.

    Words are what stands between spaces, tabs and line ends. Each language is learnt alone, and so are texts without one.
    Equal rows, seeds and group sizes give equal texts, however the rows are partitioned.
    """
    docs = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tongue"), "text")
    # Written first, so that Spark knows the table's size when it chooses how to join it.
    parts = kept(docs.groupBy("tongue").agg(F.greatest(F.lit(1), F.ceil(
        F.coalesce(F.sum(F.regexp_count("text", F.lit(r"[^ \t\r\n]+"))), F.lit(0)) / group_words)).alias("parts")), "languages")
    docs = docs.join(parts, "tongue").withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), "parts"))

    # What words lead on from where: needed only for languages of several groups.
    # Texts are cleaned by plain replacements and split at single spaces, once each: translate() and regular expressions look at every sign.
    clean = F.expr(r"trim(replace(replace(replace(text, '\t', ' '), '\r', ' '), '\n', ' '))")
    several = docs.filter("parts > 1").select("tongue", "part", clean.alias("text")).filter("text <> ''")
    several = several.withColumn("at", F.substring_index("text", " ", -1))
    ends = several.select("tongue", "part", "at").distinct()
    followed = several.select("tongue", "part", F.explode(F.split(F.expr("left(text, length(text) - length(at))"), " ")).alias("at")).filter("at <> ''")
    followed = kept(followed.groupBy("tongue", "part", "at").count().join(ends.select("tongue", "at").distinct(), ["tongue", "at"], "semi"), "followed")
    doors = kept(ends.join(followed, ["tongue", "part", "at"], "anti").join(followed, ["tongue", "at"], "semi").select(
        F.lit(None).cast("long").alias("doc_id"), "tongue", "part", F.lit(None).cast("long").alias("home"),
        F.lit(None).cast("long").alias("no"), F.lit(None).cast("long").alias("left"), "at"), "doors")

    def step(docs: DataFrame, others: DataFrame, n: int) -> DataFrame:
        return kept(docs.groupBy("tongue", "part").cogroup(others.groupBy("tongue", "part")).applyInPandas(_writer(seed, n), PIECE), "prose")

    docs = docs.select("doc_id", "tongue", "part", "text")
    pieces = [step(docs, doors, 0)]
    while not (unfinished := pieces[-1].filter("left > 0")).isEmpty():
        n = len(pieces)
        # One of the groups that know a follower, the likelier the more they know.
        chance = (F.pmod(F.xxhash64("home", "no", "part", F.lit(n), F.lit(seed)), F.lit(2**31)) + 1) / (2**31 + 1)
        moved = unfinished.join(followed, ["tongue", "at"]).groupBy("doc_id", "tongue", "home", "no", "left", "at").agg(
            F.min_by("part", F.struct(-F.ln(chance) / F.col("count"), "part")).alias("part"))
        moved = kept(moved.select(doors.columns), "moved")
        visited = moved.select("tongue", "part").distinct()
        pieces.append(step(docs.join(visited, ["tongue", "part"], "semi"), moved.unionByName(doors.join(visited, ["tongue", "part"], "semi")), n))

    whole = pieces[0].filter("left = 0").select("doc_id", "tongue", "text")
    if len(pieces) > 1:
        split = pieces[0].filter("left > 0")
        for p in pieces[1:]:
            split = split.unionByName(p)
        whole = whole.unionByName(split.groupBy("doc_id", "tongue", "home", "no").agg(
            F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("round", "text"))), lambda p: p["text"])).alias("text")).select(
            "doc_id", "tongue", "text"))
    return whole.select("doc_id", F.when(F.col("tongue") != "", F.substr("tongue", F.lit(2))).alias("lang"), "text")
