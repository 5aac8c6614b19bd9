"""The trie of what conversations have in common from their start, for sharing prefixes between training sequences."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksynth.session import kept

#: Turns that one task indexes at a time, about.
SHARD_TURNS = 50_000
ROOT = b""
NODES = "path binary, parent binary, depth long, size long, n_convs long, conv_id long, ends array<long>"


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The trie of one shard's conversations: a row per node, with the conversations that end there.

    Every conversation is a bit; the smallest id has the lowest. A posting is the bitset of conversations with the same turn at
    the same place. A node's children are found depth first: the turn of its lowest member picks a posting, and the members in
    both are a child, until none is left.
    """
    turns: dict[int, list[tuple[bytes, int]]] = {}
    for conv_id, digest, size in rows[["conv_id", "digest", "size"]].itertuples(index=False):
        own = turns.setdefault(conv_id, [])
        if digest is not None:
            own.append((digest, size))
    ids = sorted(turns)
    postings, ends = {}, {}
    for bit, conv_id in enumerate(ids):
        ends[len(turns[conv_id])] = ends.get(len(turns[conv_id]), 0) | 1 << bit
        for place, (digest, _) in enumerate(turns[conv_id]):
            postings[place, digest] = postings.get((place, digest), 0) | 1 << bit
    lowest = lambda bits: (bits & -bits).bit_length() - 1
    found, open_ = [], [((1 << len(ids)) - 1, 0, ROOT, None, 0)]
    while open_:
        members, depth, path, parent, size = open_.pop()
        done = members & ends.get(depth, 0)
        rest, ended = members ^ done, []
        while done:
            ended.append(ids[lowest(done)])
            done &= done - 1
        found.append((path, parent, depth, size, members.bit_count(), ids[lowest(members)], ended))
        while rest:
            digest, size = turns[ids[lowest(rest)]][depth]
            child = rest & postings[depth, digest]
            rest ^= child
            open_.append((child, depth + 1, hashlib.md5(path + digest).digest(), path, size))
    return pd.DataFrame(found, columns=[c.split()[0] for c in NODES.split(", ")])


def _below(nodes: DataFrame) -> DataFrame:
    """``path``, ``n_leaves`` and ``saved``: sums of the columns ``leaves`` and ``saves`` over each node's subtree.

    Each round doubles the depth of the subtrees summed up so far, so deep tries take few rounds.
    """
    sums = kept(nodes.select("path", F.col("parent").alias("up"), F.col("leaves").alias("n_leaves"), F.col("saves").alias("saved")), "subtrees")
    while not sums.filter("up IS NOT NULL").isEmpty():
        more = sums.filter("up IS NOT NULL").groupBy(F.col("up").alias("path")).agg(F.sum("n_leaves").alias("l"), F.sum("saved").alias("s"))
        above = sums.select(F.col("path").alias("up"), F.col("up").alias("next"))
        add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
        sums = kept(sums.join(more, "path", "left").join(above, "up", "left").select(
            "path", F.col("next").alias("up"), add("n_leaves", "l"), add("saved", "s")), "subtrees")
    return sums.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' turns (``conv_id``, ``turn``, ``role``, ``text``), and where each conversation ends in it.

    A node stands for a distinct sequence of first turns; the root, for none. Returns the nodes (``path``, which names the
    node, ``parent``, ``depth``, ``conv_id``, the smallest of its members, ``n_convs``, ``n_children``, and over its subtree
    ``n_leaves`` and ``saved_bytes``, the text that members needn't repeat) and the ends (``path``, ``conv_id``).

    Turns are in the order of ``turn``, null first, equal ones in the order of their contents; null roles and texts count as
    empty. ``conversations`` (``conv_id``) adds those without any turn. Rows without a conv_id are left out. Without any
    conversation both results are empty. Conversations are indexed in shards and shards' nodes merged by their path, so a
    beginning that very many share is no larger for a task than any other; one conversation's turns meet in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    rows = kept(rows.filter("conv_id IS NOT NULL").withColumn("conv_id", F.col("conv_id").cast("long")), "turns")
    shards = rows.count() // SHARD_TURNS + 1
    order = ["conv_id", "turn", "digest"]
    found = rows.withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards))).groupBy("shard").applyInPandas(
        lambda shard: shard_nodes(shard.sort_values(order, na_position="first")), NODES)
    found = kept(found, "shard-nodes")
    nodes = kept(found.groupBy("path").agg(*[F.max(c).alias(c) for c in ("parent", "depth", "size")], F.sum("n_convs").alias("n_convs"),
                                           F.min("conv_id").alias("conv_id")), "nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("path")).agg(
        F.count("*").alias("n_children"), F.count(F.when(F.col("n_convs") == 1, 1)).alias("tails"))
    nodes = nodes.join(children, "path", "left").fillna(0, ["n_children", "tails"])
    # What only one conversation has is a tail with one leaf and nothing to save; it counts where it leaves the shared part.
    shared = nodes.filter("n_convs > 1").withColumns({"leaves": F.col("tails") + (F.col("n_children") == 0).cast("long"),
                                                      "saves": (F.col("n_convs") - 1) * F.col("size")})
    nodes = nodes.join(_below(shared), "path", "left").select(
        "path", "parent", "depth", "conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("long").alias("saved_bytes"))
    return nodes, found.select("path", F.explode("ends").alias("conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``path`` and ``ends_sha256``, the digest of the ids of the conversations that end there, ascending and joined by commas.

    Ids are hashed one after another as they come from the sort, so a node may have any number of them.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, state = None, None
        for batch in batches:
            done = []
            for at, ids in batch.groupby("path", sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if at == path:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((path, state.hexdigest()))
                path, state = at, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["path", "ends_sha256"])
        if state:
            yield pd.DataFrame([(path, state.hexdigest())], columns=["path", "ends_sha256"])

    return ends.repartition("path").sortWithinPartitions("path", "conv_id").mapInPandas(hashed, "path binary, ends_sha256 string")
