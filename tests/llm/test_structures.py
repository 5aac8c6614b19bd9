"""Phrases, shards and conversation tries against brute force, on rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from sparksynth.llm import phrases, sharding, tries


def _phrases(rows, best, least):
    """All phrases counted and scored one by one."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[i:j]) for i in range(len(w)) for j in range(i + 1, min(i + 5, len(w)) + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: f for p, f in own.items() if len(p) > 1 and f >= least}
        inside = {p[i:j] for p, f in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f >= frequent[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, n, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    draw = random.Random(4)
    sayings = ["New York City Hall opens today", "a b a b a b", "the quick brown fox jumps over", "Größe der\tStadt"]
    rows = []
    for i in range(300):
        w = []
        for _ in range(draw.randrange(30)):
            w.append(draw.choice(sayings) if draw.random() < 0.3 else f"w{draw.randrange(12)}")
            if draw.random() < 0.1:
                w[-1] += draw.choice(".,;:!?\n\r\x0b\x0c")
        rows.append((draw.choice(["en", "de", None]), " ".join(w)))
    rows += [("en", None), (None, ""), ("fr", " \t "), ("en", "x y " * 3000)]
    df = spark.createDataFrame(rows, "lang string, text string")
    for best, group in ((7, 10**6), (1000, 3)):
        got = phrases.collocations(df, best, least=20, group=group).collect()
        assert sorted(tuple(r) for r in got) == _phrases(rows, best, 20)
    assert phrases.collocations(df.limit(0)).count() == 0


def test_pairs_keep_their_bits(spark):
    pairs = [("en", f"größe {i}") for i in range(500)]
    bitmap = phrases.frequent_pairs(spark.createDataFrame(pairs, "lang string, phrase string"))
    sums = np.array([[crc32(w.encode()) for w in phrase.split()] for _, phrase in pairs])
    bits = phrases.pair_bits("en", *sums.T).tolist()
    assert all(bitmap[b >> 3] >> (b & 7) & 1 for b in bits) and sum(map(int.bit_count, bitmap)) == len(set(bits))


def test_shards_are_balanced_and_keep_copies_together(spark):
    draw = random.Random(5)
    texts = ["word " * int(draw.paretovariate(0.9)) for _ in range(4000)] + ["hot copy"] * 2000 + ["rare copy"] * 3 + [None, "", "x" * 900]
    df = spark.createDataFrame([(i, t[:20_000] if t else t, "a") for i, t in enumerate(texts)], "doc_id long, text string, shard_name string")
    got = sharding.balanced_shards(df, F.col("text"), 8, ["doc_id"]).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for s in range(8):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    by_id = {r.doc_id: r.shard for r in got}
    for size in (lambda t: len(t or "") + 16, lambda t: len((t or "").split()), lambda t: 1):
        sums = np.bincount([by_id[i] for i in range(len(texts))], [size(t and t[:20_000]) for t in texts], 8)
        assert sums.max() < 1.03 * sums.mean() and sums.min() > 0.97 * sums.mean(), sums
    assert len({by_id[i] for i in range(6000, 6003)}) == 1 < len({by_id[i] for i in range(4000, 6000)})
    assert sharding.balanced_shards(df.limit(0), F.col("text"), 8, ["doc_id"]).count() == 0


def _trie(convs):
    """Every node of the trie, from all beginnings of all conversations."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in convs.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    out = []
    for p, own in members.items():
        below = [q for q in members if q[: len(p)] == p]
        children = lambda q: sum(len(x) == len(q) + 1 and x[: len(q)] == q for x in members)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest() if ends[p] else None
        out.append((min(own), len(p), len(own), children(p), sum(not children(q) for q in below), saved, digest))
    return sorted(out, key=str)


def test_tries_equal_brute_force(spark, monkeypatch):
    draw = random.Random(6)
    convs = {c: [(draw.choice(["user", "ü", ""]), draw.choice(["", "hé", "yes"])) for _ in range(draw.randrange(5))] for c in range(90)}
    convs |= {200: [("user", str(i)) for i in range(40)], 201: [("user", str(i)) for i in range(39)], 202: []}
    rows = [(c, i if i else None, r or None, t or None) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    for turns in (tries.SHARD_TURNS, 40):
        monkeypatch.setattr(tries, "SHARD_TURNS", turns)
        nodes, ends = tries.prefix_trie(df, ids)
        got = nodes.join(tries.end_digests(ends), "path", "left").select(
            "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256").collect()
        assert sorted((tuple(r) for r in got), key=str) == _trie(convs)
    nodes, ends = tries.prefix_trie(df.limit(0))
    assert nodes.count() == ends.count() == 0
