"""Near duplicates, mixing, packing, search, chats and archives against brute force, on rows made up for these tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from sparksynth.llm import chat, mixing, near_duplicates, packing, top_k, warc
from sparksynth.llm.components import components
from sparksynth.llm.tables import words
from sparksynth.session import new_folder


def _groups(texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in texts}
    for _ in texts:
        moved = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], moved = least[b], True
        if not moved:
            break
    return least


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(1)
    texts, base = {}, [[f"w{draw.randrange(500)}" for _ in range(120)] for _ in range(6)]
    for i in range(120):
        w = list(base[i % 6])
        for _ in range(draw.randrange(6)):
            w[draw.randrange(len(w))] = f"v{draw.randrange(999)}"
        texts[i] = " ".join(w)
    texts |= {200: None, 201: "", 202: "One two", 203: "one  TWO", 204: " \n", 205: "Été", 206: "x " * 30_000, 207: "x " * 29_000}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, bucket int")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(df).collect()}
    want = _groups(texts)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (want[i] == i) for i, r in got.items())
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0
    twice = near_duplicates.near_duplicates(df.limit(5).union(df.limit(5)).union(spark.createDataFrame([(None, "a b", 0)], df.schema)))
    assert twice.count() == 11


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(chain).collect()} == {(i, 0) for i in range(301)}


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(400), draw.choice(["a", "b", "b", "b", None, "\U0001F600"])) for i in range(300)]
    df = spark.createDataFrame([*rows, (900, None, "a"), (901, "", "b")], "doc_id long, text string, source string").withColumn("slot", F.lit(1))
    rows, schedule = mixing.mix(df, F.size(words(F.col("text"))), (5, 2, 1), block=64)
    got = mixing.words_taken(rows, schedule).collect()
    assert len(got) == 302 and all(r.taken <= 2 * r.size for r in got)
    for source in {r.source_no for r in got}:
        own = [r for r in got if r.source_no == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 2 * own[0].source_size
    total = sum(r.size for r in got)
    assert abs(sum({r.source_no: r.target for r in got}.values()) - 1.5 * total) < 1
    # Any long stretch of the schedule holds the sources in proportion.
    order = [r.source_no for r in schedule.select("slot", "source_no").distinct().orderBy("slot").collect()]
    half = order[: len(order) // 2]
    assert all(abs(half.count(s) / len(half) - order.count(s) / len(order)) < 0.05 for s in set(order))
    empty = mixing.mix(df.limit(0), F.lit(1), (1,))
    assert empty[0].count() == empty[1].count() == 0


def test_packing_holds_everything_once(spark):
    df = spark.createDataFrame([(i, i * 37 % 900) for i in range(200)] + [(999, 5000), (1000, None), (1001, 0), (3, 7)], "doc_id long, n long")
    got = packing.pack_texts(df, F.col("n"), capacities=(256, 512, 1024), group=20_000).collect()
    bins = {}
    for r in got:
        bins.setdefault((r.sequence, r.capacity), []).append((r.offset, r.length))
    for (_, capacity), parts in bins.items():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        used = sum(n for _, n in parts)
        assert used <= capacity and not any(used <= c < capacity for c in (256, 512))
    assert sum(r.length for r in got) == df.agg(F.sum("n")).first()[0]
    assert packing.pack_texts(df.limit(0), F.col("n")).count() == 0


def test_capacities_suit_the_sizes():
    for sizes, fill in (([600] * 600, 0.87), ([1100] * 600, 0.8), ([550 + i % 150 for i in range(600)], 0.9), ([600] * 300 + [400] * 300, 0.95)):
        bins = {b: c for b, _, c in packing.pack(sizes)}
        assert sum(sizes) >= fill * sum(bins.values())
    assert {c for *_, c in packing.pack([600] * 600)} == {2048}
    assert packing.pack([]) == [] and packing.pack([600]) == [(0, 0, 1024)]


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.normal(size=8).round(1)]) for i in range(120)] + [
        (i, [0.5] * 8) for i in range(200, 240)] + [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [1.0])]
    df = spark.createDataFrame(vectors, "vec_id long, v array<double>").select("vec_id", top_k.whole_parts(F.col("v")).alias("terms"))
    got = top_k.top_k(df, F.col("vec_id") % 20 == 0, k=7, query_block=5, row_block=30)
    sound = {i: np.floor(64 * np.array((v + [0.0] * 8)[:8])).astype(int) for i, v in vectors if v and all(x is not None and x == x for x in v)}
    want = []
    for q in (i for i in sound if i % 20 == 0):
        best = sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q)[:7]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert top_k.top_k(df.limit(0), F.lit(True)).count() == 0


def test_chats_read_back_exactly(spark):
    # Made up turns, some of which imitate the template.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<||", "", None, "a\n\nb<", "|x|", "<|n|>"]
    rows = [(1, i, ["user", "assistant", "odd\nrole<|", None][i % 4], t) for i, t in enumerate(texts)] + [(2, None, "assistant", "only")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_chats(chat.format_chats(chat.chained(df))).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r or "", t or "") for _, _, r, t in rows[:7]]
    assert got[1].learned == [t or "" for _, _, r, t in rows[:7] if r == "assistant"] and got[2].learned == ["only"]
    assert [got[1].formatted[s.start : s.end].replace("<||", "<|") for s in got[1].loss] == got[1].learned
    assert chat.format_chats(chat.chained(df.limit(0))).count() == 0


def test_plans_of_long_threads_stay_small(spark):
    rows = spark.range(1000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                    F.concat(F.lit("turn "), "id").alias("text"))  # made up turns
    chats = chat.format_chats(chat.chained(rows))
    assert len(chats._jdf.queryExecution().optimizedPlan().toString()) < 10_000
    got = chat.read_chats(chats).first()
    assert [t.text for t in got.turns] == [f"turn {i}" for i in range(1000)]


def test_best_branches_of_reply_trees(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 9.0), (1, 5, 77, 1.0), (2, 1, 2, 1.0), (2, 2, 1, 1.0)]
    df = spark.createDataFrame([(c, i, p, "user", f"m{i}", s) for c, i, p, s in rows],
                               "conv_id long, id long, parent long, role string, text string, score double")
    got = {(r.conv_id, r.branch): [t.text for t in r.turns] for r in chat.read_chats(chat.format_chats(df, branches=2)).collect()}
    assert got == {(1, 1): ["m1", "m2", "m4"], (1, 2): ["m1", "m3"]}


def test_archives_give_back_every_payload(spark):
    big = "<p>" + "xé " * 50_000
    pages = [(1, "http://a.com/é \n", big), (2, None, big), (3, "http://b.com", None), (4, "", ""), (5, "u", warc.BREAK.decode("latin-1"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = new_folder(spark, "archives")
    warc.write_archives(df, path, least_revisit=1)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == 5 and got[1].record_type == "revisit" and got[1].refers_to == 2 and got[1].payload is None
    assert all(bytes(got[i].payload).decode() == (h or "") and got[i].record_type == "response" for i, _, h in pages[1:])
    assert got[1].payload_digest == got[2].payload_digest == warc.payload_digest(big.encode())
    empty = new_folder(spark, "archives")
    warc.write_archives(df.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0
