"""New prose against a plain count of which words follow each other."""

import math
from collections import Counter, defaultdict

from sparksynth.operators import prose
from sparksynth.operators.prose import WORD, new_prose
from sparksynth.queries.prose import generate_prose
from sparksynth.session import kept, table


def check(old, new):
    """``old`` and ``new`` are lists of (id, lang, text)."""
    assert sorted((i, str(lang), text is None, len(WORD.findall(text or ""))) for i, lang, text in old) == sorted(
        (i, str(lang), text is None, len((text or "").split(" ")) if text else 0) for i, lang, text in new)
    for lang in {lang for _, lang, _ in old}:
        texts = [WORD.findall(t or "") for _, one, t in old if one == lang]
        starts = {t[0] for t in texts if t}
        real, made = defaultdict(Counter), defaultdict(Counter)
        for t in texts:
            for a, b in zip(t, t[1:]):
                real[a][b] += 1
        runs = {tuple(t[i:i + 10]) for t in texts for i in range(len(t) - 9)}
        known = total = 0
        for _, one, text in new:
            if one == lang and text:
                t = text.split(" ")
                assert t[0] in starts
                for a, b in zip(t, t[1:]):
                    if a in real:
                        made[a][b] += 1
                    else:
                        assert b in starts
                total += max(len(t) - 9, 0)
                known += sum(tuple(t[i:i + 10]) in runs for i in range(len(t) - 9))
        for a, followers in made.items():
            n, all_real = followers.total(), real[a].total()
            assert followers.keys() <= real[a].keys()
            assert all(abs(followers[b] / n - real[a][b] / all_real) <= 3 / math.sqrt(n) for b in real[a])
        assert len(texts) < 10 or known <= total / 4, (lang, known, total)


def test_words_follow_each_other_as_in_the_documents(spark, sf01):
    rows = lambda df: [tuple(r) for r in df.select("doc_id", "lang", "text").collect()]
    new = rows(generate_prose(spark, sf01))
    check(rows(table(spark, sf01, "documents")), new)
    again = generate_prose(spark, sf01)
    assert sorted(new, key=lambda r: r[0]) == sorted(rows(again), key=lambda r: r[0])


def test_texts_move_to_groups_that_know_a_follower(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(prose, "kept", lambda df, name: tables.append(name) or kept(df, name))
    # Made up for the test: "z" ends many texts and is followed in few, "end" is never followed.
    texts = [f"a{i % 3} b\t c\r\n{'z' if i % 2 else 'end'}" for i in range(60)] + ["a1 z", "a2  b d e f g end"] * 20 + ["z b c1 d z a1 z"] * 2 + ["", None, " \n", "one"]
    rows = [(i, "x" if i % 4 else None, t) for i, t in enumerate(texts)] + [(1000 + i, None, "z a2 b") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = [tuple(r) for r in new_prose(docs, 3, group_words=12).collect()]
    assert "moved" in tables
    assert len(got) == len(rows)
    follows = defaultdict(set)
    for _, lang, t in rows:
        w = WORD.findall(t or "")
        for a, b in zip(w, w[1:]):
            follows[lang, a].add(b)
    starts = {(lang, WORD.findall(t)[0]) for _, lang, t in rows if t and t.strip()}
    sizes = {i: None if t is None else len(WORD.findall(t)) for i, _, t in rows}
    for i, lang, t in got:
        w = WORD.findall(t or "")
        assert (None if t is None else len(w)) == sizes[i]
        assert not w or (lang, w[0]) in starts
        assert all(b in follows[lang, a] if follows[lang, a] else (lang, b) in starts for a, b in zip(w, w[1:]))


def test_no_documents(spark):
    assert new_prose(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0


def test_texts_are_split_once_to_count_followers(spark, monkeypatch):
    plans = {}

    def planned(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return kept(df, name)

    monkeypatch.setattr(prose, "kept", planned)
    docs = spark.createDataFrame([(i, "x", "a b  c a") for i in range(20)], "doc_id long, lang string, text string")
    assert new_prose(docs, group_words=12).count() == 20
    assert plans["followed"].count("split(") == 1
