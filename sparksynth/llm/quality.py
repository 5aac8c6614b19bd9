"""Quality rules as weak supervision: rules vote or abstain, and expectation-maximisation weighs their votes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksynth.llm.tables import words
from sparksynth.session import kept

#: Base limits: a text with fewer words, or a higher percentage of repeated ones, is rejected whatever the votes say.
LEAST_WORDS, MOST_REPEATED = 20, 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"


def _share(part: str, whole: str):
    return lambda m: F.try_divide(m[part], m[whole])


#: Each rule looks at one number made of a text's measures: it votes good up to the first limit, bad from the second,
#: and abstains between them and where the number isn't defined.
RULES = {
    "symbols": (_share("n_symbols", "n_words"), 0.05, 0.3),
    "repeats": (_share("n_repeat_words", "n_words"), 0.05, 0.2),
    "duplicate_lines": (_share("n_dup_lines", "n_lines"), 0.1, 0.3),
    "capitals": (_share("n_capitals", "word_chars"), 0.2, 0.5),
    "word_length": (lambda m: F.abs(F.try_divide(m["word_chars"], m["n_words"]) - 6), 3, 6),
    "unfinished": (lambda m: 1 - F.try_divide(m["n_ended_lines"], m["n_lines"]), 0.5, 0.95),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_ended_lines")
MOST_ROUNDS = 50
#: The largest share of good texts on which a rule may be thought to vote bad.
MOST_FALSE = 0.01


def measures(docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` as a struct ``row``, with a struct ``measures`` of counts over each whole ``text``; null counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_lines (with a word), n_dup_lines (equal to an earlier
    line), n_repeat_words (in 8-word windows that the text has twice or more), n_capitals (A-Z) and n_ended_lines
    (ending in a full stop, question or exclamation mark).
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumns({"words": words(F.col("text")),
                             "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    # Hashes of 1, 2, 4 and at last 8 words; those that reach over the end are cut off.
    rows = rows.withColumn("runs", F.transform("words", lambda w: F.xxhash64(w)))
    for n in (1, 2, 4):
        later = F.slice("runs", n + 1, F.greatest(F.size("runs") - n, F.lit(0)))
        rows = rows.withColumn("runs", F.zip_with("runs", later, lambda a, b: F.xxhash64(a, b)))
    rows = rows.withColumn("runs", F.slice("runs", 1, F.greatest(F.size("runs") - WINDOW + 1, F.lit(0))))
    # Sorted by their hashes, equal windows are neighbours. Most texts have none and skip this.
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(
        F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    n = F.size("placed") - 1
    twins = F.zip_with(F.slice("placed", F.lit(1), n), F.slice("placed", F.lit(2), n),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, i: F.struct(
        (i + WINDOW).alias("end"), (s["n"] + F.least(F.lit(WINDOW), i + WINDOW - s["end"])).alias("n")))["n"]
    counts = (F.size("words"), F.length(F.array_join("words", "")),
              F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", "")),
              F.size("lines"), F.size("lines") - F.size(F.array_distinct("lines")),
              F.when(F.col("placed").isNull(), 0).otherwise(covered),
              F.length(F.regexp_replace("text", r"[^A-Z]+", "")),
              F.size(F.filter("lines", lambda x: F.right(F.rtrim(x), F.lit(1)).isin(".", "!", "?"))))
    return rows.select("row", F.struct(*[c.cast("long").alias(k) for k, c in zip(MEASURES, counts)]).alias("measures"))


def votes(m: Column, rules: dict = RULES) -> Column:
    """A struct with each rule's vote on the measures ``m``: 1 good, -1 bad, 0 for an abstention."""
    return F.struct(*[F.when(share(m) <= good, 1).when(share(m) >= bad, -1).otherwise(0).alias(name)
                      for name, (share, good, bad) in rules.items()])


def good_chance(vote: Column, model: dict) -> Column:
    """The probability that a text is good, given its votes and ``model`` (see ``fit``)."""
    weights = []
    for i, (if_good, if_bad) in enumerate(model["bad_votes"].values()):
        start = math.log(model["good"] / (1 - model["good"])) if i == 0 else 0.0
        weights += [start + x for x in (math.log(if_good / if_bad), 0.0, math.log((1 - if_good) / (1 - if_bad)))]
    # Looked up in one array, so that the expression stays the same for every model and is compiled once.
    weights = F.array(*map(F.lit, weights))
    odds = sum((F.element_at(weights, vote[r] + 3 * i + 2) for i, r in enumerate(model["bad_votes"])), F.lit(0.0))
    return 1 / (1 + F.exp(-odds))


def fit(ballots: DataFrame, most_rounds: int = MOST_ROUNDS) -> dict:
    """Estimate from unlabelled votes how far each rule can be trusted, by expectation-maximisation.

    ``ballots`` has a struct ``votes`` and ``n``, the number of texts that got these votes; it has at most 3 to the
    power of the number of rules rows. Returns ``good``, the share of good texts, and ``bad_votes``: for each rule, how
    often it votes bad on good and on bad texts when it votes. Rules are written to spare good texts, so the first is
    held to ``MOST_FALSE``; and no rule counts as worse than chance, so good votes can't speak against a text. Without
    texts the starting values stay.
    """
    rules = ballots.schema["votes"].dataType.names
    model = {"good": 0.85, "bad_votes": dict.fromkeys(rules, (MOST_FALSE, 0.5))}
    for _ in range(most_rounds):
        good = F.col("n") * good_chance(F.col("votes"), model)
        sums = [F.sum("n").alias("all"), F.sum(good).alias("good")]
        for r in rules:
            for of, weight in (("good", good), ("bad", F.col("n") - good)):
                sums += [F.sum(F.when(x, weight).otherwise(0.0)).alias(f"{r}_{of}_{what}") for what, x in (
                    ("voted", F.col("votes")[r] != 0), ("against", F.col("votes")[r] == -1))]
        got = ballots.agg(*sums).first()
        if not got["all"]:
            break
        # One text's worth of the starting values keeps every estimate away from 0 and 1.
        new = {"good": (got["good"] + 0.85) / (got["all"] + 1), "bad_votes": {}}
        for r in rules:
            if_good, if_bad = ((got[f"{r}_{of}_against"] + start) / (got[f"{r}_{of}_voted"] + 1)
                               for of, start in (("good", MOST_FALSE), ("bad", 0.5)))
            if_good = min(if_good, MOST_FALSE)
            new["bad_votes"][r] = (if_good, max(if_good, if_bad))
        moved = max(abs(a - b) for r in rules for a, b in zip(new["bad_votes"][r], model["bad_votes"][r]))
        model = new
        if moved < 1e-3:
            break
    return model


def judge_quality(docs: DataFrame, text_col: str = "text", keep_text: bool = True, rules: dict = RULES,
                  least_chance: float = 0.5) -> DataFrame:
    """The columns of ``docs`` in a struct ``row``, with ``measures``, ``votes``, ``chance`` (of being good),
    ``base_failed`` and ``kept``.

    A text is kept if it passes the base limits and its chance is at least ``least_chance``. The model is fitted on the
    votes of all texts that pass the base limits. ``keep_text=False`` leaves the text out of ``row``, and so off the
    disk. Null texts count as empty and fail the base limits; repeated rows are judged alike; an empty table gives an
    empty result; columns of ``docs`` may have any names.
    """
    rows = measures(docs, F.col(text_col)) if keep_text else measures(docs, F.col(text_col)).withColumn(
        "row", F.col("row").dropFields(text_col))
    m = F.col("measures")
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])
    rows = kept(rows.select("row", "measures", votes(m, rules).alias("votes"), failed.alias("base_failed")), "judged")
    ballots = kept(rows.filter(~F.col("base_failed")).groupBy("votes").agg(F.count("*").alias("n")), "ballots")
    chance = good_chance(F.col("votes"), fit(ballots))
    return rows.withColumn("chance", chance).withColumn("kept", ~F.col("base_failed") & (F.col("chance") >= least_chance))
