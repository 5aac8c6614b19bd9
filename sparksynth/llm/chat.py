"""Chat formatting: the best branches of reply trees, written as conversations that can be read back exactly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksynth.session import kept

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|n|>"


def escaped(text: Column) -> Column:
    """``text`` without control strings: all of them begin with ``<|``, which gets a second bar. Null becomes empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def chained(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees of one branch.

    Turns answer each other in the order of ``turn``, null first; equal ones in the order of role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", place.alias("id"), "role", "text").select(
        "conv_id", F.col("id").cast("long"), F.when(F.col("id") > 1, F.col("id") - 1).cast("long").alias("parent"), "role",
        "text", F.lit(0.0).alias("score"))


def _steps(messages: DataFrame) -> list[DataFrame]:
    """A table for each distance of 1, 2, 4, ... replies: ``up``, the message so far above, and the number and ``score`` of the
    messages passed on the way. A message is in every table up to the one that passes its root, where ``up`` is null."""
    there = messages.select("conv_id", F.col("id").alias("parent"), F.lit(1).alias("known"))
    step = messages.select("conv_id", "id", "parent", "score").join(there, ["conv_id", "parent"], "left").select(
        "conv_id", "id", F.when(F.col("known") == 1, F.col("parent")).alias("up"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"), F.lit(1).cast("long").alias("depth"))
    steps, longest = [kept(step, "replies")], messages.count()
    all_ = steps[0]
    while not (open_ := steps[-1].filter("up is not null")).isEmpty() and 2 ** (len(steps) - 1) <= longest:
        above = all_.select("conv_id", F.col("id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"),
                            F.col("depth").alias("further"))
        steps.append(kept(open_.join(above, ["conv_id", "up"]).select(
            "conv_id", "id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("depth") + F.col("further")).alias("depth")), "replies"))
        all_ = reached(steps).union(steps[-1].filter("up is not null"))
    return steps


def reached(steps: list[DataFrame]) -> DataFrame:
    """The messages whose roots ``steps`` have passed, each once."""
    return reduce(DataFrame.union, [step.filter("up is null") for step in steps])


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best ways from a root to a leaf of each conversation: ``conv_id``, ``branch`` (its
    rank from 1), ``place`` on it (from 1), ``id`` and the branch's ``score``.

    A branch scores the mean of its messages; of equal ones the longer, then the one with the smaller leaf, comes first.
    Self-joins double the distance covered each time, so long threads take few rounds. Each round's branches are kept as a
    table, so that plans stay small however long a thread is.
    """
    steps = _steps(messages)
    parents = steps[0].filter("up is not null").select("conv_id", F.col("up").alias("id")).distinct()
    leaves = reached(steps).join(parents, ["conv_id", "id"], "left_anti")
    leaves = leaves.withColumn("score", F.col("score") / F.col("depth"))
    order = Window.partitionBy("conv_id").orderBy(F.desc("score"), F.desc("depth"), "id")
    way = leaves.withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= branches).select(
        "conv_id", "branch", "score", "id", F.col("depth").alias("place"))
    for i, step in enumerate(steps[:-1]):
        way = kept(way, "branches")
        further = way.join(step.filter("up is not null").select("conv_id", "id", "up"), ["conv_id", "id"])
        way = way.union(further.select("conv_id", "branch", "score", "up", F.col("place") - 2**i))
    return way


def format_chats(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One conversation for each chosen branch of the reply trees in ``messages``.

    ``messages``: ``conv_id``, ``id`` (unique in its conversation), ``parent`` (null for a root), ``role``, ``text``, ``score``.
    Returns ``conv_id``, ``branch``, ``score``, ``n_turns``, ``formatted`` and ``loss``: for each turn of the role
    ``learn_from``, its ``turn`` (from 0), the ``start`` and ``end`` of its text in ``formatted``, and the text's ``offset``
    from where the turn starts; all in code points, end exclusive.

    Null roles and texts count as empty, null scores as 0. A parent that isn't there makes its reply a root. Replies that
    go round in a circle have no root and are left out. An empty table gives an empty result.
    """
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE))
    text = escaped(F.col("text"))
    parts = messages.select("conv_id", "id", F.concat(F.lit(START), role, F.lit("\n")).alias("head"), text.alias("body"),
                            F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"))
    rows = best_branches(messages, branches).join(parts, ["conv_id", "id"])
    rows = rows.withColumns({"turn": F.concat("head", "body", F.lit(END)), "offset": F.length("head")})
    before = Window.partitionBy("conv_id", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("offset")
    span = F.struct((F.col("place") - 1).cast("int").alias("turn"), start.alias("start"),
                    (start + F.length("body")).alias("end"), F.col("offset"))
    whole = rows.withColumn("span", F.when(F.col("learn"), span)).groupBy("conv_id", "branch", "score").agg(
        F.sort_array(F.collect_list(F.struct("place", "turn", "span"))).alias("turns"))
    return whole.select("conv_id", "branch", "score", F.size("turns").cast("long").alias("n_turns"),
                        F.array_join("turns.turn", "").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss"))


def read_chats(chats: DataFrame) -> DataFrame:
    """``chats`` with what their formatted text says: ``turns`` (structs of role and text) and ``learned`` (the texts under
    the loss mask, in order)."""
    parts = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 2**31 - 1)
    rows = chats.withColumn("_parts", parts)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(unescaped(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescaped(body).alias("text"))

    learned = F.transform("loss", lambda s: unescaped(F.substring(
        F.element_at("_parts", s["turn"] + 1), s["offset"] - len(START) + 1, (s["end"] - s["start"]).cast("int"))))
    return rows.withColumns({"turns": F.transform("_parts", turn), "learned": learned}).drop("_parts")
