"""Mixing sources to target weights: a low-discrepancy schedule hands each source's blocks of words their turns."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksynth.llm.tables import running_total
from sparksynth.session import kept

#: Words in a block. A schedule has a slot for each block.
BLOCK = 2048
MOST_PASSES = 2
GOLDEN = (math.sqrt(5) - 1) / 2


def targets(sources: DataFrame, share: float, most_passes: int = MOST_PASSES) -> DataFrame:
    """``sources`` (``size``, ``weight`` > 0, ...) with ``target``: its part, by weight, of ``share`` times all sizes.

    No target is above ``most_passes`` times its source's size; what is cut off goes to the other sources by weight,
    until none is above. With the sources in order of what they can give for their weight, the full ones come first, and
    the others share the rest at one level.
    """
    everything = Window.partitionBy()
    most, weight = most_passes * F.col("size"), F.col("weight")
    ordered = everything.orderBy(F.col("_most") / weight, "source_no")
    before = F.coalesce(F.sum("_most").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum(weight).over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (share * F.sum("size").over(everything) - before) / open_weight
    rows = sources.withColumn("_most", most.cast("double")).withColumn("_level", level)
    common = F.max(F.when(F.col("_level") * weight <= F.col("_most"), F.col("_level"))).over(everything)
    return rows.withColumn("target", F.coalesce(F.least("_most", common * weight), F.col("_most"))).drop("_most", "_level")


def slots(sources: DataFrame, n: int, n_sources: int) -> DataFrame:
    """``n`` turns in order (``slot``), each given to a source (``source_no``) so that every stretch of the schedule comes
    close to the targets; ``block`` counts the turns of a source.

    Turn i falls on the fraction of i times the golden ratio, and belongs to the source whose part of the cumulated
    targets holds that point.
    """
    spark, cells = sources.sparkSession, max(64, 4 * n_sources)
    upto = F.sum("target").over(Window.partitionBy().orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    parts = sources.select("source_no", (upto / F.sum("target").over(Window.partitionBy())).alias("high"))
    parts = parts.withColumn("low", F.lag("high", 1, 0.0).over(Window.partitionBy().orderBy("source_no")))
    # A part meets few of the cells, and a point lies in one, so points and parts are joined by cell.
    parts = parts.filter("high > low").withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))))
    point = (F.col("slot") + 1) * GOLDEN
    points = spark.range(n).withColumnRenamed("id", "slot").withColumn("point", point - F.floor(point))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    given = points.join(parts, "cell").filter("point >= low and point < high").select("source_no", "slot")
    return running_total(given, "source_no", "slot", n, F.lit(1), n, "block")


def mix(docs: DataFrame, size: Column, weights: tuple[float, ...], share: float = 1.5, id_col: str = "doc_id",
        source_col: str = "source", most_passes: int = MOST_PASSES, block: int = BLOCK,
        seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the schedule that mixes them.

    Sources, in code point order with null last, weigh ``weights``, repeated as needed. Each source's documents are
    shuffled, laid end to end and read again from the start, up to ``most_passes`` times; what its target takes of them
    is cut into blocks of ``block`` words, which take the source's turns in the schedule.

    Returns first ``doc_id``, ``size``, ``source_no``, ``source_size``, ``target`` and
    ``position``, then the schedule's pieces: ``slot``, ``source_no``, ``position``, ``pass``, ``start`` (the piece's first
    word in its document) and ``length``. A null size counts as 0; documents of size 0 have no pieces; rows that repeat an
    id are documents of their own; an empty table gives two empty results. A rerun gives the same.
    """
    rows = kept(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                            F.coalesce(size.cast("long"), F.lit(0)).alias("size")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"))
    sources = sources.withColumn("source_no", F.row_number().over(Window.partitionBy().orderBy(F.asc_nulls_last("source"))))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.element_at(turn, (F.col("source_no") - 1) % len(weights) + 1))
    sources = kept(targets(sources, share, most_passes), "sources")
    n_docs, (n_sources, total) = rows.count(), sources.agg(F.count("*"), F.sum("target")).first()

    of = sources.select(F.col("source").alias("_source"), "source_no", F.col("size").alias("source_size"), "target")
    rows = rows.join(of, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    rows = rows.withColumn("turn", F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 2))
    rows = kept(running_total(rows, "source_no", "turn", 2**62, F.col("size"), n_docs, "position").drop("turn"), "placed")

    first = F.col("pass") * F.col("source_size") + F.col("position")
    taken = F.least(F.col("size"), F.round("target").cast("long") - first)
    pieces = rows.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1)))).select(
        "source_no", "position", "pass", first.alias("first"), taken.alias("taken")).filter("taken > 0")
    pieces = pieces.withColumn("block", F.explode(F.expr(f"sequence(first div {block}, (first + taken - 1) div {block})")))
    start = F.greatest(F.col("block") * block - F.col("first"), F.lit(0))
    pieces = pieces.select("source_no", "block", "position", "pass", start.alias("start"),
                           (F.least((F.col("block") + 1) * block - F.col("first"), F.col("taken")) - start).alias("length"))
    n = math.ceil((total or 0) / block) + n_sources
    # The last few blocks of a source may find no turn left; they come at the end.
    schedule = pieces.join(slots(sources, n, n_sources), ["source_no", "block"], "left")
    return rows, schedule.select(F.coalesce("slot", F.lit(n) + F.col("block")).alias("slot"), "source_no", "position",
                                 "pass", "start", "length")


def words_taken(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """``rows`` with ``taken``: the words that the schedule takes from each document, repeats counted."""
    taken = schedule.groupBy("source_no", "position").agg(F.sum("length").alias("taken"))
    # Documents without words share the position of the next one.
    taken = taken.withColumn("_any", F.lit(True))
    rows = rows.withColumn("_any", F.col("size") > 0)
    return rows.join(taken, ["source_no", "position", "_any"], "left").withColumn(
        "taken", F.coalesce("taken", F.lit(0).cast("long"))).drop("_any")


def mixed_documents(docs: DataFrame, size: Column, weights: tuple[float, ...], share: float = 1.5,
                    id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mix reads them: a document is there once for each pass that takes at least half of its words.

    Ids must be unique. See ``mix`` for the other arguments and for odd rows.
    """
    rows, schedule = mix(docs, size, weights, share, id_col, **options)
    taken = schedule.groupBy("source_no", "position", "pass").agg(F.sum("length").alias("taken"))
    read = rows.filter("size > 0").join(taken, ["source_no", "position"]).filter("2 * taken >= size")
    times = read.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_times"))
    out = docs.join(times, docs[id_col] == times["_id"])
    return out.withColumn("_time", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).select(*[docs[f"`{c}`"] for c in docs.columns])
