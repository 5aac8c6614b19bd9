"""Connected components of a graph given as links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksynth.session import kept


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node of ``links`` (``a``, ``b``: long).

    Each round every node moves to its smallest neighbour, and the links move along with their ends. Links whose
    ends meet vanish, so the graph shrinks fast, also for long chains. Every round is kept as a table.
    """
    links = kept(links.filter(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"),
                                                             F.greatest("a", "b").alias("b")).distinct(), "links")
    at = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "to")
        moves = both.groupBy("node").agg(F.least("node", F.min("to")).alias("to"))
        moves = kept(moves, "moves")
        if at is None:
            at = moves.toDF("node", "component")
        else:
            at = kept(at.join(moves.toDF("component", "to"), "component", "left")
                      .select("node", F.coalesce("to", "component").alias("component")), "components")
        ends = links.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b")
        links = kept(ends.filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                     .distinct(), "links")
    return at if at is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
