"""Small helpers shared by the operators: word splitting and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are separated by the six ASCII white-space characters only.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def running_total(df: DataFrame, key: str, order: str, end: int, value: Column, n_rows: int, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same ``key`` that come earlier in ``order``.

    ``order`` is a long from 0 to below ``end``, spread evenly. It is cut into about sqrt(n_rows) ranges, so that many
    tasks share a key with most of the rows: they sum inside each range, and only the ranges' totals are summed per key.
    Rows equal in ``order`` are taken in the order of the other columns.
    """
    width = end // max(1, int(n_rows**0.5)) + 1
    rows = df.withColumns({"_value": value.cast("long"), "_range": F.expr(f"{order} div {width}L")})
    totals = rows.groupBy(key, "_range").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, "_range").orderBy(order, *[c for c in df.columns if c not in (key, order)])
    so_far = F.coalesce(F.sum("_value").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.withColumn("_inside", so_far).join(totals, [key, "_range"]).select(
        *df.columns, (F.col("_before") + F.col("_inside")).alias(name))
