"""A larger customer, order and line database for load tests, drawn from the real one with new keys, names and amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.plans.generate import with_generated
from sparksynth.queries.copies import other_key
from sparksynth.session import kept, new_folder, table

#: Amounts change by up to this share.
NOISE = 0.02
#: So many marks of rows fit into every task's memory.
FEW_MARKS = 1_000_000
#: How the new tables are written: they are large, and their numbers have few digits, which this packs well.
PACKED = {"compression": "zstd"}


def _between(*parts: Column | str | int) -> Column:
    """A number from -1 to 1 that depends on ``parts`` only."""
    return F.xxhash64(*[p if isinstance(p, Column) else F.lit(p) for p in parts]) / F.lit(2.0**63)


def _unlike(draw, originals: DataFrame, on: list[str], name: str) -> DataFrame:
    """The rows of ``draw(None, 0)``; those that equal a row of ``originals`` in the columns ``on`` are drawn again, by
    ``draw(rows, attempt)``, until none does.

    Only 64-bit marks of the columns ``on`` are shuffled to find such rows, which are few; all others are left where they are.
    Null equals nothing.
    """
    # A mark is never null: Spark would filter such rows first, and repeat all that makes the columns ``on`` for that.
    marked = lambda rows: rows.withColumn("_mark", F.xxhash64(*on))
    taken = marked(originals.dropna(subset=on)).select("_mark")
    rows, done, attempt = None, None, 0
    while attempt == 0 or not rows.isEmpty():
        drawn = marked(draw(rows, attempt))
        both = kept(taken.join(drawn.select("_mark"), "_mark", "semi").distinct(), f"{name}-taken")
        both = F.broadcast(both) if both.count() <= FEW_MARKS else both
        new = drawn.join(both, "_mark", "anti").drop("_mark")
        done = new if done is None else done.unionByName(new)
        rows, attempt = kept(drawn.join(both, "_mark", "semi").drop("_mark"), name), attempt + 1
    return done


def enlarge_tables(spark: SparkSession, data_dir: str, folder: str, factor: int = 3, seed: int = 42) -> None:
    """Write ``customer``, ``orders`` and ``lineitem`` to ``folder`` with ``factor`` times their rows and the same columns.

    Each customer stands for ``factor`` new ones with as many orders, and each order for ``factor`` new ones with as many
    lines, so whatever belongs together in the real tables does so in the new ones. Names are generated. Balances and
    prices change by up to ``NOISE``, the prices of an order and its lines alike. No order keeps both the date and the price
    of a real one, and no customer a real name. Null stays null. Dates and categories aren't changed: the new tables
    resemble the real ones closely, and are no proof against someone who knows a customer's orders.
    """
    copies = F.explode(F.sequence(F.lit(0), F.lit(factor - 1))).alias("_copy")
    new_key = lambda key, kind: other_key(F.col(key) * factor + F.col("_copy"), seed, f"new {kind}")
    noise = lambda key, *more: 1 + NOISE * _between(key, seed, *more)

    people = table(spark, data_dir, "customer")
    new_people = people.select("*", copies).withColumn("c_custkey", new_key("c_custkey", "customer")).drop("_copy").withColumn(
        "c_acctbal", F.round(F.col("c_acctbal") * noise(F.col("c_custkey"), "balance"), 2))

    def named(rows: DataFrame | None, attempt: int) -> DataFrame:
        # The key makes names unlike each other, however many customers there are.
        rows = with_generated((new_people if rows is None else rows).withColumn("_key", F.col("c_custkey").bitwiseAND(F.lit(2**53 - 1))),
                              "_key", [("_name", "name")], None, seed + attempt)
        name = F.concat("_name", F.lit(" "), F.lower(F.hex("c_custkey")))
        # Written first: names are long expressions, which Spark would otherwise copy into every step that compares them.
        return kept(rows.withColumn("c_name", F.when(F.col("c_name").isNotNull(), name)).drop("_name", "_key"), "drawn")

    _unlike(named, people, ["c_name"], "names").select(*people.columns).write.options(**PACKED).parquet(f"{folder}/customer.parquet")

    orders = table(spark, data_dir, "orders")
    new_orders = orders.select("*", copies, F.col("o_totalprice").alias("_price")).withColumns(
        {"o_custkey": new_key("o_custkey", "customer"), "o_orderkey": new_key("o_orderkey", "order")}).drop("_copy")

    def priced(rows: DataFrame | None, attempt: int) -> DataFrame:
        # Later attempts also add some money, since a price of zero would stay the same.
        price = F.col("_price") * noise(F.col("o_orderkey"), *[attempt] * bool(attempt)) + attempt * _between(F.col("o_orderkey"), attempt, "more")
        return (new_orders if rows is None else rows).withColumn("o_totalprice", F.round(price, 2))

    _unlike(priced, orders, ["o_orderdate", "o_totalprice"], "prices").select(*orders.columns).write.options(**PACKED).parquet(f"{folder}/orders.parquet")

    lines = table(spark, data_dir, "lineitem")
    lines.select("*", copies).withColumn("l_orderkey", new_key("l_orderkey", "order")).withColumn(
        "l_extendedprice", F.round(F.col("l_extendedprice") * noise(F.col("l_orderkey")), 2)).select(*lines.columns).write.options(
        **PACKED).parquet(f"{folder}/lineitem.parquet")


def order_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's market segment, the number of its lines and the sum of their prices."""
    lines = table(spark, data_dir, "lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count("*").alias("n_lines"), F.sum("l_extendedprice").alias("lines_price"))
    people = table(spark, data_dir, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_mktsegment")
    return table(spark, data_dir, "orders").join(people, "o_custkey", "left").join(lines, "o_orderkey", "left").select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "c_mktsegment",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), "lines_price")


def synthetic_database(spark: SparkSession, data_dir: str, folder: str | None = None, factor: int = 3, seed: int = 42) -> DataFrame:
    """The orders of a database ``factor`` times as large, written to ``folder`` (a new one by default), with their figures."""
    folder = folder or new_folder(spark, "enlarged")
    enlarge_tables(spark, data_dir, folder, factor, seed)
    return order_figures(spark, folder)
