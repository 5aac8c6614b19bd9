"""A copy of the customer, order and line tables that testers may have: other keys, generated names, the same joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.plans.generate import with_generated
from sparksynth.session import new_folder, table

ROUNDS = 4
HALF = 2**32 - 1


def other_key(key: Column, seed: int, kind: str) -> Column:
    """Another 64-bit key for each key, one to one; null stays null.

    A Feistel network turns the key into a number, one bit of that is flipped, and the network is run backwards. So no two
    keys meet, none stays as it is, and each key's other key is found without a look at the rest of the table.
    """
    def network(a: Column, b: Column, rounds: range) -> tuple[Column, Column]:
        # Plain expressions: Spark compiles them and computes each repeated part once. Null stays null in all of them.
        for i in rounds:
            a, b = b, a.bitwiseXOR(F.xxhash64(b, F.lit(f"{kind} {seed} {i}")).bitwiseAND(F.lit(HALF)))
        return a, b

    a, b = network(F.shiftrightunsigned(key, 32), key.bitwiseAND(F.lit(HALF)), range(ROUNDS))
    # Backwards, the halves change places.
    a, b = network(b, a.bitwiseXOR(F.lit(1)), range(ROUNDS - 1, -1, -1))
    return F.shiftleft(b, 32).bitwiseOR(a)


def copy_tables(spark: SparkSession, data_dir: str, folder: str, seed: int = 42) -> None:
    """Write the copies of ``customer``, ``orders`` and ``lineitem`` to ``folder``, with as many rows and the same columns.

    Customer and order keys are replaced alike in all three, and customers' names by generated ones; null stays null.
    """
    customer = lambda c: other_key(F.col(c), seed, "customer")
    order = lambda c: other_key(F.col(c), seed, "order")
    people = table(spark, data_dir, "customer")
    named = with_generated(people.withColumn("c_custkey", customer("c_custkey")), "c_custkey", [("_name", "name")], None, seed)
    named = named.withColumn("c_name", F.when(F.col("c_name").isNotNull(), F.col("_name"))).select(*people.columns)
    named.write.parquet(f"{folder}/customer.parquet")
    table(spark, data_dir, "orders").withColumns({"o_custkey": customer("o_custkey"), "o_orderkey": order("o_orderkey")}).write.parquet(
        f"{folder}/orders.parquet")
    table(spark, data_dir, "lineitem").withColumn("l_orderkey", order("l_orderkey")).write.parquet(f"{folder}/lineitem.parquet")


def customer_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``o_custkey`` with its orders, the lines of those orders, and their total price."""
    orders = table(spark, data_dir, "orders").filter("o_custkey is not null")
    lines = table(spark, data_dir, "lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count("*").alias("lines"))
    of_orders = orders.select("o_custkey", "o_orderkey").distinct().join(lines, "o_orderkey").groupBy("o_custkey").agg(
        F.sum("lines").alias("n_lines"))
    return orders.groupBy("o_custkey").agg(F.count("*").alias("n_orders"), F.sum("o_totalprice").alias("total_price")).join(
        of_orders, "o_custkey", "left")


def test_database_copy(spark: SparkSession, data_dir: str, folder: str | None = None, seed: int = 42) -> DataFrame:
    """The copy written to ``folder`` (a new one by default), and the private map from each customer to its key and name
    there, with the figures that the copy gives for it. The map isn't written."""
    folder = folder or new_folder(spark, "copy")
    copy_tables(spark, data_dir, folder, seed)
    people = table(spark, data_dir, "customer").select("c_custkey").filter("c_custkey is not null").distinct()
    people = people.withColumn("copy_key", other_key(F.col("c_custkey"), seed, "customer"))
    names = table(spark, folder, "customer").groupBy(F.col("c_custkey").alias("copy_key")).agg(F.max("c_name").alias("copy_name"))
    figures = customer_figures(spark, folder).withColumnRenamed("o_custkey", "copy_key")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return people.join(names, "copy_key").join(figures, "copy_key", "left").select(
        "c_custkey", "copy_key", "copy_name", count("n_orders"), count("n_lines"), "total_price")
