"""A small test database that still shows every combination of two values."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.operators.cover import covering_rows
from sparksynth.session import kept, new_folder, table

COLUMNS = ("c_nationkey", "c_mktsegment", "o_orderstatus", "o_orderpriority", "l_returnflag", "l_linestatus", "p_brand", "p_type")


def value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key``, an order with lines, and ``features``, a 64-bit hash of each pair of values that stand in one of its lines.

    Null is a value. Lines without an order are left out; a missing customer or part gives nulls.
    """
    people = table(spark, data_dir, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_nationkey", "c_mktsegment")
    orders = table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority")
    parts = table(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), "p_brand", "p_type")
    lines = table(spark, data_dir, "lineitem").select(F.col("l_orderkey").alias("o_orderkey"), "l_partkey", "l_returnflag", "l_linestatus")
    joined = lines.join(parts, "l_partkey", "left").join(orders.join(people, "o_custkey", "left"), "o_orderkey")
    # Marked, so that null differs from every text.
    values = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c) for c in COLUMNS]
    pairs = lambda line: F.array(*[F.xxhash64(F.lit(a), F.lit(b), line[a], line[b]) for a, b in combinations(COLUMNS, 2)])
    return joined.groupBy(F.col("o_orderkey").alias("key")).agg(F.collect_set(F.struct(*values)).alias("lines")).select(
        "key", F.array_distinct(F.flatten(F.transform("lines", pairs))).alias("features"))


def covering_test_subset(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Orders that together show every pair of values, with ``only_here``, the pairs that no other of them has.

    Writes these orders with all their lines, and the customers, parts and suppliers that they name, to ``folder`` (a new one
    by default), as tables with the same columns.
    """
    folder = folder or new_folder(spark, "subset")
    orders = kept(covering_rows(value_pairs(spark, data_dir)).withColumnRenamed("key", "o_orderkey"), "covering")

    def write(name: str, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
        rows = table(spark, data_dir, name)
        rows.join(wanted.select(F.col(wanted_key).alias(key)).distinct(), key, "semi").select(*rows.columns).write.parquet(f"{folder}/{name}.parquet")
        return table(spark, folder, name)

    lines = write("lineitem", "l_orderkey", orders, "o_orderkey")
    write("customer", "c_custkey", write("orders", "o_orderkey", orders, "o_orderkey"), "o_custkey")
    write("part", "p_partkey", lines, "l_partkey")
    write("supplier", "s_suppkey", lines, "l_suppkey")
    counts = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count("*").alias("n_lines"))
    return orders.join(counts, "o_orderkey").select("o_orderkey", "n_lines", "only_here")
