"""The enlarged database behaves like the real one, and holds none of its customers and orders."""

import datetime as dt
import math
from itertools import combinations

import pandas as pd

from sparksynth.queries import enlarged
from sparksynth.queries.enlarged import enlarge_tables, order_figures, synthetic_database
from sparksynth.session import kept, new_folder, table

TABLES = ("customer", "orders", "lineitem")


def gap(old: pd.Series, new: pd.Series) -> float:
    """The largest difference between the shares of rows up to any bound."""
    both = pd.concat([old.value_counts(normalize=True), -new.value_counts(normalize=True)]).groupby(level=0).sum().sort_index()
    return both.cumsum().abs().max()


def check_alike(old: pd.DataFrame, new: pd.DataFrame, texts: list[str], numbers: list[str]) -> None:
    allowed = 0.03 + 2 / math.sqrt(len(new))
    for c in numbers:
        assert gap(old[c], new[c]) <= allowed, c
    share = lambda df, c: df[list(c)].fillna("?").value_counts(normalize=True)
    for c in [(t,) for t in texts] + list(combinations(texts, 2)):
        assert share(old, c).sub(share(new, c), fill_value=0).abs().max() <= allowed, c
    as_number = lambda df: df[numbers].apply(lambda s: pd.to_numeric(s))
    assert (as_number(old).corr() - as_number(new).corr()).abs().max().max() <= allowed


def test_enlarged_database(spark, sf01):
    folder = new_folder(spark, "larger")
    new = synthetic_database(spark, sf01, folder).toPandas()
    old = order_figures(spark, sf01).toPandas()
    check_alike(old, new, ["o_orderstatus", "o_orderpriority", "c_mktsegment"], ["o_totalprice", "o_orderdate", "n_lines", "lines_price"])
    assert gap(old.groupby("o_custkey").size(), new.groupby("o_custkey").size()) <= 0.03
    frames = {t: (table(spark, sf01, t).toPandas(), table(spark, folder, t).toPandas()) for t in TABLES}
    assert all(list(a.columns) == list(b.columns) and len(b) == 3 * len(a) for a, b in frames.values())
    check_alike(*frames["customer"], ["c_mktsegment"], ["c_nationkey", "c_acctbal"])
    check_alike(*frames["lineitem"], ["l_returnflag", "l_linestatus"], ["l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_shipdate"])
    assert new["o_orderkey"].is_unique and frames["customer"][1]["c_custkey"].is_unique
    assert not set(frames["customer"][0]["c_name"]) & set(frames["customer"][1]["c_name"])
    assert not set(zip(old["o_orderdate"], old["o_totalprice"])) & set(zip(new["o_orderdate"], new["o_totalprice"]))


def test_prices_that_stay_are_drawn_again(spark):
    day = dt.datetime(2026, 1, 1)
    source, folder = new_folder(spark, "free"), new_folder(spark, "free")
    # Made up for the test: orders that cost nothing, and rows without a customer, a name, a date or a price.
    spark.createDataFrame([(1, "A", 1, 0.0, "X"), (2, None, None, None, None)],
                          "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string").write.parquet(f"{source}/customer.parquet")
    spark.createDataFrame([(1, 1, "O", 0.0, day, "LOW"), (2, 9, "O", 0.0, day, "LOW"), (3, None, None, None, None, None)],
                          "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"
                          ).write.parquet(f"{source}/orders.parquet")
    spark.createDataFrame([(1, 5.0), (1, None), (8, 1.0)], "l_orderkey long, l_extendedprice double").write.parquet(f"{source}/lineitem.parquet")
    enlarge_tables(spark, source, folder, 2)
    rows = order_figures(spark, folder).collect()
    assert sorted((str(r.o_totalprice is None), str(r.c_mktsegment), r.n_lines) for r in rows) == sorted(
        [("False", "X", 2), ("False", "None", 0), ("True", "None", 0)] * 2)
    assert all(r.o_totalprice != 0 for r in rows)
    assert sum(r.c_name is None for r in table(spark, folder, "customer").collect()) == 2


def test_only_orders_that_are_drawn_again_are_stored_twice(spark, monkeypatch):
    stored = []

    def counted(df, name):
        rows = kept(df, name)
        stored.append((name, rows.count()))
        return rows

    monkeypatch.setattr(enlarged, "kept", counted)
    source, folder = new_folder(spark, "free"), new_folder(spark, "free")
    day = dt.datetime(2026, 1, 1)
    # Made up for the test: 200 orders with prices of their own, and one that costs nothing.
    spark.createDataFrame([(1, "A", 1, 5.0, "X")], "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
                          ).write.parquet(f"{source}/customer.parquet")
    spark.createDataFrame([(i, 1, "O", i * 100_000.0, day, "LOW") for i in range(201)],
                          "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"
                          ).write.parquet(f"{source}/orders.parquet")
    spark.createDataFrame([(1, 5.0)], "l_orderkey long, l_extendedprice double").write.parquet(f"{source}/lineitem.parquet")
    enlarge_tables(spark, source, folder, 2)
    assert table(spark, folder, "orders").count() == 402
    assert [n for name, n in stored if name == "prices"] == [2, 0]
