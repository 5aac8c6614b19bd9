"""The test subset against all pairs of values, and against taking the best order again and again."""

from collections import Counter
from itertools import combinations

import duckdb
import pytest

from sparksynth.operators.cover import covering_rows
from sparksynth.queries.covering import COLUMNS, covering_test_subset, value_pairs
from sparksynth.session import new_folder, table

JOINED_LINES_SQL = f"""
SELECT o_orderkey, {', '.join(COLUMNS)}
FROM '{{0}}/lineitem.parquet{{1}}' JOIN '{{0}}/orders.parquet{{1}}' ON o_orderkey = l_orderkey
LEFT JOIN '{{0}}/customer.parquet{{1}}' ON c_custkey = o_custkey LEFT JOIN '{{0}}/part.parquet{{1}}' ON p_partkey = l_partkey
"""


def pairs_by_order(folder: str, files: str = "") -> dict[int, set]:
    found = {}
    for key, *values in duckdb.sql(JOINED_LINES_SQL.format(folder, files)).fetchall():
        found.setdefault(key, set()).update(combinations(enumerate(values), 2))
    return found


def greedy(pairs: dict[int, set]) -> int:
    missing, n, left = set().union(*pairs.values()), 0, dict(pairs)
    while missing:
        left = {k: p & missing for k, p in left.items() if not p.isdisjoint(missing)}
        missing -= left[min(left, key=lambda k: (-len(left[k]), k))]
        n += 1
    return n


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_pair_is_there_and_no_order_is_spare(spark, sf001, odd, name):
    source = {"sf0.001": sf001, "odd": odd}[name]
    folder = new_folder(spark, "subset")
    rows = covering_test_subset(spark, source, folder).collect()
    everything, there = pairs_by_order(source), pairs_by_order(folder.removeprefix("file:"), "/*.parquet")
    assert there.keys() == {r.o_orderkey for r in rows} and len(rows) == len(there)
    assert all(there[k] == everything[k] for k in there)
    times = Counter(p for pairs in there.values() for p in pairs)
    assert times.keys() == set().union(*everything.values())
    assert all(r.only_here == sum(times[p] == 1 for p in there[r.o_orderkey]) > 0 for r in rows)
    lines = Counter(r.l_orderkey for r in table(spark, source, "lineitem").select("l_orderkey").collect())
    assert all(r.n_lines == lines[r.o_orderkey] for r in rows)
    assert len(rows) <= 1.25 * greedy(everything)


def test_many_groups_choose_about_as_few(spark, sf01):
    pairs = value_pairs(spark, sf01).repartition(8, "key")
    few = covering_rows(pairs, 2_000)
    assert few.count() <= 1.1 * covering_rows(pairs.coalesce(1), 10**6).count()
