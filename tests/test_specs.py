"""Spark-side spec checks against the driver-side parser, file by file."""

import datetime as dt
import os

import duckdb
import pytest
from sparksynth.plans import spec as S
from sparksynth.queries import specs as Q

SPEC_CASES = [
    # made-up spec bodies for the test
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "name"}]}',
    '﻿{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "name"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "name"}]',
    '{"num_rows": 5.0, "columns": [{"column_name": "a", "faker_method": "name"}]}',
    '{"num_rows": "5", "columns": [{"column_name": "a", "faker_method": "name"}]}',
    '{"num_rows": 0, "columns": [{"column_name": "a", "faker_method": "name"}]}',
    '{"num_rows": true, "columns": [{"column_name": "a", "faker_method": "name"}]}',
    '{"num_rows": 5, "locale": null, "output_format": null, "columns": [{"column_name": "a", "faker_method": "name"}]}',
    '{"num_rows": 5, "locale": "en-us", "columns": [{"column_name": "a", "faker_method": "name"}]}',
    '{"num_rows": 5, "output_format": "Xml", "columns": [{"column_name": "a", "faker_method": "name"}]}',
    '{"num_rows": 5, "output_format": "parquet", "columns": [{"column_name": "a", "faker_method": "name"}]}',
    '{"num_rows": 5, "columns": []}',
    '{"num_rows": 5}',
    '{"num_rows": 5, "columns": [{"faker_method": "name"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "Name"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "profile"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "name"}, {"column_name": "A", "faker_method": "url"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "name", "null_percent": "12.5"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "name", "null_percent": "101"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "name", "null_percent": "x"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "name", "null_percent": 25}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "name", "null_percent": -5}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "name", "null_percent": ""}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "date", "faker_method_param": "pattern=\'%d/%m/%Y\', end_datetime=datetime.date(2001, 12, 31)"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "date", "faker_method_param": "__import__(\'os\').getcwd()"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "date", "faker_method_param": "end_datetime=datetime.date(2001, 2, 30)"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "date", "faker_method_param": "a=1, a=2"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "date", "faker_method_param": ""}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "date", "faker_method_param": "pattern=\'%d, pattern=%m\'"}]}',
    '{"num_rows": 5, "columns": [{"column_name": "a", "faker_method": "date", "faker_method_param": "note=\'x, end_datetime=datetime.date(1, 99, 1)\'"}]}',
    '{"num_rows": 5, "columns": ["a"]}',
    '[1, 2]',
    '',
    '  \r\n {"num_rows": 3, "columns": [{"column_name": "x", "faker_method": "email"}]} \n',
]


@pytest.mark.parametrize("cols,rows,expected", [
    (6, 2000, 2000), (6, 16666, 16666), (6, 16667, 14286), (1, 100000, 100000), (1, 100001, 50000),
    (63, 2000, 1562), (1004, 1000, 100), (199999, 1, 0)])
def test_legacy_cell_budget(cols, rows, expected):
    assert S.legacy_row_cap(cols, rows) == expected


def test_cell_budget_query(spark, sf01):
    for r in Q.cell_budget(spark, sf01).collect():
        assert r.capped == (r.n_columns * r.requested_rows > 100000)
        assert r.capped_rows == S.legacy_row_cap(r.n_columns, r.requested_rows)


def test_latest_versions_match_sql(spark, sf01):
    con = duckdb.connect()
    con.execute(f"create view spec_docs as select * from read_parquet('{sf01}/spec_docs.parquet')")
    want = sorted(con.execute(Q.LATEST_SPEC_VERSIONS_SQL).fetchall())
    got = sorted(tuple(r) for r in Q.latest_spec_versions(spark, sf01).collect())
    assert got == want


def test_method_usage_counts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/spec_docs.parquet").collect()
    newest = {}
    for d in docs:
        k = (d.uploaded_at, d.spec_id)
        if d.path not in newest or k > newest[d.path][0]:
            newest[d.path] = (k, d)
    want = {}
    for _, d in newest.values():
        spec, _ = S.validate(d.body)
        if spec is None:
            continue
        for m in {c.method for c in spec.columns}:
            want.setdefault(m, [0, 0, 0])[0] += 1
        for c in spec.columns:
            want.setdefault(c.method, [0, 0, 0])[1] += 1
            want[c.method][2] += spec.num_rows
    got = {r.faker_method: [r.n_specs, r.n_columns, r.rows_requested] for r in Q.method_usage(spark, sf01).collect()}
    assert got == want


def test_catalog_table_takes_uploads_in_any_order(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/spec_docs.parquet")
    old, new = docs.filter("spec_id % 3 = 0"), docs.filter("spec_id % 3 <> 0")
    whole = Q.latest_spec_versions(spark, sf001)
    for i, (first, second) in enumerate([(old, new), (new, old)]):
        Q.upsert_catalog(first, None, f"{tmp_path}/{i}-a")
        merged = Q.upsert_catalog(second, f"{tmp_path}/{i}-a", f"{tmp_path}/{i}-b")
        assert merged.count() == whole.count() and merged.exceptAll(whole).isEmpty()
