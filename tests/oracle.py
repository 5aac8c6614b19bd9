"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("spec_docs", "gen_requests", "run_log", "contact_rows", "export_files", "labeled_values",
          "locale_words", "customer")


def duck(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, sf_dir: str, sql: str):
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(duck(sf_dir, sql))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
