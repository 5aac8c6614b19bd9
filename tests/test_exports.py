"""Sinks, export read-back, null injection, unique emails and the request service."""

import glob
import json
import math
import os
import xml.etree.ElementTree as ET

import duckdb
import pytest
from pyspark.sql import functions as F
from sparksynth.plans.spec import validate
from sparksynth.queries import vocabulary as V
from sparksynth.sources import exports

COLS = ["full_name", "mailing_address", "phone", "birth_date", "email", "homepage"]
# Made-up rows with awkward values: commas, quotes, surrounding spaces, empty vs null, non-ASCII.
ODD_ROWS = [
    (" lead", "1 Main St, Apt 2", 'say "hi"', None, "", "é中\U0001F600"),
    ("x", "trail ", "plain", "1990-01-01", "a@b.example", "https://c.example/"),
    (None, None, None, None, None, None),
    ("", "", "", "", "", ""),
]


@pytest.fixture(scope="module")
def odd_df(spark):
    schema = ", ".join(f"{c} string" for c in COLS)
    return spark.createDataFrame(ODD_ROWS, schema).repartition(2)


def files(path, pattern="part-*"):
    path = path[len("file:"):] if path.startswith("file:") else path
    return sorted(p for p in glob.glob(os.path.join(path, "**", pattern), recursive=True) if os.path.isfile(p))


@pytest.mark.parametrize("fmt,content,expect", [
    ("csv", "a,b\r\n1,\r\n", [(1, "a", "1"), (1, "b", None)]),
    ("CSV", "a,b\r\n", []),
    ("csv", 'a,b\r\n"1,2\r\n', "bad"),
    ("csv", "a,b\r\n1,2,3\r\n", "bad"),
    ("json", '[{"a": null, "b": "x"}]', [(1, "a", None), (1, "b", "x")]),
    ("Json", '{"a": 1}', "bad"),
    ("json", '[{"a": "x"}', "bad"),
    ("xml", '<root><item type="dict"><A type="null"></A><B type="str"></B></item></root>',
     [(1, "A", None), (1, "B", "")]),
    ("xml", "<root><row/></root>", "bad"),
    ("xml", "<root><item>", "bad"),
    ("tsv", "a\tb\r\n", "bad"),
    ("csv", "", "bad"),
])
def test_parse_file(fmt, content, expect):
    got = exports.parse_file(fmt, content)
    if expect == "bad":
        assert len(got) == 1 and got[0][3] is not None
    elif not expect:
        assert got == [(None, None, None, None)]
    else:
        assert [(r, c, v) for r, c, v, e in got] == expect


def test_unique_emails_redraw_collisions(spark):
    keys = spark.range(0, 60000).withColumnRenamed("id", "k")
    first = keys.select("k", V.email_draw("k", 0, 42, None).alias("e"))
    counts = first.groupBy(F.lower("e").alias("le")).count()
    got = V.unique_emails(keys, "k", 42)
    assert got.count() == 60000
    assert got.select(F.lower("email")).distinct().count() == 60000
    unique_first = first.join(counts.filter("count = 1"), F.lower(first.e) == counts.le).select("k", "e")
    assert unique_first.join(got, "k").filter(F.col("e") != F.col("email")).count() == 0


def brute_force_outcomes(sf_dir):
    con = duckdb.connect()
    reqs = con.execute(f"SELECT event_id, min(received_at), min(source), min(config_file), min(output_loc) "
                       f"FROM '{sf_dir}/gen_requests.parquet' GROUP BY event_id").fetchall()
    docs = con.execute(f"SELECT spec_id, path, uploaded_at, body FROM '{sf_dir}/spec_docs.parquet'").fetchall()
    out = {}
    for eid, at, source, cfg, loc in reqs:
        cands = [d for d in docs if d[1] == cfg and d[2] <= at]
        spec = None
        if cands:
            spec, _ = validate(max(cands, key=lambda d: (d[2], d[0]))[3])
        ok = bool(cfg) and cfg.upper().endswith(".JSON") and spec is not None
        if source == "LAMBDA":
            ok = ok and cfg.lower().startswith("s3://") and (loc or "").lower().startswith("s3://")
        elif source != "MAIN":
            ok = False
        folder = "." if not loc else (loc[:-1] if loc.endswith("/") else loc)
        out[eid] = ((200, spec.num_rows, spec.output_format, folder) if ok else (500, None, None, None))
    return out
