"""Restarts, failing specs and files that hold every row."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from sparksynth.queries import vocabulary


def _tables(spark, bodies):
    """One spec file for each of ``bodies`` and one request for each spec."""
    day = dt.datetime(2026, 1, 1)
    specs = [(i, f"./specs/{i}.json", day, json.dumps(b)) for i, b in enumerate(bodies)]
    requests = [(i, day + dt.timedelta(days=1), day + dt.timedelta(days=1), "MAIN", f"./specs/{i}.json", "./out", 1)
                for i in range(len(bodies))]
    return (spark.createDataFrame(specs, "spec_id long, path string, uploaded_at timestamp_ntz, body string"),
            spark.createDataFrame(requests, "event_id long, received_at timestamp_ntz, arrived_at timestamp_ntz, source string, "
                                            "config_file string, output_loc string, attempt int"))


def _spec(column="Name", method="name", fmt="csv", **more):
    return {"num_rows": 5, "locale": "en_US", "output_format": fmt,
            "columns": [{"column_name": column, "faker_method": method, "null_percent": "0"} | more]}


def test_emails_stay_unique_when_few_can_be_drawn(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "email_draw", lambda key, r, seed, locale: F.concat(F.lit("Ann"), F.col(key) % 3, F.lit("@example.com")))
    got = vocabulary.unique_emails(spark.range(500), "id")
    assert got.select(F.lower("email")).distinct().count() == got.select("id").distinct().count() == 500
    assert vocabulary.unique_emails(spark.range(0), "id").count() == 0
