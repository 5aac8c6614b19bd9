"""Shape, invariance and locale checks of the generator queries."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sparksynth.functions import vocab
from sparksynth.functions.checks import ean_valid, iban_valid, luhn_valid
from sparksynth.plans.generate import with_generated
from sparksynth.queries import generators as G

RESERVED_HOST = r"([a-z0-9-]+\.)*(example(\.com|\.net|\.org)?|test)"


def rows(df):
    return [r.asDict() for r in df.collect()]


def no_nulls_or_breaks(df, cols):
    bad = df.filter(F.exists(F.array(*cols), lambda c: c.isNull() | c.contains("\n") | c.contains("\r")))
    assert bad.count() == 0


@pytest.fixture(scope="module")
def n_customers(spark, sf001):
    return spark.read.parquet(f"{sf001}/customer.parquet").count()


CASES = {
    "gen_name": {"name": r"^\S+( \S+)+$"},
    "gen_address": {"address": r"^.+ .*\b[0-9]{5}\b.*$"},
    "gen_phone_number": {"phone_number": r"^[0-9 +\-.()x]+$"},
    "gen_date": {"date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"},
    "gen_email": {"email": rf"^[a-z0-9._]+@{RESERVED_HOST}$"},
    "gen_url": {"url": rf"^https?://(www\.)?{RESERVED_HOST}/$"},
    "gen_name_parts": {"first_name": r"^\S(.*\S)?$", "last_name": r"^\S(.*\S)?$", "prefix": r"^\S+$",
                       "suffix": r"^\S+$"},
    "gen_address_parts": {"building_number": r"^[0-9]{1,5}$", "postcode": r"^[0-9]{5}$",
                          "state_abbr": r"^[A-Z]{2}$", "country_code": r"^[A-Z]{2}$",
                          "street_address": r"[0-9]+.* \S+"},
    "gen_company": {"company": r"^\S.*$", "catch_phrase": r"^\S.*$", "job": r"^\S.*$"},
    "gen_internet": {"ipv4": r"^([0-9]{1,3}\.){3}[0-9]{1,3}$", "ipv6": r"^([0-9a-f]{1,4}:){7}[0-9a-f]{1,4}$",
                     "mac_address": r"^([0-9a-f]{2}:){5}[0-9a-f]{2}$", "user_name": r"^[a-z0-9._]+$",
                     "domain_name": rf"^{RESERVED_HOST}$", "uri": rf"^https?://(www\.)?{RESERVED_HOST}/\S*$"},
    "gen_time_text": {"time": r"^[0-2][0-9]:[0-5][0-9]:[0-5][0-9]$",
                      "iso8601": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$",
                      "year": r"^[0-9]{4}$", "month": r"^(0[1-9]|1[0-2])$",
                      "day_of_month": r"^(0[1-9]|[12][0-9]|3[01])$", "timezone": r"^[A-Za-z]+/[A-Za-z_]+$"},
    "gen_text": {"word": r"^\S+$", "sentence": r"^[A-Z].*\.$", "paragraph": r"^[A-Z].*\.$"},
    "gen_finance": {"credit_card_number": r"^[0-9]{13,19}$", "credit_card_expire": r"^(0[1-9]|1[0-2])/[0-9]{2}$",
                    "currency_code": r"^[A-Z]{3}$"},
    "gen_identifiers": {"uuid4": r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$",
                        "md5": r"^[0-9a-f]{32}$", "sha1": r"^[0-9a-f]{40}$", "sha256": r"^[0-9a-f]{64}$",
                        "ssn": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$", "ean13": r"^[0-9]{13}$",
                        "isbn13": r"^97[89][0-9]{10}$", "license_plate": r"^[A-Z0-9 -]+$"},
    "gen_misc": {"hex_color": r"^#[0-9a-f]{6}$", "mime_type": r"^[a-z]+/[a-z0-9.+-]+$"},
    "gen_date_params": {"date": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"},
}


@pytest.mark.parametrize("query", sorted(CASES))
def test_generator_shapes(spark, sf001, n_customers, query):
    df = getattr(G, query)(spark, sf001)
    cols = [c for c in df.columns if c != "c_custkey"]
    assert df.count() == n_customers
    no_nulls_or_breaks(df, cols)
    for r in rows(df):
        for col, pattern in CASES[query].items():
            assert re.search(pattern, r[col]), (query, col, r[col])


def test_name_spacing(spark, sf001):
    for r in rows(G.gen_name(spark, sf001)):
        assert r["name"] == r["name"].strip() and "  " not in r["name"]


def test_dates_are_real_and_in_range(spark, sf001):
    got = [dt.date.fromisoformat(r["date"]) for r in rows(G.gen_date(spark, sf001))]
    assert min(got) >= dt.date(1970, 1, 1) and max(got) <= dt.date(2025, 1, 1)
    params = [dt.datetime.strptime(r["date"], "%d-%m-%Y").date() for r in rows(G.gen_date_params(spark, sf001))]
    assert min(params) >= dt.date(1970, 1, 1) and max(params) <= dt.date(2000, 1, 1)


def test_dates_are_spread_evenly(spark):
    df = with_generated(spark.range(0, 200000).withColumnRenamed("id", "k"), "k", [("d", "date")])
    years = {r.y: r["count"] for r in df.groupBy(F.substring("d", 1, 4).alias("y")).count().collect()}
    per_year = 200000 / (20089 / 365.25)
    for y in range(1971, 2024):
        assert abs(years[str(y)] - per_year) < 6 * per_year ** 0.5


def test_check_digits(spark, sf001):
    df = G.gen_finance(spark, sf001).join(G.gen_identifiers(spark, sf001), "c_custkey")
    bad = df.filter(~luhn_valid(F.col("credit_card_number")) | ~iban_valid(F.col("iban"))
                    | ~ean_valid(F.col("ean13")) | ~ean_valid(F.col("isbn13")))
    assert bad.count() == 0


def test_ipv4_octets(spark, sf001):
    for r in rows(G.gen_internet(spark, sf001)):
        assert all(0 <= int(o) <= 255 for o in r["ipv4"].split("."))


def test_text_limit(spark, sf001):
    for r in rows(G.gen_text(spark, sf001)):
        assert len(r["text"]) <= 200


def test_values_ignore_partitioning_order_and_extra_columns(spark):
    base = spark.range(0, 3000).withColumnRenamed("id", "k")
    a = with_generated(base.repartition(1), "k", [("name", "name"), ("email", "email")])
    b = with_generated(base.repartition(11), "k", [("zzz", "url"), ("email", "email"), ("name", "name")])
    assert a.select("k", "name", "email").exceptAll(b.select("k", "name", "email")).count() == 0


def test_seed_changes_values(spark):
    base = spark.range(0, 500).withColumnRenamed("id", "k")
    a = with_generated(base, "k", [("name", "name")], seed=1)
    b = with_generated(base, "k", [("name", "name")], seed=2)
    same = a.join(b, "k").filter(a["name"] == b["name"]).count()
    assert same < 50


def test_generate_locale(spark, sf001, n_customers):
    df = G.generate_locale(spark, sf001)
    assert df.count() == 4 * n_customers
    assert df.select("c_custkey", "locale").distinct().count() == 4 * n_customers
    prefixes = {"de_DE": ("+49", "0"), "fr_FR": ("+33", "0"), "es_ES": ("+34", "9")}
    for r in rows(df):
        if r["locale"] == "en_US":
            assert re.fullmatch(r"[0-9 +\-.()x]+", r["phone"])
        else:
            assert r["phone"].startswith(prefixes[r["locale"]]), r
    de = df.filter("locale = 'de_DE'").select("name").collect()
    heads = vocab.DE_DE.given_heads
    assert all(any(r.name.split(" ")[-2].startswith(h) or r.name.split(" ")[0].startswith(h) for h in heads)
               for r in de)


def test_unsupported_locale_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        G.generate_locale(spark, sf001, locales=("en_US", "xx_XX"))


def test_generate_columns_keeps_name(spark, sf001):
    df = G.generate_columns(spark, sf001)
    cust = spark.read.parquet(f"{sf001}/customer.parquet").select("c_custkey", "c_name")
    assert df.select("c_custkey", "c_name").exceptAll(cust).count() == 0
    assert df.columns == ["c_custkey", "c_name", "full_name", "mailing_address", "phone", "email"]
