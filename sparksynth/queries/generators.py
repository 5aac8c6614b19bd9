"""Generator queries: generated columns keyed on an existing table's keys.

Each query reads ``customer`` from a folder of tables and adds columns whose
values depend only on seed, locale, column name and ``c_custkey``, so their
work grows with the table and is the same for any partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.functions import vocab
from sparksynth.plans.generate import with_generated
from sparksynth.plans.spec import ColumnSpec
from sparksynth.session import table

KEY = "c_custkey"


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "customer").select(KEY)


def keyed(spark: SparkSession, data_dir: str, columns, seed: int = 42, locale: str | None = None) -> DataFrame:
    """``c_custkey`` plus one generated column per ``(name, method)``."""
    return with_generated(customers(spark, data_dir), KEY, columns, locale, seed)


def same_name(*methods: str) -> list[tuple[str, str]]:
    return [(m, m) for m in methods]


def generate_columns(spark: SparkSession, data_dir: str, seed: int = 42, locale: str | None = None) -> DataFrame:
    """Contact columns added to the customer table; ``c_name`` is kept as it is."""
    base = table(spark, data_dir, "customer").select(KEY, "c_name")
    return with_generated(base, KEY, [("full_name", "name"), ("mailing_address", "address"),
                                      ("phone", "phone_number"), ("email", "email")], locale, seed)


def gen_name(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("name"), seed, locale)


def gen_address(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("address"), seed, locale)


def gen_phone_number(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("phone_number"), seed, locale)


def gen_date(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("date"), seed, locale)


def gen_email(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("email"), seed, locale)


def gen_url(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("url"), seed, locale)


def gen_name_parts(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("first_name", "last_name", "prefix", "suffix"), seed, locale)


def gen_address_parts(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("building_number", "street_name", "street_address", "city", "state",
                                            "state_abbr", "postcode", "country", "country_code"), seed, locale)


def gen_company(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("company", "company_suffix", "catch_phrase", "job"), seed, locale)


def gen_internet(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("user_name", "domain_name", "uri", "ipv4", "ipv6", "mac_address",
                                            "user_agent"), seed, locale)


def gen_time_text(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("time", "iso8601", "year", "month", "month_name", "day_of_month",
                                            "day_of_week", "timezone"), seed, locale)


def gen_text(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("word", "sentence", "paragraph", "text"), seed, locale)


def gen_finance(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("credit_card_number", "credit_card_expire", "iban", "currency_code"),
                 seed, locale)


def gen_identifiers(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("uuid4", "md5", "sha1", "sha256", "ssn", "ean13", "isbn13",
                                            "license_plate"), seed, locale)


def gen_misc(spark, data_dir, seed=42, locale=None):
    return keyed(spark, data_dir, same_name("color_name", "hex_color", "file_name", "file_extension",
                                            "mime_type"), seed, locale)


def gen_date_params(spark, data_dir, seed=42, locale=None,
                    pattern: str = "%d-%m-%Y", end_datetime: dt.date = dt.date(2000, 1, 1)):
    """Dates shaped by generator parameters: a strftime pattern and an inclusive upper bound."""
    col = ColumnSpec("date", "date", 0.0, {"pattern": pattern, "end_datetime": end_datetime})
    return keyed(spark, data_dir, [col], seed, locale)


def generate_locale(spark: SparkSession, data_dir: str, seed: int = 42,
                    locales: tuple[str, ...] = ("en_US", "de_DE", "fr_FR", "es_ES")) -> DataFrame:
    """Name, address and phone per customer in each locale, each with its own vocabulary and formats.

    One narrow projection per locale over the same scan, stacked with a union
    (no shuffle); an unsupported locale is an error before any job runs.
    """
    base = customers(spark, data_dir)
    parts = []
    for code in locales:
        vocab.pack(code)
        part = with_generated(base, KEY, [("name", "name"), ("address", "address"), ("phone", "phone_number")],
                              code, seed)
        parts.append(part.select(KEY, F.lit(code).alias("locale"), "name", "address", "phone"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
