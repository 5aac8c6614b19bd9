"""Audits of labelled single values: card numbers (Luhn) and IBANs (mod 97)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.functions import by_method
from sparksynth.functions.checks import iban_valid, luhn_valid
from sparksynth.session import table


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labeled_values")


def luhn_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers (trimmed) that are 12-19 digits and pass the Luhn check."""
    v = labeled(spark, data_dir).filter(F.col("method") == "credit_card_number")
    return v.select("value_id", luhn_valid(F.trim(F.col("value"))).alias("valid"))


def iban_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """IBANs (trimmed, spaces removed) checked with the ISO 13616 mod-97 rule."""
    v = labeled(spark, data_dir).filter(F.col("method") == "iban")
    s = F.replace(F.trim(F.col("value")), F.lit(" "), F.lit(""))
    return v.select("value_id", F.substring(s, 1, 2).alias("country"), iban_valid(s).alias("valid"))


def generate_by_method(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A new value for every labelled one, by the generator and locale that its row names; null where there is no such generator.

    Plain SQL has the same call once :func:`sparksynth.functions.by_method.register` has run.
    """
    value = by_method.generated_sql("value_id", "method", "locale", str(seed), "method")
    return table(spark, data_dir, "labeled_values").select("value_id", "locale", "method", F.expr(value).alias("value"))
