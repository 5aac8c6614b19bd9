"""Test data for tools that find records of the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.operators.misspell import DIGITS, LETTERS, VERSIONS, misspelt, number_below, spread
from sparksynth.queries.copies import other_key
from sparksynth.queries.generators import generate_columns

COLUMNS = {"full_name": LETTERS, "mailing_address": LETTERS, "phone": DIGITS, "email": LETTERS}
MOST_ERRORS = 4


def matching_test_set(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A made-up person for each customer key, as one clean record and up to three misspelt ones.

    ``errors`` is the number of single characters to insert, delete or replace between a record and the clean one, over all
    four columns. The first error of a record puts in a character that no other record of the person has there, so no two are equal.
    """
    key, record = F.col("c_custkey"), F.col("record")
    people = generate_columns(spark, data_dir, seed).drop("c_name")
    records = people.withColumn("record", F.explode(F.sequence(F.lit(0), number_below(VERSIONS + 1, key, seed, "records").cast("int"))))
    parts = [key, record, seed]
    errors = F.when(record > 0, number_below(MOST_ERRORS, *parts, "errors").cast("int") + 1).otherwise(0)
    places, errors_in = spread(F.col("errors"), list(COLUMNS), parts)
    records = records.withColumn("errors", errors).withColumn("places", places)
    new = {name: misspelt(F.col(name), errors_in(i), record - 1, alphabet,
                          (F.get("places", F.lit(0)) != i) & (number_below(3, *parts, name, "shorten") == 0), [*parts, name])
           for i, (name, alphabet) in enumerate(COLUMNS.items())}
    return records.select(other_key(key * (VERSIONS + 1) + record, seed, "record").alias("record_id"), "c_custkey",
                          *[F.when(record > 0, v).otherwise(F.col(c)).alias(c) for c, v in new.items()], "errors")
