"""Lifelike texts for test systems, learnt from the table ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparksynth.operators.prose import new_prose
from sparksynth.session import table


def generate_prose(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """For each document a new text of its language and length, whose words follow each other as they do in the documents."""
    return new_prose(table(spark, data_dir, "documents"), seed)
