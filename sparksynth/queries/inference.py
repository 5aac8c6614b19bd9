"""Learning which generator made a value, and proposing specs for existing tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.operators import classify, columns
from sparksynth.queries.contacts import CONTACT_COLUMNS, contacts, unpivot
from sparksynth.session import kept, table

HOLDOUT_MODULUS = 5

log = logging.getLogger(__name__)


def split(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): every fifth value_id is held out."""
    held = F.col("value_id") % HOLDOUT_MODULUS == 0
    has = F.col("method").isNotNull()
    return labelled.filter(has & ~held), labelled.filter(has & held)


def value_method_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted generator for every unlabelled or held-out value; logs the accuracy on the held-out ones."""
    values = table(spark, data_dir, "labeled_values")
    train, _ = split(values)
    model = classify.fit(train)
    todo = values.filter(F.col("method").isNull() | (F.col("value_id") % HOLDOUT_MODULUS == 0))
    scored = kept(classify.predict(model, todo.select("value_id", "value", "method")).select("value_id", "method", "predicted"),
                  "predicted")
    log.info("accuracy on held-out values: %s", accuracy(scored))
    return scored.select("value_id", "predicted")


def accuracy(scored: DataFrame) -> float | None:
    """Share of the labelled rows whose ``predicted`` equals their ``method``; None without any."""
    return scored.agg(F.avg((F.col("predicted") == F.col("method")).cast("double"))).first()[0]


def spec_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported column, the generator that its cells together look like most, and its null percentage.

    The generators are learnt from all labelled values, and every cell counts. A column that is null throughout has no
    generator.
    """
    cells = unpivot(contacts(spark, data_dir).select(*CONTACT_COLUMNS), [])
    nulls = cells.groupBy("column_name").agg(
        F.round(F.avg(F.col("value").isNull().cast("double")) * 100, 1).alias("null_percent"))
    named = columns.name_methods(columns.learn(table(spark, data_dir, "labeled_values")), cells, "column_name")
    return nulls.join(named, "column_name", "left").select("column_name", F.col("method").alias("faker_method"), "null_percent")


def spec_inference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of export, how many columns with a known generator ``spec_inference`` would name correctly.

    Generators are learnt from the labelled values alone. Columns without a known generator or without a cell don't count.
    """
    known = table(spark, data_dir, "known_columns").filter(F.col("method").isNotNull())
    cells = known.select("column_id", F.explode("cells").alias("value"))
    named = columns.name_methods(columns.learn(table(spark, data_dir, "labeled_values")), cells, "column_id")
    judged = known.select("column_id", "exported_at", F.col("method").alias("truth")).join(named, "column_id")
    return judged.groupBy(F.trunc("exported_at", "month").alias("month")).agg(
        F.count("*").alias("columns_judged"), F.count_if(F.col("truth") == F.col("method")).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("columns_judged"))
