"""Spec catalog queries: validation, column lists, parameters, versions and usage.

All of them read ``spec_docs`` and run the checks of
:mod:`sparksynth.plans.catalog` inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.plans import catalog
from sparksynth.plans.spec import LEGACY_CELL_BUDGET
from sparksynth.session import new_folder, table

# Newest upload per path; ties go to the larger spec_id.
LATEST_SPEC_VERSIONS_SQL = """
SELECT path,
       arg_max(spec_id, (uploaded_at, spec_id)) AS spec_id,
       max(uploaded_at) AS uploaded_at,
       count(*) AS versions,
       min(uploaded_at) AS first_uploaded_at
FROM spec_docs
GROUP BY path
"""


def parsed_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.parse_spec_docs(table(spark, data_dir, "spec_docs"))


def validate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spec file, valid with its defaults applied, or quarantined with a reason."""
    return parsed_specs(spark, data_dir).select(
        "spec_id", "valid", "num_rows", "locale", "output_format", "n_columns", "reason")


def quarantined_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid spec files with their path and reason."""
    return parsed_specs(spark, data_dir).filter(~F.col("valid")).select("spec_id", "path", "reason")


def parse_spec_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of every valid spec."""
    return catalog.spec_columns(parsed_specs(spark, data_dir))


def cell_budget(spark: SparkSession, data_dir: str, budget: int = LEGACY_CELL_BUDGET) -> DataFrame:
    """The legacy cell budget applied to each valid spec: above ``budget`` cells the row
    count becomes budget / (columns + 1), rounded half to even."""
    valid = parsed_specs(spark, data_dir).filter("valid")
    c = F.col("n_columns").cast("long")
    r = F.col("num_rows")
    fired = r > F.floor(F.lit(budget) / c)  # without the product, which can overflow
    capped = F.bround(F.lit(float(budget)) / (c + 1), 0).cast("long")
    return valid.select("spec_id", F.col("n_columns").cast("int").alias("n_columns"),
                        r.alias("requested_rows"), F.when(fired, capped).otherwise(r).alias("capped_rows"),
                        fired.alias("capped"))


def parse_method_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's generator parameter text, checked without running it, with its date pattern
    mapped to Spark letters and its upper bound as a date."""
    parsed = parsed_specs(spark, data_dir).filter("parses")
    return (parsed.select("spec_id", F.explode("columns").alias("c"))
            .filter(F.col("c.param").isNotNull())
            .select("spec_id", "c.position", "c.params_ok", "c.date_pattern", "c.end_date"))


def upsert_catalog(uploads: DataFrame, current: str | None, out_path: str) -> DataFrame:
    """Merge new spec files into the catalog table at ``current`` (None for an empty one) and write its next version to
    ``out_path``. Each file must come once; the order of batches doesn't matter."""
    merged = catalog.latest_versions(uploads)
    if current is not None:
        merged = catalog.merge_versions(uploads.sparkSession.read.parquet(current), merged)
    merged.write.parquet(out_path)
    return uploads.sparkSession.read.schema(merged.schema).parquet(out_path)


def latest_spec_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalog, every path with its newest file, written as a table that later uploads can be merged into."""
    return upsert_catalog(table(spark, data_dir, "spec_docs"), None, new_folder(spark, "spec-catalog"))


def method_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each generator method is used by the current valid specs."""
    docs = table(spark, data_dir, "spec_docs")
    current = catalog.parse_spec_docs(catalog.current_specs(docs)).filter("valid")
    cols = current.select("spec_id", "num_rows", F.explode("columns").alias("c"))
    return (cols.groupBy(F.col("c.faker_method").alias("faker_method"))
            .agg(F.countDistinct("spec_id").alias("n_specs"), F.count(F.lit(1)).alias("n_columns"),
                 F.try_sum("num_rows").alias("rows_requested")))
