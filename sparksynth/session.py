"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "sparksynth") -> SparkSession:
    """A local session tuned for small runs: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and exports.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which is
    visible to every executor. Only when the session names none (a local run or a
    test) is a fresh local folder made and registered as the checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="sparksynth-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work folder."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read again, so that later steps don't
    repeat its work and a lost executor costs only its own tasks."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Let Spark compile long projections as many short methods while the block runs.

    By default it puts a whole stage into one method. Java only interprets methods of more than 8000 bytes, which takes
    several times as long for rows with many generated columns.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """The tables right under ``folder`` whose writing came to its end: only those have a ``_SUCCESS`` file."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [f.getPath().getParent().toString() for f in files or []]
