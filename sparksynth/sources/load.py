"""Load exported files of any format and columns into one table with a text column for every name.

The table grows by batches. Each call loads the files that no earlier call has loaded or turned down, so calling again
adds nothing, and the order of the batches doesn't matter.
"""

from __future__ import annotations

import csv
import io
import json
import uuid
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.session import finished_tables, kept
from sparksynth.sources.exports import BadFile

KEYS = ("file_id", "row_no")
LOG = "file_id long, column_names array<string>, reason string"
#: Rows that a task hands over to Spark at a time.
ROWS_AT_ONCE = 10_000


def table_column(name: str) -> str:
    """Where the table keeps a file's column: under its name, or where that is one of the table's keys, under one with a space,
    which no other column can have."""
    return f"own {name}" if name in KEYS else name


def _unique(names: list[str]) -> list[str]:
    """Column names for the table: lower case, with ``_`` for each space."""
    names = [name.lower().replace(" ", "_") for name in names]
    if "" in names or len(set(names)) != len(names):
        raise BadFile("empty or repeated name")
    return names


def _csv_rows(text: str) -> Iterator[dict]:
    lines = csv.reader(io.StringIO(text, newline=""), strict=True)
    names = _unique(next(lines, []))
    if not names:
        raise BadFile("no header")
    yield dict.fromkeys(names)
    for line in lines:
        # A blank line is a row with a null where there is one column, and no row elsewhere.
        if line and len(line) != len(names):
            raise BadFile(f"a row has {len(line)} fields, the header {len(names)}")
        if line or len(names) == 1:
            yield dict(zip(names, (x or None for x in line or [""])))


def _json_rows(text: str) -> Iterator[dict]:
    def row(pairs: list[tuple]) -> dict:
        if len({name for name, _ in pairs}) != len(pairs):
            raise BadFile("repeated name")
        return dict(pairs)

    rows = json.loads(text, object_pairs_hook=row)
    if not isinstance(rows, list) or not all(isinstance(r, dict) for r in rows):
        raise BadFile("not an array of objects")
    as_text = lambda x: x if x is None or isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    names = list(dict.fromkeys(name for r in rows for name in r))
    new = dict(zip(names, _unique(names)))
    yield dict.fromkeys(new.values())
    for r in rows:
        yield {new[name]: as_text(x) for name, x in r.items()}


def _xml_rows(text: str) -> Iterator[dict]:
    root = ET.fromstring(text)
    if root.tag != "root" or any(item.tag != "item" for item in root):
        raise BadFile("not a root of items")
    names = list(dict.fromkeys(cell.tag for item in root for cell in item))
    new = dict(zip(names, _unique(names)))
    yield dict.fromkeys(new.values())
    for item in root:
        if len({cell.tag for cell in item}) != len(item):
            raise BadFile("repeated name")
        yield {new[cell.tag]: None if cell.get("type") == "null" else cell.text or "" for cell in item}


READERS = {"csv": _csv_rows, "json": _json_rows, "xml": _xml_rows}


def read_file(kind: str | None, content: str | None) -> tuple[list[dict], str | None]:
    """A file's rows as dictionaries, after one with all its names, or no rows and the reason why the file is bad."""
    if (reader := READERS.get((kind or "").lower())) is None:
        return [], f"unknown format {kind}"
    if not (content or "").strip():
        return [], "empty file"
    try:
        return list(reader(content)), None
    except (ValueError, csv.Error, ET.ParseError, RecursionError) as error:
        return [], f"{type(error).__name__}: {error}"


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frame = lambda rows: pd.DataFrame(rows, columns=["file_id", "row_no", "cells", "reason"], dtype=object)
    out = []
    for batch in batches:
        for file_id, kind, content in batch.itertuples(index=False):
            rows, reason = read_file(kind, content)
            for row_no, cells in enumerate(rows or [None]):
                out.append((file_id, row_no, cells, reason))
                if len(out) == ROWS_AT_ONCE:
                    yield frame(out)
                    out = []
    yield frame(out)


def load_files(files: DataFrame, folder: str) -> None:
    """Load those of ``files`` (``file_id``, ``format``, ``content``) that are new to the table in ``folder``.

    The rows are written first and the batch's log last. Rows without a log, left by a call that was stopped, don't count.
    Bad files are kept out of the table and logged with the reason. Of rows with the same file_id one is loaded.
    """
    spark, batch = files.sparkSession, uuid.uuid4().hex
    new = files.select("file_id", "format", "content").dropDuplicates(["file_id"]).join(
        load_log(spark, folder).select("file_id"), "file_id", "left_anti")
    rows = kept(new.mapInPandas(_read, "file_id long, row_no int, cells map<string,string>, reason string"), "parsed")
    heads = rows.filter("row_no = 0").select("file_id", F.array_sort(F.map_keys("cells")).alias("column_names"), "reason")
    names = sorted(r[0] for r in heads.select(F.explode("column_names")).distinct().collect())
    wide = rows.filter("row_no > 0").select(*KEYS, *[F.col("cells")[name].alias(table_column(name)) for name in names])
    wide.write.parquet(f"{folder}/rows/{batch}")
    heads.write.parquet(f"{folder}/log/{batch}")


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id``, ``column_names`` and ``reason`` (null for a good file) of every file that was loaded or turned down."""
    logs = finished_tables(spark, f"{folder}/log")
    return spark.read.schema(LOG).parquet(*logs) if logs else spark.createDataFrame([], LOG)


def loaded_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table: ``file_id``, ``row_no`` and a text column for each name in any good file, null where a file lacks it."""
    logs = finished_tables(spark, f"{folder}/log")
    rows = [f"{folder}/rows/{path.rpartition('/')[2]}" for path in logs]
    return spark.read.option("mergeSchema", True).parquet(*rows) if rows else spark.createDataFrame([], "file_id long, row_no int")
