"""Read exported files held as text (one file per row) back into cells.

Each file is parsed on its own by the task that holds its row, with the
standard CSV, JSON and XML parsers, inside one ``mapInPandas`` pass; Spark
spreads the files over tasks. A file that is empty or does not parse
completely as its format is quarantined with a reason and gives no cells.
"""

from __future__ import annotations

import csv
import io
import json
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Python's reader takes fields of 131,072 characters only, unless told otherwise.
csv.field_size_limit(2**31 - 1)

PARSED_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("row_no", IntegerType()),
    StructField("column_name", StringType()),
    StructField("value", StringType()),
    StructField("error", StringType()),
])


class BadFile(ValueError):
    pass


def parse_csv(text: str) -> Iterator[tuple[int, str, str | None]]:
    """Cells of a CSV document with a header; empty fields are null. A blank line is a row where there is one column only."""
    reader = csv.reader(io.StringIO(text, newline=""), strict=True)
    try:
        header = next(reader)
    except StopIteration:
        raise BadFile("no header")
    if not header or len(set(header)) != len(header):
        raise BadFile("empty or repeated header name")
    row_no = 0
    for rec in reader:
        if not rec:
            if len(header) > 1:
                continue
            rec = [""]
        if len(rec) != len(header):
            raise BadFile(f"record has {len(rec)} fields, header has {len(header)}")
        row_no += 1
        for name, v in zip(header, rec):
            yield row_no, name, (v if v != "" else None)


def _json_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def parse_json(text: str) -> Iterator[tuple[int, str, str | None]]:
    """Cells of a JSON array of objects; JSON null is null, other non-strings keep their JSON text."""
    doc = json.loads(text)
    if not isinstance(doc, list) or not all(isinstance(o, dict) for o in doc):
        raise BadFile("not an array of objects")
    for i, obj in enumerate(doc, start=1):
        for k, v in obj.items():
            yield i, k, _json_text(v)


def parse_xml(text: str) -> Iterator[tuple[int, str, str | None]]:
    """Cells of a ``<root>`` of ``<item>`` elements; ``type="null"`` cells are null."""
    root = ET.fromstring(text)
    if root.tag != "root":
        raise BadFile("root element is not root")
    items = list(root)
    if any(it.tag != "item" for it in items):
        raise BadFile("root holds an element other than item")
    for i, it in enumerate(items, start=1):
        for cell in it:
            yield i, cell.tag, (None if cell.get("type") == "null" else (cell.text or ""))


PARSERS = {"csv": parse_csv, "json": parse_json, "xml": parse_xml}


def parse_file(fmt: str | None, content: str | None) -> list[tuple]:
    """``[(row_no, column_name, value, error)]`` of one file; a bad file gives one error row,
    a good file without data rows one row with null row_no."""
    parser = PARSERS.get((fmt or "").lower())
    if parser is None:
        return [(None, None, None, f"unsupported format {fmt!r}")]
    if content is None or content.strip() == "":
        return [(None, None, None, "empty file")]
    try:
        cells = [(r, c, v, None) for r, c, v in parser(content)]
    except (BadFile, csv.Error, json.JSONDecodeError, ET.ParseError, RecursionError) as e:
        return [(None, None, None, f"{type(e).__name__}: {e}")]
    return cells or [(None, None, None, None)]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        ids, rows, names, values, errors = [], [], [], [], []
        for fid, fmt, content in zip(b["file_id"], b["format"], b["content"]):
            for r, c, v, e in parse_file(fmt, content):
                ids.append(fid)
                rows.append(r)
                names.append(c)
                values.append(v)
                errors.append(e)
        yield pd.DataFrame({"file_id": pd.Series(ids, dtype="int64"),
                            "row_no": pd.Series(rows, dtype="Int32"),
                            "column_name": pd.Series(names, dtype="object"),
                            "value": pd.Series(values, dtype="object"),
                            "error": pd.Series(errors, dtype="object")})


def parse_files(files: DataFrame) -> DataFrame:
    """``(file_id, row_no, column_name, value, error)`` for every file of ``(file_id, format, content)``."""
    return files.select("file_id", "format", "content").mapInPandas(_parse_batches, PARSED_SCHEMA)


def cells(parsed: DataFrame) -> DataFrame:
    """The cells of good files."""
    return parsed.filter(F.col("row_no").isNotNull() & F.col("error").isNull()).select(
        "file_id", "row_no", "column_name", "value")


def quarantined(parsed: DataFrame) -> DataFrame:
    """One row per bad file with the reason."""
    return parsed.filter(F.col("error").isNotNull()).select("file_id", F.col("error").alias("reason"))


def file_stats(parsed: DataFrame) -> DataFrame:
    """Per file: whether it parsed and its data rows."""
    return parsed.groupBy("file_id").agg(F.max(F.col("error").isNotNull()).alias("bad"),
                                         F.coalesce(F.max("row_no"), F.lit(0)).cast("long").alias("data_rows"))
