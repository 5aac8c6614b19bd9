"""Which generator made a column: naive Bayes over the patterns of all its cells together, as joins and sums.

A column's score for a generator is the sum of its cells' scores, so the cells' patterns are counted per column first and
only the counts meet the model. Tasks count the patterns of many cells at a time, so that no row is made for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a pattern that a generator never showed counts as.
SMOOTHING = 0.1
#: How many times a mark of the whole value counts against one run of three characters.
MARK_WEIGHT = 4


#: Counts that a task holds before it hands them on.
HELD_COUNTS = 500_000


def _texts(value: Column) -> dict[str, Column]:
    """A trimmed value in small letters, its form, and its marks: length, words, and form with each run of signs as one.

    In the form, capitals are U, small letters L and digits D, which don't occur in the lower-cased value.
    """
    value, form = F.trim(value), F.trim(value)
    for kind, sign in ((r"\p{Lu}", "U"), (r"\p{Ll}", "L"), (r"\p{N}", "D")):
        form = F.regexp_replace(form, kind, sign)
    return {"lower": F.concat(F.lit("^"), F.lower(value), F.lit("$")), "form": F.concat(F.lit("^"), form, F.lit("$")),
            "length": F.concat(F.lit("length "), F.least(F.length(value), F.lit(40))),
            "words": F.concat(F.lit("words "), F.least(F.size(F.split(value, " ")), F.lit(12))),
            "runs": F.concat(F.lit("form "), F.regexp_replace(form, r"(.)\1+", "$1+"))}


def _pairs(keys: np.ndarray, found: np.ndarray, names) -> pd.DataFrame:
    """How often each of ``found`` came with each of ``keys``; ``names`` makes patterns of different ones."""
    places, different = pd.factorize(found)
    pairs, each = pd.factorize(keys * max(len(different), 1) + places)
    return pd.DataFrame({"key": each // max(len(different), 1), "pattern": np.asarray(names(different), object)[each % max(len(different), 1)],
                         "n": np.bincount(pairs, minlength=len(each))})


def _threes(keys: np.ndarray, texts: pd.Series) -> pd.DataFrame:
    """How often each run of three characters stands in the texts of each key."""
    sizes = texts.str.len().to_numpy(np.int64)
    signs = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    first = np.flatnonzero(text[:-2] == text[2:])
    runs = signs[first] << 42 | signs[first + 1] << 21 | signs[first + 2]
    name = lambda runs: [chr(r >> 42) + chr(r >> 21 & 0x1FFFFF) + chr(r & 0x1FFFFF) for r in runs.tolist()]
    return _pairs(keys[text[first]], runs, name)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The patterns of all values in ``batches`` by key: runs of three characters, marks, and one empty pattern for each value."""
    held, size = [], 0
    total = lambda: pd.concat(held).groupby(["key", "pattern"], as_index=False, sort=False)["n"].sum()
    for batch in batches:
        places, keys = pd.factorize(batch["key"])
        found = [_threes(places, batch[c]) for c in ("lower", "form")]
        found += [_pairs(places, batch[c].to_numpy(object), lambda x: x).assign(n=lambda x: x["n"] * MARK_WEIGHT) for c in ("length", "words", "runs")]
        found.append(_pairs(places, np.zeros(len(batch), np.int64), lambda x: [""] * len(x)))
        counts = pd.concat(found)
        held.append(counts.assign(key=np.asarray(keys)[counts["key"]]))
        size += len(counts)
        if size > HELD_COUNTS:
            held = [total()]
            size = len(held[0])
            if size > HELD_COUNTS // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield total()


def _counts(cells: DataFrame, key: str, value: str) -> DataFrame:
    found = cells.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    texts = found.select(F.col(key).alias("key"), *[text.alias(name) for name, text in _texts(F.col(value)).items()])
    counts = texts.mapInPandas(_counted, f"key {texts.schema['key'].dataType.simpleString()}, pattern string, n long")
    return counts.groupBy(F.col("key").alias(key), "pattern").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame, value: str = "value", method: str = "method") -> DataFrame:
    """The model: how often each ``method`` showed each ``pattern`` (``n``), and ``weight``, how much more the pattern speaks
    for the method than one that it never showed. All values share the empty pattern, so every method gets a score."""
    counts = _counts(labelled, method, value).withColumnRenamed(method, "method")
    return counts.select("method", "pattern", F.log(F.col("n") / SMOOTHING + 1).alias("weight"), "n")


def name_methods(model: DataFrame, cells: DataFrame, key: str, value: str = "value") -> DataFrame:
    """``key`` and ``method``: the best generator for each column, ties by name. Columns without a cell have no row."""
    size = model.groupBy("method").agg(F.sum("n").alias("all"))
    own = _counts(cells, key, value)
    total = own.groupBy(key).agg(F.sum("n").alias("total"))
    found = own.join(model.select("method", "pattern", "weight"), "pattern").groupBy(key, "method").agg(
        F.sum(F.col("n") * F.col("weight")).alias("score"))
    score = F.col("score") - F.col("total") * F.log("all")
    scored = found.join(total, key).join(size, "method").withColumn("score", score)
    return scored.groupBy(key).agg(F.min_by("method", F.struct(-F.col("score"), "method")).alias("method"))
