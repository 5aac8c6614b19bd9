"""Plans that turn one spec into a DataFrame.

``generate`` sizes a ``spark.range`` and projects one column expression per
spec column: no Python worker runs, there is no shuffle, and each value
depends only on ``(seed, column name, row key)``, so the result is the same
for any partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.functions import vocab
from sparksynth.functions.cells import NULL_RESOLUTION, flattened_sql, null_threshold
from sparksynth.functions.draw import NULL_TAG, flat_mixed_sql, mixed_sql, tag_words
from sparksynth.functions.providers import ColumnGen, build, once
from sparksynth.plans.spec import ColumnSpec, Spec, generator_params, legacy_row_cap, parse_spec

ROWS_PER_PARTITION = 1_000_000


def cell_sql(g: ColumnGen, col: ColumnSpec, compat: bool = False) -> str:
    """SQL of one generated, flattened and null-injected cell.

    With ``compat`` the parameters and null percentage are ignored, as the
    original single-file service did.
    """
    value = flattened_sql(build(col.method, g, {} if compat else generator_params(col.method, col.params)))
    threshold = 0 if compat else null_threshold(col.null_percent)
    return f"IF({g.draw(NULL_TAG, NULL_RESOLUTION)} >= {threshold}, {value}, NULL)" if threshold else value


def value_sql(method: str, column: str, key: str, locale: str | None = None, seed: int = 42) -> str:
    """SQL of one generated value for any ``key``, itself SQL of a non-negative long; it may stand in a function over an array."""
    g = ColumnGen(vocab.pack(locale), "key", "draws", seed, column)
    value = cell_sql(g, ColumnSpec(column, method))
    draws = f"array({', '.join(mixed_sql('key', *g.words(tag)) for tag in g.tags)})"
    return once(key, "key", once(draws, "draws", value) if g.tags else value)


def with_cells(df: DataFrame, columns: Sequence[tuple[str, ColumnSpec]], locale: str, seed: int, compat: bool = False) -> DataFrame:
    """``df`` with a generated column for each of ``columns``: the name of a key column, and the column's spec.

    The random numbers of a cell are computed by a projection of their own, each once however often the value uses it.
    """
    draws, values = [], []
    for i, (key, col) in enumerate(columns):
        key = f"bigint(`{key}`)"
        g = ColumnGen(vocab.pack(locale), key, f"_draws_{i}", seed, col.name)
        values.append(F.expr(cell_sql(g, col, compat)).alias(col.name))
        numbers = ", ".join(flat_mixed_sql(key, *tag_words(seed, col.name, tag)) for tag in g.tags)
        draws.append(F.expr(f"array({numbers})").alias(f"_draws_{i}"))
    return df.select("*", *draws).select(*[F.col(f"`{c}`") for c in df.columns], *values)


def as_columns(columns: Iterable) -> list[ColumnSpec]:
    """Accept ColumnSpec objects, ``(name, method)`` pairs or spec-style dicts."""
    out = []
    for c in columns:
        if isinstance(c, ColumnSpec):
            out.append(c)
        elif isinstance(c, dict):
            out.append(ColumnSpec(c["column_name"], c["faker_method"], float(c.get("null_percent") or 0),
                                  dict(c.get("params") or {})))
        else:
            name, method = c[0], c[1]
            params = dict(c[2]) if len(c) > 2 and c[2] else {}
            out.append(ColumnSpec(name, method, 0.0, params))
    return out


def with_generated(df: DataFrame, key: str, columns: Sequence, locale: str | None = None,
                   seed: int = 42) -> DataFrame:
    """Add generated columns to a keyed table, one value per key and column.

    ``key`` must be a non-null, non-negative integer column; values depend only
    on seed, locale, column name and key, never on partitioning or on the other
    columns.
    """
    code = vocab.pack(locale).code
    return with_cells(df, [(key, c) for c in as_columns(columns)], code, seed)


def row_count(spec: Spec, compat: bool = False, max_cells: int | None = None) -> int:
    """Rows to generate: the spec's count, or the legacy cell budget's when asked."""
    if compat:
        return legacy_row_cap(len(spec.columns), spec.num_rows)
    if max_cells is not None:
        return legacy_row_cap(len(spec.columns), spec.num_rows, max_cells)
    return spec.num_rows


def generate(spark: SparkSession, spec, seed: int | None = None, compat: bool = False,
             max_cells: int | None = None, num_partitions: int | None = None,
             keep_key: bool = False) -> DataFrame:
    """The table of a spec (JSON text, dict or :class:`Spec`): ``spark.range`` + one projection.

    Partitions hold at most ``ROWS_PER_PARTITION`` rows unless ``num_partitions``
    is given. ``keep_key`` keeps the row key ``id`` as the first column.
    """
    s = spec if isinstance(spec, Spec) else parse_spec(spec, seed=seed)
    if seed is not None and s.seed != seed:
        s = Spec(s.num_rows, s.columns, s.locale, s.output_format, seed)
    n = row_count(s, compat, max_cells)
    if n <= 0:
        raise ValueError("the spec asks for no rows")
    parts = num_partitions or max(1, math.ceil(n / ROWS_PER_PARTITION))
    # A spec may have a column named id.
    rows = with_cells(spark.range(0, n, 1, parts).withColumnRenamed("id", "_id"), [("_id", c) for c in s.columns], s.locale, s.seed, compat)
    return rows.withColumnRenamed("_id", "id") if keep_key else rows.drop("_id")
