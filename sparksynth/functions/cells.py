"""Cell transforms applied after a generator: line-break flattening and nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksynth.functions.draw import NULL_TAG, KeySource, draw_expr

NULL_RESOLUTION = 10**9


def flatten_newlines(c: Column) -> Column:
    """Make a cell single-line: LF becomes a space and CR is removed (CR LF -> one space)."""
    # Plain replacements leave text without line breaks as it is; translate() looks up every character.
    return F.replace(F.replace(c, F.lit("\n"), F.lit(" ")), F.lit("\r"))


def flattened_sql(cell: str) -> str:
    """SQL of :func:`flatten_newlines`."""
    return f"replace(replace({cell}, '\\n', ' '), '\\r')"


def null_threshold(percent: float | None) -> int:
    """Draws below this number null a cell."""
    if percent is None:
        return 0
    p = float(percent)
    if not 0.0 <= p <= 100.0:
        raise ValueError(f"null percentage {percent!r} is outside [0, 100]")
    return round(p * NULL_RESOLUTION / 100)


def inject_nulls(c: Column, key: Column, keys: KeySource, percent: float | Column | None) -> Column:
    """Null a cell when its own draw falls under ``percent``.

    Each cell is decided independently from ``(seed, column, key)`` with a draw
    of its own, so the rate is approximate, raising the percentage only adds
    nulls, and the surviving values never change.
    """
    k1, k2 = keys.words(NULL_TAG)
    d = draw_expr(key, k1, k2, NULL_RESOLUTION)
    if isinstance(percent, Column):
        threshold = F.coalesce(F.bround(percent.cast("double") * (NULL_RESOLUTION // 100), 0), F.lit(0.0))
        return F.when(d >= threshold, c)
    t = null_threshold(percent)
    if t == 0:
        return c
    return F.when(d >= F.lit(t), c)

