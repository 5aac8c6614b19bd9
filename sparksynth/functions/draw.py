"""Reproducible random draws as plain Spark column expressions.

Every generated cell is a pure function of ``(seed, column name, key)``. A draw
mixes a non-negative long key with two 32-bit words taken from
``sha256("{seed}:{column}:{tag}")`` and maps the mixed value onto ``[0, n)``::

    M       = 2^32 - 1
    r(x)    = ((x XOR (x >> 16)) * 73244475) AND M
    draw(n) = (r(r(r((key AND M) XOR k1) XOR k2 XOR (key >>> 32))) * n) >> 32

``rand(seed)`` cannot be used because its values depend on the partitioning.
Every intermediate value fits in 63 bits, so the expression is safe with ANSI
arithmetic, stays inside whole-stage code generation and can be repeated in
SQL by other engines (``xor`` and shifts are enough).

``tag`` names one use of randomness inside a column (for example the given name
and the family name of a person), so parts of one cell are independent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK32 = 0xFFFFFFFF
MIX_MULTIPLIER = 73244475
NULL_TAG = "null"


def tag_words(seed: int, column: str, tag: str) -> tuple[int, int]:
    """The two 32-bit key words of one (seed, column, tag) triple."""
    digest = hashlib.sha256(f"{seed}:{column}:{tag}".encode("utf-8")).digest()
    return int.from_bytes(digest[0:4], "big"), int.from_bytes(digest[4:8], "big")


def tag_words_expr(seed: Column, column: Column, tag: Column) -> tuple[Column, Column]:
    """Spark form of :func:`tag_words`, for column names known only at run time."""
    h = F.sha2(F.concat_ws(":", seed.cast("string"), column, tag), 256)
    k1 = F.conv(F.substring(h, 1, 8), 16, 10).cast("long")
    k2 = F.conv(F.substring(h, 9, 8), 16, 10).cast("long")
    return k1, k2


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _mix(x: Column) -> Column:
    return (x.bitwiseXOR(F.shiftright(x, 16)) * F.lit(MIX_MULTIPLIER)).bitwiseAND(F.lit(MASK32))


def draw_expr(key: Column, k1: Column, k2: Column, n: int | Column, inside: bool = False) -> Column:
    """Uniform long in ``[0, n)`` for a non-negative long ``key``; needs 1 <= n < 2^31.

    ``inside`` says that the draw stands in a function over an array. Spark doesn't share repeated parts there, so each
    step is computed once explicitly; the value is the same.
    """
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    mix = (lambda x: once(x, _mix)) if inside else _mix
    x = mix(key.bitwiseAND(F.lit(MASK32)).bitwiseXOR(k1))
    x = mix(x.bitwiseXOR(k2).bitwiseXOR(F.shiftrightunsigned(key, 32)))
    x = mix(x)
    return F.shiftright(x * n_col.cast("long"), 32)


def mixed_sql(key: str, k1: str | int, k2: str | int) -> str:
    """SQL of the mixed 32-bit number behind a draw, short enough to stand in functions over arrays."""
    return (f"aggregate(array({k1}, {k2} ^ shiftrightunsigned({key}, 32), 0L), {key} & {MASK32}L, "
            f"(x, y) -> ((x ^ y ^ shiftright(x ^ y, 16)) * {MIX_MULTIPLIER}L) & {MASK32}L)")


def flat_mixed_sql(key: str, k1: int, k2: int) -> str:
    """The same number as :func:`mixed_sql` without a function over an array: longer, but compiled with the stage around it."""
    mix = lambda x: f"((({x} ^ shiftright({x}, 16)) * {MIX_MULTIPLIER}L) & {MASK32}L)"
    return mix(mix(f"({mix(f'(({key} & {MASK32}L) ^ {k1}L)')} ^ {k2}L ^ shiftrightunsigned({key}, 32))"))


def draw_python(key: int, k1: int, k2: int, n: int) -> int:
    """Plain-Python twin of :func:`draw_expr`, used to check the Spark form."""

    def mix(x: int) -> int:
        return ((x ^ (x >> 16)) * MIX_MULTIPLIER) & MASK32

    x = mix((key & MASK32) ^ k1)
    x = mix(x ^ k2 ^ (key >> 32))
    return (mix(x) * n) >> 32


class KeySource:
    """Supplies the two key words of a tag, as columns."""

    def words(self, tag: str) -> tuple[Column, Column]:
        raise NotImplementedError


class LiteralKeys(KeySource):
    """Key words computed on the driver: the column name is known when planning."""

    def __init__(self, seed: int, column: str):
        self.seed = int(seed)
        self.column = column

    def words(self, tag: str) -> tuple[Column, Column]:
        k1, k2 = tag_words(self.seed, self.column, tag)
        return F.lit(k1).cast("long"), F.lit(k2).cast("long")


def subkey(key: Column, i: Column | int, bits: int = 10) -> Column:
    """Key of the ``i``-th item inside one cell (for variable-length text).

    Keys below 2^53 give distinct sub-keys for ``i < 2^bits``.
    """
    i_col = i if isinstance(i, Column) else F.lit(i)
    return F.shiftleft(key, bits).bitwiseOR(i_col.cast("long"))


def literal_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])
