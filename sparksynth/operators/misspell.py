"""Typing errors whose number is known exactly.

A value is cut into as many stretches as it gets errors, and each stretch gets
one. Either every error leaves a character out, or every error puts in a
character that the value doesn't have, beside or instead of one of its own. So
the errors can't cancel out: no shorter way leads back to the original, since it
must make up for each missing character, or get rid of each foreign one.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = string.ascii_letters
#: Digits, and the letters most like them.
DIGITS = string.digits + "OIlSB"
#: Up to so many misspelt versions of one value are told apart by the foreign characters they use.
VERSIONS = 3


def number_below(n: int | Column, *parts: Column | str | int) -> Column:
    """A number from 0 to ``n - 1`` that depends on ``parts`` only."""
    return F.pmod(F.xxhash64(*[p if isinstance(p, Column) else F.lit(p) for p in parts]), n)


def misspelt(value: Column, errors: Column, version: Column, alphabet: str, shorten: Column, parts: Sequence[Column | str | int]) -> Column:
    """``value`` with exactly ``errors`` typing errors; it must have at least as many characters.

    ``shorten`` says whether characters are left out. If not, versions 0 to 2 of one value put in different characters, and
    so differ; ``alphabet`` needs three characters that the value doesn't have. ``parts`` decide where the errors fall.
    """
    size, draw = F.length(value), lambda n, *more: number_below(n, *parts, *more)
    foreign = F.filter(F.split(F.lit(alphabet), ""), lambda c: (c != "") & ~F.contains(value, c))
    border = lambda i: F.floor(size * i / errors).cast("int")

    def stretch(i: Column) -> Column:
        begin, end = border(i), border(i + 1)
        place = (begin + draw(end - begin, i, "place")).cast("int")
        usable = F.floor((F.size(foreign) - version - 1) / VERSIONS) + 1
        letter = F.get(foreign, (version + VERSIONS * draw(usable, i, "letter")).cast("int"))
        # An inserted character leaves the one at its place where it is.
        stays = ~shorten & (draw(2, i, "kind") == 0)
        return F.concat(F.substring(value, begin + 1, place - begin), F.when(shorten, "").otherwise(letter),
                        F.substring(value, F.when(stays, place + 1).otherwise(place + 2), end - F.when(stays, place).otherwise(place + 1)))

    return F.when(errors > 0, F.array_join(F.transform(F.sequence(F.lit(0), errors - 1), stretch), "")).otherwise(value)


def spread(errors: Column, columns: Sequence[str], parts: Sequence[Column | str | int]) -> tuple[Column, Callable[[int], Column]]:
    """The places in ``columns`` where each of the errors falls, and how many fall into the column at one place."""
    places = F.transform(F.sequence(F.lit(1), errors), lambda i: number_below(len(columns), *parts, i, "column"))
    return F.when(errors > 0, places).otherwise(F.array().cast("array<bigint>")), lambda c: F.size(F.filter("places", lambda p: p == c))
