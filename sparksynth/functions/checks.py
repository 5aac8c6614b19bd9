"""Check-digit rules as column expressions: Luhn, EAN-13 and ISO 7064 mod 97-10.

They are unrolled over character positions (no higher-order functions), so
they stay inside whole-stage code generation, both when generating values and
when auditing them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CARD_DIGITS = 19
MOD97_CHUNK = 7
MOD97_MAX_DIGITS = 70


def _digit_at(s: Column, pos: int) -> Column:
    """Digit value at 1-based ``pos`` (negative counts from the right)."""
    return F.ascii(F.substring(s, pos, 1)) - 48


# Luhn value of a doubled digit 0-9 (2d, minus 9 when above 9).
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _luhn_term(d: Column, doubled: bool) -> Column:
    if not doubled:
        return d
    return F.get(F.array(*[F.lit(v) for v in LUHN_DOUBLED]), d)


def luhn_check_digit(body: Column, length: int) -> Column:
    """The Luhn check digit for a body of exactly ``length`` digits, as text."""
    total = None
    for p in range(1, length + 1):
        term = _luhn_term(_digit_at(body, p), (length - p) % 2 == 0)
        total = term if total is None else total + term
    return ((F.lit(10) - total % 10) % 10).cast("string")


def luhn_valid(s: Column) -> Column:
    """True when ``s`` is 12 to 19 digits passing the Luhn check."""
    n = F.length(s)
    total = F.lit(0)
    for k in range(1, MAX_CARD_DIGITS + 1):
        term = F.coalesce(_luhn_term(_digit_at(s, -k), k % 2 == 0), F.lit(0))
        total = total + F.when(n >= k, term).otherwise(0)
    shape = s.rlike("^[0-9]{12,19}$")
    return F.coalesce(shape & (total % 10 == 0), F.lit(False))


def ean_check_digit(body: Column, length: int = 12) -> Column:
    """EAN-13 / ISBN-13 check digit of a 12-digit body (weights 1, 3, 1, ...)."""
    total = None
    for p in range(1, length + 1):
        term = _digit_at(body, p) * (1 if p % 2 == 1 else 3)
        total = term if total is None else total + term
    return ((F.lit(10) - total % 10) % 10).cast("string")


def ean_valid(s: Column) -> Column:
    return F.coalesce(s.rlike("^[0-9]{13}$") & (F.substring(s, 13, 1) == ean_check_digit(s, 12)), F.lit(False))


def letters_to_digits(s: Column) -> Column:
    """Replace each upper-case letter A-Z by its number 10-35."""
    out = s
    for i, ch in enumerate("ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        out = F.replace(out, F.lit(ch), F.lit(str(10 + i)))
    return out


def mod97(numeric: Column) -> Column:
    """Remainder modulo 97 of a decimal digit string of up to 70 digits."""
    r = F.lit(0).cast("long")
    for i in range(MOD97_MAX_DIGITS // MOD97_CHUNK):
        chunk = F.substring(numeric, 1 + MOD97_CHUNK * i, MOD97_CHUNK)
        # An empty chunk has scale 1 and value 0, which leaves the remainder as it is.
        value = F.coalesce(chunk.try_cast("long"), F.lit(0).cast("long"))
        scale = F.pow(F.lit(10), F.length(chunk)).cast("long")
        r = (r * scale + value) % 97
    return r


def iban_valid(s: Column) -> Column:
    """ISO 13616: 15-34 upper-case letters and digits, 2 letters, 2 digits, mod 97 = 1."""
    shape = s.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$")
    rearranged = F.concat(F.substring(s, 5, 64), F.substring(s, 1, 4))
    numeric = letters_to_digits(rearranged)
    ok = shape & (F.length(numeric) <= MOD97_MAX_DIGITS) & (mod97(numeric) == 1)
    return F.coalesce(ok, F.lit(False))
