"""Secrets in texts: an Aho-Corasick scan for key words, patterns matched only where one was found, check sums last."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
#: Hexadecimal runs have no key word. A match is a whole run, so shorter ones needn't be looked at.
HEX = re.compile("[0-9a-f]{16,}")
LEAST_VALUE, LEAST_ACCESS = 12, 18

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def base62_crc(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of those after the prefix, in base 62."""
    body, check = token.partition("_")[2][:-6], token[-6:]
    value = 0
    for c in check:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


def hex_crc(token: str) -> bool:
    """Whether the eight hexadecimal digits after the last underscore are the CRC-32 of what stands before it."""
    body, _, check = token.rpartition("_")
    return int(check, 16) == zlib.crc32(body.encode())


def base58_check(key: str) -> bool:
    """Whether the last four of the key's 82 bytes are the start of a double SHA-256 of the others."""
    value = 0
    for c in key:
        value = value * 58 + BASE58.index(c)
    if value >> 8 * 82:
        return False
    data = value.to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


#: Kinds whose tokens carry a check sum: (key words, pattern, check).
CHECKED = {
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), base62_crc),
    "npm": (("npm_",), re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), base62_crc),
    "grafana": (("glsa_",), re.compile(r"glsa_[A-Za-z0-9]{32}_[0-9a-fA-F]{8}(?![A-Za-z0-9])"), hex_crc),
    "wallet": (("xprv",), re.compile(rf"xprv[{BASE58}]{{107}}(?![A-Za-z0-9])"), base58_check),
}
#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", *CHECKED)


@cache
def _keywords() -> ahocorasick.Automaton:
    words = {w: "assign" for w in ("password", "passwd", "secret", "token", "apikey", "api_key")} | {"akia": "access"}
    words |= {w.lower(): kind for kind, (starts, _, _) in CHECKED.items() for w in starts}
    found = ahocorasick.Automaton()
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """The secrets of a whole text as (kind, start, end, start of the secret value), in code points, in order of start.

    Matches of one kind don't overlap, and too short ones are left out. A null text has none.
    """
    text = text or ""
    # A-Z only, which keeps every position.
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    starts: dict[str, list[int]] = {}
    for end, (kind, length) in _keywords().iter(lower):
        starts.setdefault(kind, []).append(end - length + 1)
    found = [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    for kind, at in starts.items():
        pattern = {"assign": ASSIGN, "access": ACCESS}.get(kind) or CHECKED[kind][1]
        over = 0
        for start in sorted(at):
            if start < over or not (m := pattern.match(text, start)):
                continue
            over = m.end()
            if kind == "assign":
                good, value = len(m[2]) >= LEAST_VALUE, m.start(2)
            elif kind == "access":
                good, value = len(m[0]) >= LEAST_ACCESS, start
            else:
                good, value = CHECKED[kind][2](m[0]), start
            if good:
                found.append((kind, start, over, value))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets(text: Column) -> Column:
    """An array of structs (kind, start, end, value) of the secrets in each text; see ``find_secrets``. Never null."""
    kind = "array<struct<kind:string, start:int, end:int, value:int>>"
    return F.pandas_udf(lambda texts: pd.Series([find_secrets(t) for t in texts], dtype=object), kind)(text)


def mask(text: str | None, by: str = "[secret]") -> str | None:
    """``text`` with the value of every secret replaced; other text stays as it is."""
    out, at = [], 0
    for _, start, end, value in sorted(find_secrets(text), key=lambda s: s[3]):
        if end > at:
            if value >= at:
                out += [text[at:value], by]
            at = end
    return text if not at else "".join(out) + text[at:]


def masked(text: Column, by: str = "[secret]") -> Column:
    """Each text with its secrets' values replaced; null stays null."""
    return F.pandas_udf(lambda texts: pd.Series([mask(t, by) for t in texts], dtype=object), "string")(text)
