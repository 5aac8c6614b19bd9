"""Value generators: one builder per generator method.

A builder takes a :class:`Gen` (a locale pack, and names for the row's key and
draws) plus keyword parameters, and returns the SQL text of a string
expression. Text is quick to build and serves every way of generating:

* columns of one table, planned one by one (:mod:`sparksynth.plans.generate`), and
* rows that each name their own generator, in DataFrames and in plain SQL
  (:mod:`sparksynth.functions.by_method`).

Shapes follow the usual conventions of fake-data libraries; values are
reproducible and never contain CR or LF except the line break inside
``address``, which the cell transform flattens.
"""

from __future__ import annotations

import datetime as dt
import itertools
import re
from collections.abc import Callable, Sequence

from sparksynth.functions import vocab as V
from sparksynth.functions.draw import mixed_sql, tag_words

EPOCH = dt.date(1970, 1, 1)
DEFAULT_END = dt.date(2025, 1, 1)
DEFAULT_DATE_PATTERN = "yyyy-MM-dd"
SECONDS_TO_DEFAULT_END = (DEFAULT_END - EPOCH).days * 86400
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_sql(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def once(value: str, name: str, use: str) -> str:
    """``use``, in which ``name`` stands for ``value``, computed a single time however often ``use`` mentions it."""
    return f"transform(array({value}), {name} -> {use})[0]"


def concat(*parts: str) -> str:
    return parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"


def padded(number: str, width: int) -> str:
    return f"lpad(string({number}), {width}, '0')"


class Gen:
    """What a builder writes its SQL with.

    ``draws`` names an array with one mixed 32-bit number for each of ``tags``, the uses of randomness that builders
    asked for so far, and ``words`` an array with the key words behind each. A draw with a ``key`` of its own belongs to one
    item of a variable-length text.
    """

    def __init__(self, pack: V.LocalePack, key: str = "key", draws: str = "draws", words: str = "words"):
        self.pack, self.key, self.draws, self._words = pack, key, draws, words
        self.tags: list[str] = []

    def _place(self, tag: str) -> int:
        if tag not in self.tags:
            self.tags.append(tag)
        return self.tags.index(tag)

    def words(self, tag: str) -> tuple[str, str]:
        """The two key words of a tag."""
        place = self._place(tag)
        return f"{self._words}[{place}].a", f"{self._words}[{place}].b"

    def draw(self, tag: str, n: int | str, key: str | None = None) -> str:
        """Uniform long in ``[0, n)``."""
        mixed = f"{self.draws}[{self._place(tag)}]" if key is None else mixed_sql(key, *self.words(tag))
        return f"shiftright({mixed} * {n}, 32)"

    def pick(self, tag: str, values: Sequence[str], key: str | None = None) -> str:
        if len(values) == 1:
            return text_sql(values[0])
        return f"split({text_sql('|'.join(values))}, '[|]')[{self.draw(tag, len(values), key)}]"

    def number(self, tag: str, lo: int, hi: int, key: str | None = None) -> str:
        """Uniform integer in ``[lo, hi]``."""
        return f"({self.draw(tag, hi - lo + 1, key)} + {lo})"

    def digits(self, tag: str, width: int) -> str:
        """``width`` zero-padded decimal digits."""
        return concat(*[padded(self.draw(f"{tag}.{i}", 10 ** min(9, width - at)), min(9, width - at))
                        for i, at in enumerate(range(0, width, 9))])

    def hex_digits(self, tag: str, width: int) -> str:
        """``width`` lower-case hex digits (width <= 7)."""
        return f"lpad(lower(hex({self.draw(tag, 16 ** width)})), {width}, '0')"

    def template(self, tag: str, layout: str) -> str:
        """Fill a layout: each run of '#' becomes digits, each '?' an upper-case letter."""
        parts, filled = [], 0
        for part in re.findall(r"#+|[?]|[^#?]+", layout):
            if part[0] not in "#?":
                parts.append(text_sql(part))
                continue
            name, filled = f"{tag}.{filled}", filled + 1
            parts.append(self.digits(name, len(part)) if part[0] == "#" else f"substr('{LETTERS}', int({self.draw(name, 26)}) + 1, 1)")
        return concat(*parts)

    def choose(self, tag: str, options: Sequence[str], weights: Sequence[int] | None = None) -> str:
        """One of several alternatives, picked by a draw (optionally weighted)."""
        if len(options) == 1:
            return options[0]
        weights = weights or [1] * len(options)
        draw, bounds = self.draw(tag, sum(weights)), itertools.accumulate(weights)
        cases = " ".join(f"WHEN {draw} < {bound} THEN {option}" for bound, option in zip(bounds, options[:-1]))
        return f"CASE {cases} ELSE {options[-1]} END"

    def syllables(self, tag: str, heads: Sequence[str], tails: Sequence[str], key: str | None = None) -> str:
        return concat(self.pick(f"{tag}.h", heads, key), self.pick(f"{tag}.t", tails, key))


class ColumnGen(Gen):
    """For one column whose name and seed are known when planning, so that its key words are literals."""

    def __init__(self, pack: V.LocalePack, key: str, draws: str, seed: int, column: str):
        super().__init__(pack, key, draws)
        self.seed, self.column = seed, column

    def words(self, tag: str) -> tuple[str, str]:
        self._place(tag)
        a, b = tag_words(self.seed, self.column, tag)
        return f"{a}L", f"{b}L"


#: Letters that become others in addresses of the internet.
ASCII_LETTERS = str.maketrans(dict(zip("àáâãäåçèéêëìíîïñòóôõöùúûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy")) | {"ß": "ss", "æ": "ae", "œ": "oe"})


def ascii_fold(values: Sequence[str]) -> tuple[str, ...]:
    """Parts of names as lower-case ASCII letters and digits only (accents folded, other characters dropped)."""
    return tuple(re.sub("[^a-z0-9]", "", v.lower().translate(ASCII_LETTERS)) for v in values)


# ---------------------------------------------------------------- names

def given_name(g: Gen, tag: str = "given") -> str:
    return g.syllables(tag, g.pack.given_heads, g.pack.given_tails)


def family_name(g: Gen, tag: str = "family") -> str:
    return g.syllables(tag, g.pack.family_heads, g.pack.family_tails)


def name(g: Gen) -> str:
    """Given and family name; one in ten has a prefix, and one in ten a suffix."""
    layout = g.draw("layout", 10)
    return (f"concat_ws(' ', IF({layout} = 8, {g.pick('prefix', g.pack.prefixes)}, NULL), {given_name(g)}, {family_name(g)}, "
            f"IF({layout} = 9, {g.pick('suffix', g.pack.suffixes)}, NULL))")


def first_name(g: Gen) -> str:
    return given_name(g)


def last_name(g: Gen) -> str:
    return family_name(g)


def prefix(g: Gen) -> str:
    return g.pick("prefix", g.pack.prefixes)


def suffix(g: Gen) -> str:
    return g.pick("suffix", g.pack.suffixes)


# ---------------------------------------------------------------- addresses

def building_number(g: Gen, tag: str = "bn") -> str:
    widths = (3, 4, 5) if g.pack.address_style == "us" else (1, 2, 3)
    return g.choose(f"{tag}.w", [f"string({g.number(f'{tag}.{w}', 10 ** (w - 1), 10 ** w - 1)})" for w in widths])


def street_name(g: Gen, tag: str = "street") -> str:
    base = g.syllables(f"{tag}.n", g.pack.street_heads, g.pack.street_tails)
    kind = g.pick(f"{tag}.s", g.pack.street_suffixes)
    if g.pack.address_style == "us":
        return concat(base, "' '", kind)
    return concat(base, kind) if g.pack.address_style == "de" else concat(kind, "' '", base)


def street_address(g: Gen, tag: str = "sa") -> str:
    number, street = building_number(g, f"{tag}.bn"), street_name(g, f"{tag}.st")
    if g.pack.address_style == "us":
        flat, suite = g.number(f"{tag}.apt", 100, 999), g.number(f"{tag}.suite", 100, 999)
        return concat(number, "' '", street, g.choose(f"{tag}.sec", [
            concat("' Apt. '", flat), concat("' Suite '", suite), "''"], weights=[1, 1, 8]))
    if g.pack.address_style == "de":
        return concat(street, "' '", number)
    return concat(number, "', '", street) if g.pack.address_style == "fr" else concat(street, "', '", number)


def city(g: Gen, tag: str = "city") -> str:
    return g.syllables(tag, g.pack.city_heads, g.pack.city_tails)


def state(g: Gen) -> str:
    return g.pick("state", [s for s, _ in g.pack.states])


def state_abbr(g: Gen, tag: str = "state_abbr") -> str:
    return g.pick(tag, [a for _, a in g.pack.states])


def postcode(g: Gen, tag: str = "postcode") -> str:
    return g.digits(tag, 5)


def country(g: Gen) -> str:
    return g.pick("country", [c for c, _ in V.COUNTRIES])


def country_code(g: Gen) -> str:
    return g.pick("country_code", [c for _, c in V.COUNTRIES])


def address(g: Gen) -> str:
    street, town, code = street_address(g), city(g), postcode(g)
    if g.pack.address_style == "us":
        return concat(street, text_sql("\n"), town, "', '", state_abbr(g), "' '", code)
    return concat(street, text_sql("\n"), code, "' '", town)


def phone_number(g: Gen) -> str:
    return g.choose("fmt", [g.template(f"f{i}", f) for i, f in enumerate(g.pack.phone_formats)])


# ---------------------------------------------------------------- companies

def company(g: Gen) -> str:
    first, second, third = (family_name(g, tag) for tag in ("c1", "c2", "c3"))
    return concat(first, g.choose("layout", [
        concat("' '", g.pick("sfx", g.pack.company_suffixes)), concat("'-'", second),
        concat("', '", second, text_sql(f" {g.pack.and_word} "), third)], weights=[2, 1, 1]))


def company_suffix(g: Gen) -> str:
    return g.pick("sfx", g.pack.company_suffixes)


def catch_phrase(g: Gen) -> str:
    return concat(g.pick("promise", V.PROMISES), "' '", g.pick("of", V.PROMISED), "' '", g.pick("to", V.PROMISED_TO))


def job(g: Gen) -> str:
    return concat(g.pick("head", g.pack.job_heads), text_sql(g.pack.job_joiner), g.pick("tail", g.pack.job_tails))


# ---------------------------------------------------------------- internet

def _host_word(g: Gen, tag: str) -> str:
    """A family name in lower-case ASCII."""
    return g.syllables(tag, ascii_fold(g.pack.family_heads), ascii_fold(g.pack.family_tails))


def user_name(g: Gen, tag: str = "user") -> str:
    layout, number = g.draw(f"{tag}.layout", 6), g.number(f"{tag}.n", 1, 99)
    first = g.syllables(f"{tag}.g", ascii_fold(g.pack.given_heads), ascii_fold(g.pack.given_tails))
    return once(f"named_struct('first', {first}, 'last', {_host_word(g, f'{tag}.f')})", "u",
                f"CASE {layout} WHEN 0 THEN concat(u.first, '.', u.last) WHEN 1 THEN concat(u.first, u.last) "
                f"WHEN 2 THEN concat(left(u.first, 1), u.last) WHEN 3 THEN concat(u.last, {number}) "
                "WHEN 4 THEN concat(u.first, '_', u.last) ELSE concat(u.last, '.', u.first) END")


def domain_name(g: Gen, tag: str = "host") -> str:
    more = concat("'-'", _host_word(g, f"{tag}.b"))
    return concat(_host_word(g, f"{tag}.a"), g.choose(f"{tag}.layout", ["''", more], weights=[3, 1]), "'.'",
                  g.pick(f"{tag}.zone", V.HOST_ZONES))


def email(g: Gen) -> str:
    domain = g.choose("dom", [g.pick("free", g.pack.email_domains), domain_name(g)], weights=[3, 1])
    return concat(user_name(g), "'@'", domain)


def url(g: Gen, tag: str = "url") -> str:
    return concat(g.pick(f"{tag}.scheme", V.URL_SCHEMES), "'://'", g.choose(f"{tag}.www", ["'www.'", "''"]),
                  domain_name(g, f"{tag}.host"), "'/'")


def uri(g: Gen) -> str:
    """A page of one section and one title, both words of the locale."""
    heads, tails = ascii_fold(g.pack.word_heads), ascii_fold(g.pack.word_tails)
    section, title = (g.syllables("w", heads, tails, subkey_sql(g.key, i, 5)) for i in (0, 1))
    return concat(url(g), section, "'/'", title, "'.html'")


def ipv4(g: Gen) -> str:
    return f"concat_ws('.', {', '.join(f'string({g.draw(f"o{i}", 256)})' for i in range(4))})"


def ipv6(g: Gen) -> str:
    return f"lower(concat_ws(':', {', '.join(f'hex({g.draw(f"h{i}", 65536)})' for i in range(8))}))"


def mac_address(g: Gen) -> str:
    return f"concat_ws(':', {', '.join(g.hex_digits(f'b{i}', 2) for i in range(6))})"


def user_agent(g: Gen) -> str:
    platform = g.pick("platform", V.UA_PLATFORMS)
    major, build_, patch, minor = (g.number(tag, lo, hi) for tag, lo, hi in (
        ("major", 60, 130), ("build", 1000, 6999), ("patch", 10, 250), ("minor", 5, 17)))
    webkit, fox = "') AppleWebKit/537.36 (KHTML, like Gecko) Chrome/'", "'.0) Gecko/20100101 Firefox/'"
    return g.choose("browser", [
        concat("'Mozilla/5.0 ('", platform, webkit, major, "'.0.'", build_, "'.'", patch, "' Safari/537.36'"),
        concat("'Mozilla/5.0 ('", platform, "'; rv:'", major, fox, major, "'.0'"),
        concat("'Mozilla/5.0 ('", platform, "') AppleWebKit/605.1.15 (KHTML, like Gecko) Version/'", minor, "'.0 Safari/605.1.15'"),
        concat("'Opera/9.80 ('", platform, "') Presto/2.12.'", patch, "' Version/'", minor, "'.00'"),
    ])


# ---------------------------------------------------------------- dates and times

def _hms(seconds: str) -> str:
    return concat(padded(f"{seconds} div 3600", 2), "':'", padded(f"{seconds} % 3600 div 60", 2), "':'", padded(f"{seconds} % 60", 2))


def _day(value) -> str:
    """A date, or the SQL of one."""
    return value if isinstance(value, str) else f"DATE'{value:%Y-%m-%d}'"


def date(g: Gen, pattern: str | None = None, end_datetime=None, start_date=None, pattern_sql: str | None = None) -> str:
    """A date from ``start_date`` (1970-01-01) to ``end_datetime`` (2025-01-01), both inclusive; each a date, or its SQL.

    ``pattern_sql`` is the SQL of a pattern known at run time only; where it is null the default holds.
    """
    start, end = start_date or EPOCH, end_datetime or DEFAULT_END
    if isinstance(start, dt.date) and isinstance(end, dt.date):
        n = (end - start).days + 1
        if n < 1:
            raise ValueError(f"end_datetime {end} is before start_date {start}")
    else:
        n = f"greatest(datediff({_day(end)}, {_day(start)}) + 1, 1)"
    day = f"date_add({_day(start)}, int({g.draw('day', n)}))"
    if pattern_sql:
        return f"coalesce(date_format({day}, {pattern_sql}), string({day}))"
    return f"string({day})" if pattern in (None, DEFAULT_DATE_PATTERN) else f"date_format({day}, {text_sql(pattern)})"


def time(g: Gen) -> str:
    return _hms(g.draw("sec", 86400))


def iso8601(g: Gen) -> str:
    s = g.draw("instant", SECONDS_TO_DEFAULT_END + 1)
    return concat(f"string(date_add({_day(EPOCH)}, int({s} div 86400)))", "'T'", _hms(f"({s} % 86400)"))


def year(g: Gen) -> str:
    return f"string(year(date_add({_day(EPOCH)}, int({g.draw('day', (DEFAULT_END - EPOCH).days + 1)}))))"


def month(g: Gen) -> str:
    return padded(g.number("month", 1, 12), 2)


def month_name(g: Gen) -> str:
    return g.pick("month", g.pack.month_names)


def day_of_month(g: Gen) -> str:
    return padded(g.number("dom", 1, 31), 2)


def day_of_week(g: Gen) -> str:
    return g.pick("dow", g.pack.day_names)


def timezone(g: Gen) -> str:
    return g.pick("tz", V.TIMEZONES)


# ---------------------------------------------------------------- prose

MAX_SENTENCE_WORDS = 12
MAX_PARAGRAPH_SENTENCES = 6
TEXT_SENTENCES = 8


def subkey_sql(key: str, i: int | str, bits: int) -> str:
    """Key of the ``i``-th item inside one cell; keys below 2^53 give distinct ones for ``i < 2^bits``."""
    return f"(shiftleft({key}, {bits}) | {i})"


def _word(g: Gen, key: str | None = None) -> str:
    return concat(g.pick("w.h", g.pack.word_heads, key), g.pick("w.t", g.pack.word_tails, key))


def word(g: Gen) -> str:
    return _word(g)


def _sentence(g: Gen, key: str) -> str:
    keys = f"transform(sequence(0L, {g.number('s.n', 3, MAX_SENTENCE_WORDS, key)} - 1), i -> {subkey_sql(key, 'i', 5)})"
    return once(f"array_join(transform({keys}, k -> {_word(g, 'k')}), ' ')", "s", "concat(upper(left(s, 1)), substr(s, 2), '.')")


def sentence(g: Gen) -> str:
    return _sentence(g, g.key)


def _sentences(g: Gen, tag: str, lo: int, hi: int) -> str:
    keys = f"transform(sequence(0L, {g.number(tag, lo, hi)} - 1), j -> {subkey_sql(g.key, 'j', 4)})"
    return f"transform({keys}, m -> {_sentence(g, 'm')})"


def paragraph(g: Gen) -> str:
    return f"array_join({_sentences(g, 'p.n', 3, MAX_PARAGRAPH_SENTENCES)}, ' ')"


def text(g: Gen, max_nb_chars: int | str | None = None) -> str:
    """Whole sentences up to ``max_nb_chars`` (200) characters; a number, or its SQL."""
    limit = 200 if max_nb_chars is None else max_nb_chars if isinstance(max_nb_chars, str) else int(max_nb_chars)
    whole = (f"aggregate(parts, '', (t, s) -> CASE WHEN t = '' AND length(s) <= {limit} THEN s "
             f"WHEN t <> '' AND length(t) + 1 + length(s) <= {limit} THEN concat(t, ' ', s) ELSE t END)")
    cut = f"concat(rtrim(left(parts[0], greatest({limit} - 1, 1))), '.')"
    return once(_sentences(g, "t.n", 1, TEXT_SENTENCES), "parts", f"coalesce(nullif({whole}, ''), {cut})")


# ---------------------------------------------------------------- finance

def credit_card_number(g: Gen) -> str:
    bodies = [concat(f"'{issuer}'", g.digits(f"{name_}.{issuer}.d", length - len(issuer) - 1))
              for name_, issuers, length in V.CARD_LAYOUTS for issuer in issuers]
    right = "array_position(transform(sequence(0, 9), d -> luhn_check(concat(body, d))), true) - 1"
    return once(g.choose("layout", bodies), "body", f"concat(body, {right})")


def credit_card_expire(g: Gen) -> str:
    return concat(padded(g.number("mm", 1, 12), 2), "'/'", padded(g.number("yy", 25, 34), 2))


def iban(g: Gen) -> str:
    """An account number whose two check digits leave a remainder of 1 when the whole, with letters as 10 to 35, is divided by 97."""
    land = g.pack.iban_country
    digits = "array_join(transform(split(account, ''), c -> IF(c > '9', string(ascii(c) - 55), c)), '')"
    rest = f"concat({digits}, '{''.join(str(ord(c) - 55) for c in land)}00')"
    return once(g.template("bban", V.IBAN_LAYOUTS[land]), "account",
                concat(f"'{land}'", padded(f"98 - CAST({rest} AS DECIMAL(38, 0)) % 97", 2), "account"))


def currency_code(g: Gen) -> str:
    return g.pick("cur", V.CURRENCY_CODES)


# ---------------------------------------------------------------- identifiers

def _hash_input(g: Gen, tag: str) -> str:
    return f"concat_ws(':', {', '.join(f'string({x})' for x in (*g.words(tag), g.key))})"


def uuid4(g: Gen) -> str:
    a, b, c, d, e, f = (g.hex_digits(f"g{i}", 4) for i in range(6))
    variant = concat(f"substr('89ab', int({g.draw('var', 4)}) + 1, 1)", g.hex_digits("vary", 3))
    return concat(a, b, "'-'", c, "'-4'", g.hex_digits("ver", 3), "'-'", variant, "'-'", d, e, f)


def md5(g: Gen) -> str:
    return f"md5({_hash_input(g, 'md5')})"


def sha1(g: Gen) -> str:
    return f"sha1({_hash_input(g, 'sha1')})"


def sha256(g: Gen) -> str:
    return f"sha2({_hash_input(g, 'sha256')}, 256)"


def ssn(g: Gen) -> str:
    area = g.number("area", 1, 898)  # there is no area 666
    return concat(padded(f"IF({area} >= 666, {area} + 1, {area})", 3), "'-'", padded(g.number("group", 1, 99), 2), "'-'",
                  padded(g.number("serial", 1, 9999), 4))


def _with_ean_digit(body: str) -> str:
    """12 digits and their check digit: the sum of all 13, weighted 1, 3, 1, ..., is a multiple of 10."""
    total = " + ".join(f"int(substr(body, {i + 1}, 1)) * {3 if i % 2 else 1}" for i in range(12))
    return once(body, "body", f"concat(body, (10 - ({total}) % 10) % 10)")


def ean13(g: Gen) -> str:
    return _with_ean_digit(g.digits("body", 12))


def isbn13(g: Gen) -> str:
    return _with_ean_digit(concat(g.pick("prefix", ("978", "979")), g.digits("body", 9)))


def license_plate(g: Gen) -> str:
    return g.choose("fmt", [g.template(f"p{i}", f) for i, f in enumerate(g.pack.plate_formats)])


# ---------------------------------------------------------------- colours and files

def color_name(g: Gen) -> str:
    return g.pick("color", V.COLOR_NAMES)


def hex_color(g: Gen) -> str:
    return concat("'#'", g.hex_digits("rgb", 6))


def file_extension(g: Gen) -> str:
    return g.pick("ext", [e for e, _ in V.FILE_TYPES])


def file_name(g: Gen) -> str:
    return concat(word(g), "'.'", file_extension(g))


def mime_type(g: Gen) -> str:
    return g.pick("mime", [m for _, m in V.FILE_TYPES])


# ---------------------------------------------------------------- registry

Builder = Callable[..., str]

METHODS: dict[str, Builder] = {
    # names
    "name": name, "first_name": first_name, "last_name": last_name, "prefix": prefix, "suffix": suffix,
    # addresses
    "address": address, "building_number": building_number, "street_name": street_name,
    "street_address": street_address, "city": city, "state": state, "state_abbr": state_abbr,
    "postcode": postcode, "country": country, "country_code": country_code,
    # phone
    "phone_number": phone_number,
    # companies
    "company": company, "company_suffix": company_suffix, "catch_phrase": catch_phrase, "job": job,
    # internet
    "email": email, "url": url, "user_name": user_name, "domain_name": domain_name, "uri": uri,
    "ipv4": ipv4, "ipv6": ipv6, "mac_address": mac_address, "user_agent": user_agent,
    # dates and times
    "date": date, "time": time, "iso8601": iso8601, "year": year, "month": month,
    "month_name": month_name, "day_of_month": day_of_month, "day_of_week": day_of_week,
    "timezone": timezone,
    # prose
    "word": word, "sentence": sentence, "paragraph": paragraph, "text": text,
    # finance
    "credit_card_number": credit_card_number, "credit_card_expire": credit_card_expire, "iban": iban,
    "currency_code": currency_code,
    # identifiers
    "uuid4": uuid4, "md5": md5, "sha1": sha1, "sha256": sha256, "ssn": ssn, "ean13": ean13,
    "isbn13": isbn13, "license_plate": license_plate,
    # colours and files
    "color_name": color_name, "hex_color": hex_color, "file_name": file_name,
    "file_extension": file_extension, "mime_type": mime_type,
}

# Keyword parameters each method honours; others are accepted and ignored.
METHOD_PARAMS: dict[str, tuple[str, ...]] = {
    "date": ("pattern", "end_datetime", "start_date", "pattern_sql"),
    "text": ("max_nb_chars",),
}


def build(method: str, g: Gen, params: dict | None = None) -> str:
    """The SQL of one generator method's value."""
    if method not in METHODS:
        raise ValueError(f"unknown generator method {method!r}")
    allowed = METHOD_PARAMS.get(method, ())
    kwargs = {k: v for k, v in (params or {}).items() if k in allowed and v is not None}
    return METHODS[method](g, **kwargs)
