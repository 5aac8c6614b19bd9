"""Table specs: parsing, defaults and checks for one spec on the driver.

A spec is a small JSON object::

    {"num_rows": 2000, "locale": "en_US", "output_format": "json", "seed": 7,
     "columns": [{"column_name": "Customer Name", "faker_method": "name"},
                 {"column_name": "Date of Birth", "faker_method": "date",
                  "faker_method_param": "pattern='%d-%m-%Y', end_datetime=datetime.date(2000, 1, 1)",
                  "null_percent": "10"}]}

The same rules run inside Spark over a whole table of spec files in
:mod:`sparksynth.plans.catalog`; both return the same reason texts.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re
from dataclasses import dataclass, field

from sparksynth.functions.providers import METHODS
from sparksynth.functions.vocab import DEFAULT_LOCALE, LOCALES

DEFAULT_FORMAT = "csv"
FORMATS = ("csv", "json", "xml")
DEFAULT_SEED = 42
LEGACY_CELL_BUDGET = 100000
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"
NUMERIC_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")

# Python strftime codes understood in date patterns, with their Spark equivalents.
STRFTIME_TO_SPARK = {"%Y": "yyyy", "%y": "yy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss"}

# Reason texts of invalid specs.
R_NOT_OBJECT = "body is not a JSON object"
R_NUM_ROWS = "num_rows is not a positive integer"
R_LOCALE = "unsupported locale"
R_FORMAT = "unsupported output_format"
R_COLUMNS = "columns is not a non-empty list"
R_COLUMN_ITEM = "column is not an object"
R_COLUMN_NAME = "column lacks a column_name"
R_METHOD = "unknown faker_method"
R_NULL_PERCENT = "invalid null_percent"
R_PARAM = "invalid faker_method_param"
R_DUPLICATE = "duplicate column name"


class SpecError(ValueError):
    """A spec that breaks a rule; the message is the reason."""


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    method: str
    null_percent: float = 0.0
    params: dict = field(default_factory=dict)
    param_text: str | None = None


@dataclass(frozen=True)
class Spec:
    num_rows: int
    columns: tuple[ColumnSpec, ...]
    locale: str = DEFAULT_LOCALE
    output_format: str = DEFAULT_FORMAT
    seed: int = DEFAULT_SEED

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_number(v) -> bool:
    return (isinstance(v, (int, float)) and not isinstance(v, bool)) and math.isfinite(v)


def parse_null_percent(v) -> float:
    """Missing or "" is 0; a number or numeric text must lie in [0, 100]."""
    if v == "":
        return 0.0
    if _is_number(v):
        p = float(v)
    elif isinstance(v, str) and NUMERIC_TEXT.match(v):
        p = float(v)
    else:
        raise SpecError(R_NULL_PERCENT)
    if not 0.0 <= p <= 100.0:
        raise SpecError(R_NULL_PERCENT)
    return p


def _literal(node: ast.AST):
    if isinstance(node, ast.Constant) and isinstance(node.value, str):
        return node.value
    if isinstance(node, ast.Constant) and _is_number(node.value):
        return node.value
    if (isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.USub, ast.UAdd))
            and isinstance(node.operand, ast.Constant) and _is_number(node.operand.value)):
        return -node.operand.value if isinstance(node.op, ast.USub) else node.operand.value
    if (isinstance(node, ast.Call) and isinstance(node.func, ast.Attribute) and node.func.attr == "date"
            and isinstance(node.func.value, ast.Name) and node.func.value.id == "datetime"
            and len(node.args) == 3 and not node.keywords
            and all(isinstance(a, ast.Constant) and _is_int(a.value) for a in node.args)):
        return dt.date(*[a.value for a in node.args])
    raise SpecError(R_PARAM)


def parse_params(text: str | None) -> dict:
    """Parse ``name=literal, ...`` keyword text without evaluating it.

    Literals are strings, numbers and ``datetime.date(y, m, d)``; anything else
    (a call, a name, an operator) is rejected. Empty text means no parameters.
    """
    if text is None or text == "":
        return {}
    if not isinstance(text, str):
        raise SpecError(R_PARAM)
    try:
        tree = ast.parse(f"f({text})", mode="eval")
    except (SyntaxError, ValueError):
        raise SpecError(R_PARAM) from None
    call = tree.body
    if not isinstance(call, ast.Call) or call.args or any(k.arg is None for k in call.keywords):
        raise SpecError(R_PARAM)
    names = [k.arg for k in call.keywords]
    if len(set(names)) != len(names):
        raise SpecError(R_PARAM)
    out = {}
    for kw in call.keywords:
        try:
            out[kw.arg] = _literal(kw.value)
        except ValueError:
            raise SpecError(R_PARAM) from None
    return out


def strftime_to_spark(pattern: str, quote_letters: bool = True) -> str | None:
    """Translate a strftime pattern into a Spark datetime pattern.

    ``%Y %y %m %d %H %M %S`` map to ``yyyy yy MM dd HH mm ss``. Any other
    ``%`` code gives None. With ``quote_letters`` other letters are quoted so
    Spark prints them as they are.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            code = pattern[i:i + 2]
            if code not in STRFTIME_TO_SPARK:
                return None
            out.append(STRFTIME_TO_SPARK[code])
            i += 2
            continue
        if quote_letters and (ch.isalpha() or ch == "'"):
            out.append("''" if ch == "'" else f"'{ch}'")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def generator_params(method: str, params: dict) -> dict:
    """Turn spec parameters into builder arguments.

    Date patterns become Spark patterns. A pattern with another ``%`` code, or
    a bound that is not a date, is dropped, so the default applies.
    """
    out = dict(params)
    if method == "date" and "pattern" in out:
        pat = out["pattern"]
        spark_pat = strftime_to_spark(pat) if isinstance(pat, str) else None
        if spark_pat is None:
            del out["pattern"]
        else:
            out["pattern"] = spark_pat
    for k in ("end_datetime", "start_date"):
        if k in out and not isinstance(out[k], dt.date):
            del out[k]
    return out


def legacy_row_cap(n_columns: int, num_rows: int, budget: int = LEGACY_CELL_BUDGET) -> int:
    """The legacy cell budget: above ``budget`` cells, rows become budget / (columns + 1),
    rounded half to even."""
    if n_columns * num_rows > budget:
        return round(budget / (n_columns + 1))
    return num_rows


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def load_json(body: str):
    text = body.strip(ASCII_WHITESPACE)
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        raise SpecError(R_NOT_OBJECT) from None
    return obj


def parse_spec(spec, seed: int | None = None) -> Spec:
    """Check a spec (JSON text or a parsed dict) and apply its defaults.

    Raises :class:`SpecError` naming the first rule it breaks.
    """
    obj = load_json(spec) if isinstance(spec, str) else spec
    if not isinstance(obj, dict):
        raise SpecError(R_NOT_OBJECT)
    num_rows = obj.get("num_rows")
    if not _is_int(num_rows) or num_rows <= 0:
        raise SpecError(R_NUM_ROWS)
    locale = obj.get("locale")
    locale = DEFAULT_LOCALE if locale is None else locale
    if not isinstance(locale, str) or locale not in LOCALES:
        raise SpecError(R_LOCALE)
    fmt = obj.get("output_format")
    fmt = DEFAULT_FORMAT if fmt is None else fmt
    if not isinstance(fmt, str) or fmt.lower() not in FORMATS:
        raise SpecError(R_FORMAT)
    cols = obj.get("columns")
    if not isinstance(cols, list) or not cols:
        raise SpecError(R_COLUMNS)
    out = []
    for c in cols:
        if not isinstance(c, dict):
            raise SpecError(R_COLUMN_ITEM)
        name = c.get("column_name")
        if not isinstance(name, str):
            raise SpecError(R_COLUMN_NAME)
        method = c.get("faker_method")
        if not isinstance(method, str) or method not in METHODS:
            raise SpecError(R_METHOD)
        np_ = parse_null_percent(c["null_percent"]) if "null_percent" in c else 0.0
        text = c["faker_method_param"] if "faker_method_param" in c else ""
        if text is None:
            raise SpecError(R_PARAM)
        params = parse_params(text)
        out.append(ColumnSpec(name, method, np_, params, text if text else None))
    lowered = [c.name.lower() for c in out]
    if len(set(lowered)) != len(lowered):
        raise SpecError(R_DUPLICATE)
    spec_seed = obj.get("seed")
    if seed is None:
        seed = spec_seed if _is_int(spec_seed) else DEFAULT_SEED
    return Spec(num_rows=num_rows, columns=tuple(out), locale=locale, output_format=fmt.lower(), seed=int(seed))


def validate(spec) -> tuple[Spec | None, str | None]:
    """``(spec, None)`` when valid, else ``(None, reason)``."""
    try:
        return parse_spec(spec), None
    except SpecError as e:
        return None, str(e)
