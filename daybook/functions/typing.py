"""Typing of delivered text fields against declared column types.

Every rule here is a JVM-side column expression, so typing stays inside whole-stage
code generation. A field is typed by :func:`typed_field`, which returns the typed value
and the list of check failures (``"<column>:<kind>"``) for that field.

Rules:

* An empty field is null; a null in a ``NOT NULL`` or key column fails ``null``.
* ``BIGINT``/``INT``/``SMALLINT``: an optional minus and digits that fit the type.
* ``DECIMAL(p,s)``: plain notation, at most ``s`` fraction digits and ``p`` digits.
* ``DATE``/``TIMESTAMP``: must match the feed's pattern exactly and be a real calendar
  value; timestamps are wall-clock times without a zone (``TIMESTAMP_NTZ``).
* ``CHAR(n)``/``VARCHAR(n)``: at most ``n`` characters; text is kept as delivered.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DECL = re.compile(r"^\s*([A-Za-z_]+)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?\s*$")


@dataclass(frozen=True)
class DeclaredType:
    """A declared column type such as ``DECIMAL(18,2)`` or ``VARCHAR(12)``."""

    base: str
    p: int | None = None
    s: int | None = None

    @staticmethod
    def parse(text: str) -> "DeclaredType":
        m = _DECL.match(text or "")
        if not m:
            return DeclaredType("STRING")
        base = m.group(1).upper()
        p = int(m.group(2)) if m.group(2) else None
        s = int(m.group(3)) if m.group(3) else None
        aliases = {"INTEGER": "INT", "LONG": "BIGINT", "NUMERIC": "DECIMAL", "DEC": "DECIMAL",
                   "TEXT": "STRING", "BOOL": "BOOLEAN", "REAL": "FLOAT"}
        base = aliases.get(base, base)
        if base == "DECIMAL" and p is None:
            p, s = 10, 0
        if base == "DECIMAL" and s is None:
            s = 0
        return DeclaredType(base, p, s)

    @property
    def spark_type(self) -> T.DataType:
        return {
            "BIGINT": T.LongType(), "INT": T.IntegerType(), "SMALLINT": T.ShortType(),
            "TINYINT": T.ByteType(), "DOUBLE": T.DoubleType(), "FLOAT": T.FloatType(),
            "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampNTZType(),
            "TIMESTAMP_NTZ": T.TimestampNTZType(),
        }.get(self.base, T.DecimalType(self.p, self.s) if self.base == "DECIMAL" else T.StringType())

    @property
    def max_length(self) -> int | None:
        return self.p if self.base in ("CHAR", "VARCHAR") else None


# Pattern letters understood by :func:`pattern_regex`, with the digits each run matches.
_FIXED_LETTERS = {"y": None, "M": None, "d": None, "H": None, "m": None, "s": None, "S": None}


def pattern_regex(fmt: str) -> str:
    """Anchored regular expression that accepts exactly the layout of a datetime pattern.

    Spark's parser accepts shorter second fractions than the pattern asks for; the
    regex makes the check exact. Supported letters: y, M, d, H, m, s, S, and quoted
    literals; any other letter is refused so that a wrong pattern fails early.
    """
    out, i = ["^"], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "'":
            j = fmt.index("'", i + 1)
            out.append(re.escape(fmt[i + 1:j]) if j > i + 1 else "'")
            i = j + 1
            continue
        if ch.isalpha():
            if ch not in _FIXED_LETTERS:
                raise ValueError(f"unsupported pattern letter {ch!r} in {fmt!r}")
            j = i
            while j < len(fmt) and fmt[j] == ch:
                j += 1
            n = j - i
            out.append(r"[0-9]{%d}" % n if (n > 1 or ch == "S") else r"[0-9]{1,2}")
            i = j
            continue
        out.append(re.escape(ch))
        i += 1
    out.append(r"\z")
    return "".join(out)


_STANDARD = re.compile(r"yyyy-MM-dd( HH:mm:ss(\.S{1,6})?)?\Z")
_WIDTHS = {"yyyy", "MM", "dd", "HH", "mm", "ss", *("S" * n for n in range(1, 7))}


def standard_text(raw: Column, fmt: str) -> Column | None:
    """A datetime text of the layout ``fmt`` as ``yyyy-MM-dd[ HH:mm:ss[.S]]``, which a cast reads
    several times faster than a parser with a pattern; None if parts are missing, repeated or of varying width."""
    if _STANDARD.match(fmt):
        return raw
    runs = [(m.group(), m.start() + 1) for m in re.finditer(r"([A-Za-z])\1*", fmt)]
    at = {run[0]: F.substring(raw, start, len(run)) for run, start in runs}
    if "'" in fmt or len(at) < len(runs) or any(run not in _WIDTHS for run, _ in runs) or not at.keys() >= set("yMd"):
        return None
    part = lambda letter: at.get(letter, F.lit("00"))
    day = F.concat(at["y"], F.lit("-"), at["M"], F.lit("-"), at["d"])
    if at.keys() == set("yMd"):
        return day
    return F.concat(day, F.lit(" "), part("H"), F.lit(":"), part("m"), F.lit(":"), part("s"), F.lit("."), part("S"))


def parse_date(raw: Column, fmt: str) -> tuple[Column, Column]:
    """(value, ok) for a date text that must match ``fmt`` exactly."""
    text = standard_text(raw, fmt)
    value = F.when(raw.rlike(pattern_regex(fmt)), F.try_to_date(raw, fmt) if text is None else text.try_cast("timestamp_ntz").cast("date"))
    return value, raw.isNotNull() & value.isNotNull()


def parse_timestamp(raw: Column, fmt: str) -> tuple[Column, Column]:
    """(value, ok) for a wall-clock timestamp text that must match ``fmt`` exactly.

    Text without a standard form is checked by ``try_to_timestamp`` and then read with
    ``to_timestamp_ntz`` only if valid, so no session time zone is involved.
    """
    shape, text = raw.rlike(pattern_regex(fmt)), standard_text(raw, fmt)
    if text is not None:
        value = F.when(shape, text.try_cast("timestamp_ntz"))
        return value, shape & value.isNotNull()
    ok = shape & F.try_to_timestamp(raw, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(raw, F.lit(fmt))), ok


_INTEGERS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def typed_value(raw: Column, decl: DeclaredType, *, date_fmt: str, ts_fmt: str) -> Column:
    """A field's text as its declared type; null if it doesn't fit. Text is kept as delivered."""
    b = decl.base
    if b in _INTEGERS:
        value = F.when(raw.rlike(r"^-?[0-9]+\z"), raw.try_cast(decl.spark_type))
    elif b == "DECIMAL":
        p, s = decl.p, decl.s
        frac = rf"(\.[0-9]{{1,{s}}})?" if s else ""
        shape = raw.rlike(rf"^-?[0-9]+{frac}\z")
        digits = F.length(F.translate(raw, "-.", ""))
        value = F.when(shape & (digits <= p), raw.try_cast(decl.spark_type))
    elif b in ("DOUBLE", "FLOAT"):
        value = F.when(raw.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"), raw.try_cast(decl.spark_type))
    elif b == "BOOLEAN":
        value = F.when(raw.isin("true", "false"), raw == F.lit("true"))
    elif b == "DATE":
        value, _ = parse_date(raw, date_fmt)
    elif b in ("TIMESTAMP", "TIMESTAMP_NTZ"):
        value, _ = parse_timestamp(raw, ts_fmt)
    else:
        value = raw
    return value.cast(decl.spark_type)


def failed_checks(raw: Column, value: Column, name: str, decl: DeclaredType, *, required: bool) -> list[Column]:
    """Labels of the checks of one field: each is null if passed, else ``"<name>:<kind>"``.

    ``value`` is the field's :func:`typed_value`.
    """
    failures: list[Column] = []
    if required:
        failures.append(F.when(raw.isNull(), F.lit(f"{name}:null")))
    if decl.max_length is not None:
        failures.append(F.when(F.char_length(raw) > decl.max_length, F.lit(f"{name}:length")))
    elif not isinstance(decl.spark_type, T.StringType):
        failures.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"{name}:type")))
    return failures


def typed_field(raw: Column, name: str, decl: DeclaredType, *, required: bool,
                date_fmt: str, ts_fmt: str) -> tuple[Column, list[Column]]:
    """Type one field. Returns the typed value and candidate failure labels.

    ``raw`` must already be null for empty fields. Each failure label is a column that
    is null when the check passes and ``"<name>:<kind>"`` when it fails.
    """
    value = typed_value(raw, decl, date_fmt=date_fmt, ts_fmt=ts_fmt)
    return value, failed_checks(raw, value, name, decl, required=required)
