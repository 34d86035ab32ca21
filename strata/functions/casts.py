"""Lenient, contract-driven casts from landed text to typed columns.

Every cast first strips surrounding white space. A value that does not match
its type's text form becomes null instead of failing the job, so the silver
filter can then drop rows whose REQUIRED values are missing. The rules:

* INTEGER: optional sign, digits, optional fraction that is truncated toward
  zero (``'4.0'`` is 4, ``'-3.9'`` is -3); anything else, or a value outside
  32 bits, is null.
* FLOAT: 32-bit; decimal or exponent notation, ``NaN``, ``Infinity``; anything
  else (``'19,90'``, ``'R$ 5'``) is null.
* DATE: year-month-day with one- or two-digit month and day, optionally
  followed by a time; a bare year or year-month means its first day; anything
  else, impossible dates included, is null.
* TIMESTAMP: the texts that DATE accepts, with their time of day (midnight when
  none), in UTC unless they name a zone.
* BOOLEAN: Spark's own text forms.
* STRING and unknown types: the text unchanged (trimming is a later step).

All of these are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Text shapes accepted by the lenient casts, applied after white space is stripped.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
FLOAT_SPECIAL_TEXT = r"(?i)^[+-]?(nan|inf|infinity)$"
TIME_TEXT = r"([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9](\.[0-9]+)?)?( ?(Z|UTC|[+-][0-9]{1,2}(:?[0-9]{2})?))?"
TIME_PARTS = r"^[^ T]+[ T]([0-9]+:[0-9]+)(:[0-9.]+)?(?: ?(\S+))?$"
DATE_TEXT = rf"^[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T]{TIME_TEXT})?)?)?$"


# Characters removed around a value before it is cast: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def cast_integer(col: Column) -> Column:
    """INTEGER: sign, digits and an optional fraction truncated toward zero; else null."""
    s = strip_ws(col)
    whole = F.substring_index(s, ".", 1)
    return F.when(s.rlike(INTEGER_TEXT), whole.try_cast("int"))


def cast_float(col: Column) -> Column:
    """FLOAT (32-bit): decimal or exponent notation, NaN or Infinity; else null."""
    s = strip_ws(col)
    return F.when(s.rlike(FLOAT_TEXT) | s.rlike(FLOAT_SPECIAL_TEXT), s.try_cast("float"))


def cast_date(col: Column) -> Column:
    """DATE: year[-month[-day]] with optional time; missing parts are 1; impossible dates null."""
    s = strip_ws(col)
    return F.when(s.rlike(DATE_TEXT), s.try_cast("date"))


def cast_timestamp(col: Column) -> Column:
    """TIMESTAMP: a DATE text and its time of day, in UTC unless it names a zone; else null."""
    s = strip_ws(col)

    def part(group: int, absent: str) -> Column:
        found = F.regexp_extract(s, TIME_PARTS, group)
        return F.when(found == "", F.lit(absent)).otherwise(found)

    instant = F.concat(cast_date(col).cast("string"), F.lit(" "), part(1, "00:00"), part(2, ":00"), part(3, "Z"))
    return instant.try_cast("timestamp")


def cast_boolean(col: Column) -> Column:
    """BOOLEAN in Spark's text forms (true/false, t/f, yes/no, y/n, 1/0); else null."""
    return strip_ws(col).try_cast("boolean")


_CASTS = {
    "INTEGER": cast_integer,
    "FLOAT": cast_float,
    "DATE": cast_date,
    "TIMESTAMP": cast_timestamp,
    "BOOLEAN": cast_boolean,
}


def cast_to(col: Column, contract_type: str | None) -> Column:
    """Cast landed text to a contract type; STRING and unknown types keep the text."""
    fn = _CASTS.get(contract_type or "")
    if fn is None:
        return col.cast("string")
    return fn(col)


def is_fractional_integer_text(col: Column) -> Column:
    """True for INTEGER text accepted only by dropping a fraction (``'4.0'``, ``'3.9'``)."""
    s = strip_ws(col)
    return s.rlike(INTEGER_TEXT) & s.contains(".") & cast_integer(col).isNotNull()


def is_missing(value: Column, contract_type: str | None) -> Column:
    """Null, or NaN for FLOAT columns: the values a REQUIRED column may not hold."""
    if contract_type == "FLOAT":
        return value.isNull() | F.isnan(value)
    return value.isNull()