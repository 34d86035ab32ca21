"""Small helpers for column expressions over texts."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it (in lambdas too)."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def total(numbers: Column) -> Column:
    """The sum of an array of whole numbers (0 if empty)."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda at, x: at + x)
