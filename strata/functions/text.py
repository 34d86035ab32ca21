"""Text standardisation rules for payment methods and customer attributes.

Everything here is a built-in expression except Unicode NFC composition, which
Spark SQL has no function for; that one step runs as an Arrow-batched pandas UDF
on the (small) customer dimension only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from strata.functions.casts import strip_ws

# Precomposed accented Latin letters and their unaccented base letters.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüýÿçñ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuuyycn"

# The 27 two-letter codes of the Brazilian federative units.
STATE_CODES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

# Customer status values that carry meaning.
STATUS_VALUES = ("ativo", "inativo")

# Payment methods reported in their own column by the monthly pivot.
PIVOT_METHODS = ("pix", "cartao", "boleto", "dinheiro")

EMAIL_SHAPE = r"^[a-z0-9._+-]+@[a-z0-9-]+(\.[a-z0-9-]+)+$"


def unaccent_lower(col: Column) -> Column:
    """Lower case with accents removed, for precomposed and decomposed input alike."""
    low = F.lower(col)
    return F.regexp_replace(F.translate(low, ACCENTED, UNACCENTED), r"\p{M}", "")


def method_key(col: Column) -> Column:
    """Payment method key: stripped, lower case, unaccented; null or empty is 'unknown'."""
    key = unaccent_lower(strip_ws(col))
    return F.when(key.isNull() | (key == ""), F.lit("unknown")).otherwise(key)


def pivot_method(key: Column) -> Column:
    """Map a method key to a pivot column name: one of PIVOT_METHODS, else 'other'."""
    return F.when(key.isin(*PIVOT_METHODS), key).otherwise(F.lit("other"))


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (decomposed accents become single characters)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def proper_name(col: Column) -> Column:
    """NFC, runs of white space collapsed to one space, trimmed, words capitalised."""
    collapsed = F.regexp_replace(strip_ws(col), r"\s+", " ")
    return nfc(F.initcap(collapsed))


def email_std(col: Column) -> Column:
    """E-mail stripped and lower-cased."""
    return F.lower(strip_ws(col))


def email_ok(col: Column) -> Column:
    """Shape check ignoring surrounding white space and case; null stays null."""
    return email_std(col).rlike(EMAIL_SHAPE)


def phone_digits(col: Column) -> Column:
    """Digits of a phone with a country prefix 55 and one trunk 0 removed."""
    d = F.regexp_replace(col, r"[^0-9]", "")
    no_country = F.when(
        F.length(d).isin(12, 13) & d.startswith("55"), F.substring(d, 3, 1000)
    ).otherwise(d)
    return F.when(no_country.startswith("0"), F.substring(no_country, 2, 1000)).otherwise(no_country)


def phone_ok(col: Column) -> Column:
    """Phone shape check (10 or 11 digits after prefixes are removed); null stays null."""
    return F.when(col.isNotNull(), F.length(phone_digits(col)).isin(10, 11))


def phone_std(col: Column) -> Column:
    """The 10 or 11 digits of a valid phone, else null."""
    d = phone_digits(col)
    return F.when(col.isNotNull() & F.length(d).isin(10, 11), d)


def state_std(col: Column) -> Column:
    """Upper-case state code when it is one of the 27 codes, else null."""
    s = F.upper(strip_ws(col))
    return F.when(s.isin(*STATE_CODES), s)


def status_std(col: Column) -> Column:
    """'ativo' or 'inativo' after stripping and lower-casing, else null."""
    s = F.lower(strip_ws(col))
    return F.when(s.isin(*STATUS_VALUES), s)
