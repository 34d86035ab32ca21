"""A copy of the customer deliveries without names, e-mails and phone numbers, for development.

Masks depend on a secret key that is never written. Values that the library's
standardisation rules treat as equal get equal masks and all others get different ones, so
matching and validation find the same people and the same faults in the copy.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from strata.functions import text
from strata.functions.casts import strip_ws

MIN_KEY_BYTES = 16
ROUNDS = 8


def _digest(key: bytes, message: str) -> bytes:
    return hmac.digest(key, message.encode(), "sha256")


def _permute(key: bytes, digits: str, backwards: bool = False) -> str:
    """One of the orders of all numbers with as many digits, chosen by the key; ``backwards`` undoes it.

    A Feistel network: each round shifts one half by an amount that the other half decides.
    """
    cut = len(digits) // 2
    widths = (cut, len(digits) - cut)
    halves = [int(digits[:cut]), int(digits[cut:])]
    for turn in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
        side = turn % 2
        shift = int.from_bytes(_digest(key, f"phone:{len(digits)}:{turn}:{halves[1 - side]}"), "big")
        halves[side] = (halves[side] + (-shift if backwards else shift)) % 10 ** widths[side]
    return "".join(f"{half:0{width}d}" for half, width in zip(halves, widths))


def mask_digits(key: bytes, digits: str) -> str:
    """Another number of the same length: no two numbers share one, and none keeps its own.

    It is the number's successor in an order that only the key tells.
    """
    place = (int(_permute(key, digits, backwards=True)) + 1) % 10 ** len(digits)
    return _permute(key, f"{place:0{len(digits)}d}")


def _for_each(mask: Callable[[str], str]) -> Callable[[Column], Column]:
    """``mask`` as a column function over Arrow batches; null stays null."""

    @pandas_udf("string")
    def masked(values: pd.Series) -> pd.Series:
        return values.map(lambda value: None if value is None else mask(value))

    return masked


def mask_customers(rows: DataFrame, key: bytes) -> DataFrame:
    """Customer rows (raw text) with ``nome``, ``email`` and ``telefone`` masked; other columns stay.

    Null and blank values stay as they are. Names become two made-up words, valid e-mails valid
    addresses of a domain that cannot exist, and valid phones other valid phones. Invalid e-mails
    and phones stay invalid. The key is used inside tasks only, so no plan or log shows it.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")
    name_code = _for_each(lambda name: _digest(key, f"name:{name}").hex()[:32])
    email_code = _for_each(lambda email: _digest(key, f"email:{email}").hex()[:32])
    other_phone = _for_each(lambda digits: mask_digits(key, digits))

    letters = F.translate(name_code(text.proper_name(F.col("nome"))), "0123456789abcdef", "abcdefghijklmnop")
    name = F.initcap(F.concat_ws(" ", F.substring(letters, 1, 16), F.substring(letters, 17, 16)))
    code = email_code(text.email_std(F.col("email")))
    email = F.when(text.email_ok(F.col("email")), F.concat(code, F.lit("@masked.invalid"))).otherwise(code)
    digits = text.phone_digits(F.col("telefone"))
    phone = (
        # A leading zero is dropped when a phone is read, so that all digits after it count.
        F.when(text.phone_ok(F.col("telefone")), F.concat(F.lit("0"), other_phone(text.phone_std(F.col("telefone")))))
        .when(digits == "", F.lit("-"))
        .otherwise(F.when(digits == "1", F.lit("2")).otherwise(F.lit("1")))
    )
    masks = {"nome": name, "email": email, "telefone": phone}
    return rows.withColumns({c: F.when(strip_ws(F.col(c)) != "", mask).otherwise(F.col(c)) for c, mask in masks.items()})


def write_masked_deliveries(rows: DataFrame, folder: str, key: bytes) -> None:
    """Write masked customer rows as CSV deliveries into ``folder``, which must not exist yet.

    An empty text is written as one space, because CSV cannot tell it from a missing value;
    the silver build trims it again.
    """
    masked = mask_customers(rows, key)
    told_apart = masked.select(*[F.when(F.col(c) == "", F.lit(" ")).otherwise(F.col(c)).alias(c) for c in masked.columns])
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    told_apart.write.options(header=True, **keep_spaces).csv(folder)
