"""Silver rows that also keep amounts and dates written in Brazilian form, with a record of every repair.

A FLOAT or DATE text that the contract's cast cannot read is read once more in local
form, before rows lacking a REQUIRED value are dropped. A value that the cast can read never changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.contracts import Contract
from strata.functions.casts import cast_to, strip_ws
from strata.operators.contract import q, required_filter, string_columns, trim_strings

# Digits, whole or in groups of three, and a decimal comma; a currency sign and a minus before them.
LOCAL_FLOAT = r"^(?:R\$-?|-(?:R\$)?)?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(?:,[0-9]+)?$"
LOCAL_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def local_float(text: Column) -> Column:
    """An amount such as ``-R$ 1.234,50``; else null. White space never matters."""
    bare = F.regexp_replace(text, r"[\s ]", "")
    return F.when(bare.rlike(LOCAL_FLOAT), F.translate(bare, ",R$.", ".").try_cast("float"))


def local_date(text: Column) -> Column:
    """A date written day/month/year; impossible dates and anything else are null."""
    found = strip_ws(text)
    return F.when(found.rlike(LOCAL_DATE), F.regexp_replace(found, LOCAL_DATE, "$3-$2-$1").try_cast("date"))


LOCAL_FORMS = {"FLOAT": local_float, "DATE": local_date}


def repaired_silver(bronze: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """The contract columns of every row kept, and ``repairs``: (column, old_text, new_value) of each value read in local form."""
    values, repairs = [], []
    for column in contract.columns:
        raw, value = q(column.name), cast_to(q(column.name), column.type)
        if column.type in LOCAL_FORMS:
            local = LOCAL_FORMS[column.type](raw)
            repairs.append(F.when(value.isNull() & local.isNotNull(), F.struct(
                F.lit(column.name).alias("column"), raw.alias("old_text"), local.cast("string").alias("new_value")
            )))
            value = F.coalesce(value, local)
        values.append(value.alias(column.name))
    none = F.array().cast("array<struct<column:string,old_text:string,new_value:string>>")
    made = F.filter(F.array(*repairs), lambda repair: repair.isNotNull()) if repairs else none
    typed = bronze.select(*values, made.alias("repairs"), *[q(name) for name in keep])
    return trim_strings(required_filter(typed, contract), string_columns(contract))


def write_repaired(bronze: DataFrame, contract: Contract, silver_folder: str, record_folder: str) -> DataFrame:
    """Write the repaired silver rows and the record of their repairs; the rows with the names of their ``repaired`` columns.

    ``bronze`` carries ``_source_file``, which the record names for each repair.
    """
    rows = repaired_silver(bronze, contract, keep=("_source_file",))
    rows.write.parquet(silver_folder)
    written = bronze.sparkSession.read.parquet(silver_folder)
    written.select(F.col("_source_file").alias("source_file"), F.inline("repairs")).write.parquet(record_folder)
    return written.select(*contract.column_names, F.transform("repairs", lambda repair: repair["column"]).alias("repaired"))
