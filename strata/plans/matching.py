"""Customers registered twice under misspelt names: a similarity join that misses no pair.

A name is the set of its three-character pieces. Two names that share at least half of
their pieces also share one among the rarest of each, so only names of one city with such
a piece in common are compared. Equal names of a city are compared once, however many
customers bear them, and spread out to their customers at the end.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from strata.plans.sales import WALK_IN
from strata.workspace import materialize

PIECE = 3


@pandas_udf(T.StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Combining marks dropped after canonical decomposition."""
    bare = lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return names.map(bare, na_action="ignore")


def name_pieces(key: Column) -> Column:
    """The distinct runs of three characters of a name, with a space before and after it.

    Each is a number made of its characters' code points (21 bits each), as numbers compare faster than texts.
    """
    padded = F.concat(F.lit(" "), key, F.lit(" "))
    code = lambda i: F.ascii(F.substring(padded, i, F.lit(1))).cast("long")
    piece = lambda i: reduce(lambda number, at: number * (1 << 21) + code(i + at), range(1, PIECE), code(i))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(key)), piece))


def _similar_names(names: DataFrame, least: float) -> DataFrame:
    """Pairs (``a``, ``b``) of different names of one city with a similarity of at least ``least``."""
    single = names.select("name", "city", F.explode("pieces").alias("piece"))
    often = single.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    ordered = single.join(often, "piece").groupBy("name", "city").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "piece"))), lambda x: x["piece"]).alias("pieces")
    )
    size = F.size("pieces")
    # Without these, a name keeps too few pieces to be similar to any other.
    telling = F.slice("pieces", 1, (size - F.ceil(size * least) + 1).cast("int"))
    index = ordered.select("city", F.posexplode(telling).alias("at", "piece"), "name", "pieces")
    side = lambda x: index.select("city", "piece", F.col("name").alias(x), F.col("pieces").alias(f"pieces_{x}"),
                                  size.alias(f"size_{x}"), (size - F.col("at")).alias(f"left_{x}"))
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    similarity = shared / (F.size("pieces_a") + F.size("pieces_b") - shared)
    # Pieces have one order in all names, so after the first one that two names share, they share no more than
    # either has left. Most pairs can't reach the similarity then, and their pieces needn't be compared.
    most = F.least("left_a", "left_b")
    near = side("a").join(side("b"), ["city", "piece"]).where(
        (F.col("a") < F.col("b")) & (most >= least * (F.col("size_a") + F.col("size_b") - most))
    )
    return near.select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= least).distinct()


def fuzzy_matches(std: DataFrame, people: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of customers of one city whose names share at least ``least`` of their pieces.

    ``std`` holds standardised customers, ``people`` each id's ``person_id``. ``similarity`` is the number of
    shared pieces divided by that of all pieces of either name; ``same_person`` tells
    whether a common e-mail or phone gives the pair away too. The walk-in customer and
    customers without a name or city are left out.
    """
    named = std.where((F.col("id") != WALK_IN) & (F.col("nome_std") != "") & (F.col("cidade_std") != "")).select(
        "id", without_accents(F.lower("nome_std")).alias("key"), F.col("cidade_std").alias("city")
    ).where("key <> ''").join(people.select("id", "person_id"), "id")
    members = materialize(named.select("id", "person_id", "city", "key", F.xxhash64("city", "key").alias("name")))
    names = members.select("name", "city", "key").distinct().select("name", "city", name_pieces(F.col("key")).alias("pieces"))
    same = names.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = _similar_names(names, least).unionByName(same)
    side = lambda name: members.select(F.col("name").alias(name), F.col("id").alias(f"id_{name}"), F.col("person_id").alias(f"person_{name}"))
    found = pairs.join(side("a"), "a").join(side("b"), "b").where((F.col("a") != F.col("b")) | (F.col("id_a") < F.col("id_b")))
    return found.select(
        F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), "similarity",
        (F.col("person_a") == F.col("person_b")).alias("same_person"),
    )
