"""A verifiable manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf with its own digest. The leaves of a part (such as a language) are put
in order, every ``FAN`` neighbours are digested together, and so on up to one digest
for the part; the parts' digests lead to the root in the same way. The manifest stores a
record from each digest to its children.

A proof is found from the root down: at each level a digit of the leaf's rank says which
child to follow, and the other children are put aside. Read from the leaf up, they
are what is needed to compute the root again. Leaves below the same node go down
together, so no node is asked for more than once per place it has in the tree.

Repeated rows are leaves of their own. A part with a single leaf has that leaf's digest.
An empty table has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ranking import global_position

DIGIT_BITS = 3
FAN = 1 << DIGIT_BITS
_PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """SHA-256 as lower-case hex digits."""
    return F.sha2(text, 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: ``-`` for each null, else the value's length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[
        F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts
    ]))


def part_key(value: Column) -> Column:
    """A part's name that is never null: nulls come first, the rest in the order of their bytes."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _height(size: Column) -> Column:
    """Levels above ``size`` leaves."""
    return sum(((size > FAN**level).cast("int") for level in range(1, 20)), (size > 1).cast("int"))


def _number(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with their ``rank`` (from 0) in their part and the part's ``size``."""
    placed = global_position(leaves, ["part", *order], "_position")
    parts = placed.groupBy("part").agg(F.min("_position").alias("_first"), F.count(F.lit(1)).alias("size"))
    return placed.join(parts, "part").withColumn("rank", F.col("_position") - F.col("_first")).drop("_position", "_first")


def _grow(spark: SparkSession, path: str) -> None:
    """Write the records of all levels above the leaves at ``path``/leaves."""
    nodes = spark.read.parquet(f"{path}/leaves").select("part", "size", "rank", "digest")
    tallest = nodes.agg(F.max(_height(F.col("size")))).first()[0] or 0
    for height in range(1, max(tallest, 1) + 1):
        place = f"{path}/records/height={height}"
        inner = nodes.where(F.col("size") > FAN ** (height - 1)).groupBy(
            "part", "size", F.shiftright("rank", DIGIT_BITS).alias("rank")
        ).agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("children"))
        children = F.transform("children", lambda child: child["digest"])
        inner.select("part", "size", "rank", digest(F.array_join(children, "")).alias("digest"), children.alias("children")).write.parquet(place)
        nodes = spark.read.parquet(place)


def _tops(spark: SparkSession, path: str) -> DataFrame:
    """Each part's own digest, with its ``size`` and ``height``."""
    leaves = spark.read.parquet(f"{path}/leaves").where("size = 1").select("part", "size", "digest", F.lit(0).alias("height"))
    inner = spark.read.parquet(f"{path}/records").where(_height(F.col("size")) == F.col("height"))
    return leaves.unionByName(inner.select("part", "size", "digest", "height"))


def write_manifest(leaves: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write the manifest of ``leaves`` (``part``, ``digest`` and further columns), ordered by ``order`` in each part."""
    spark = leaves.sparkSession
    _number(leaves, [*order, "digest"]).write.parquet(f"{path}/leaves")
    _grow(spark, path)
    parts = _tops(spark, path).select(F.lit("").alias("part"), F.col("part").alias("name"), "digest")
    _number(parts, ["name"]).write.parquet(f"{path}/parts/leaves")
    _grow(spark, f"{path}/parts")


def _aside(children: Column, digit: Column) -> Column:
    """The children before and after the one that is followed."""
    return F.struct(
        F.array_join(F.slice(children, 1, digit), "").alias("before"),
        F.array_join(F.slice(children, digit + 2, FAN), "").alias("after"),
    )


def _descend(spark: SparkSession, path: str, starts: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Blocks of neighbouring leaves (``part``, ``block``) with their ``children`` and the ``path`` put aside above them.

    ``starts`` holds the parts' digests with ``height`` and ``path``, ``wanted`` the ``part`` and ``rank`` of
    the leaves asked for (all if not given). A part with a single leaf has no children.
    """
    records = spark.read.parquet(f"{path}/records")
    tallest = records.agg(F.max("height")).first()[0] or 1
    at = starts.select("part", F.lit(0).cast("bigint").alias("rank"), "height", "digest", "path")
    frontier = at.where(F.col("height") == tallest)
    for height in range(tallest, 0, -1):
        known = records.where(F.col("height") == height).select("digest", "children").dropDuplicates(["digest"])
        opened = frontier.join(known, "digest")
        if height == 1:
            blocks = opened.select("part", F.col("rank").alias("block"), "children", "path")
            single = at.where("height = 0").select("part", F.col("rank").alias("block"), F.lit(None).cast("array<string>").alias("children"), "path")
            return blocks.unionByName(single)
        below = opened.select("part", F.col("rank").alias("above"), "path", "children", F.posexplode("children").alias("digit", "digest"))
        followed = below.select(
            "part", (F.col("above") * FAN + F.col("digit")).alias("rank"), F.lit(height - 1).alias("height"), "digest",
            F.concat("path", F.array(_aside(F.col("children"), F.col("digit")))).alias("path"),
        )
        if wanted is not None:
            asked = wanted.select("part", F.shiftright("rank", DIGIT_BITS * (height - 1)).alias("rank")).distinct()
            followed = followed.join(asked, ["part", "rank"], "left_semi")
        frontier = followed.unionByName(at.where(F.col("height") == height - 1))


def _with_path(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """``leaves`` with the ``path`` from the root, its last piece being the leaf's own neighbours."""
    digit = F.col("rank").bitwiseAND(F.lit(FAN - 1)).cast("int")
    own = F.when(F.col("children").isNull(), F.array().cast(_PATH)).otherwise(F.array(_aside(F.col("children"), digit)))
    return leaves.withColumn("block", F.shiftright("rank", DIGIT_BITS)).join(blocks, ["part", "block"]).withColumn(
        "path", F.concat("path", own)
    ).drop("block", "children")


def prove(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """The manifest's leaves (all, or those with a ``part`` and ``rank`` of ``wanted``) with their proofs.

    Adds ``subroot`` (the part's digest), ``root`` and ``path``: from the leaf up, the digests
    ``before`` and ``after`` the one that was followed.
    """
    top = _tops(spark, f"{path}/parts").select("part", "height", F.col("digest"), F.array().cast(_PATH).alias("path"))
    root = top.select("part", F.col("digest").alias("root"))
    parts = spark.read.parquet(f"{path}/parts/leaves")
    tops = _tops(spark, path).select(F.col("part").alias("name"), "height")
    starts = _with_path(parts, _descend(spark, f"{path}/parts", top)).join(root, "part").join(tops, "name").select(
        F.col("name").alias("part"), "height", "digest", "path", "root"
    )
    leaves = spark.read.parquet(f"{path}/leaves")
    if wanted is not None:
        leaves = leaves.join(wanted.select("part", "rank").distinct(), ["part", "rank"], "left_semi")
    found = _with_path(leaves, _descend(spark, path, starts, None if wanted is None else leaves))
    roots = starts.select("part", F.col("digest").alias("subroot"), "root")
    return found.join(roots, "part").withColumn("path", F.reverse("path"))


def proof_digest(path: Column) -> Column:
    """One digest for all digests of a proof, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(path, leaf, lambda at, step: digest(F.concat(step["before"], at, step["after"])))
