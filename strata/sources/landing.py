"""The raw landing folder: which objects a scan reads, and reading them as text.

A delivery is read when it lies directly in ``raw/<entity>/`` and its base name
ends in lower-case ``.csv`` without starting with ``_`` or ``.``. This is exactly
what Spark's file listing selects for the glob ``<folder>/*.csv`` (case-sensitive,
not recursive, hidden files skipped), so the scan itself applies the rule and the
same rule is available as a column expression for listings.

Files may put their columns in any order or leave trailing columns out, while Spark's
CSV reader binds columns by position. So Spark first finds each file's header (its first
line that is not blank), and then reads all files in one scan by position. Headers that
place the wanted columns alike need no more; files that deviate from the most common
layout are listed with their own, and the scan looks its rows' files up there.
"""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.audit import source_file_lineage
from strata.workspace import store_list

READ_GLOB = "*.csv"


def base_name(path: Column) -> Column:
    """The last path segment of a path or URI."""
    return F.substring_index(path, "/", -1)


def skip_reason(path: Column) -> Column:
    """Why the bronze scan skips an object of ``raw/<entity>/``; null when it is read.

    'subfolder' when it lies deeper than the entity folder, else 'hidden' when its
    base name starts with '_' or '.', else 'extension' unless it ends in '.csv'.
    """
    in_raw = F.when(path.startswith("raw/"), F.substring(path, 5, 1 << 30)).otherwise(F.substring_index(path, "/raw/", -1))
    rel = F.substring(in_raw, F.instr(in_raw, "/") + 1, 1 << 30)
    name = base_name(path)
    return (
        F.when(rel.contains("/"), F.lit("subfolder"))
        .when(name.startswith("_") | name.startswith("."), F.lit("hidden"))
        .when(~name.endswith(".csv"), F.lit("extension"))
    )


def is_read(path: Column) -> Column:
    """True when the bronze scan reads this object (see ``skip_reason``)."""
    return skip_reason(path).isNull()


def parse_header(line: str | None, separator: str = ",") -> list[str] | None:
    """Column names from a CSV header line, as Spark names them.

    Empty names become ``_c<i>``; a repeated name gets its position appended.
    """
    if line is None:
        return None
    line = line.rstrip("\r\n")
    if line == "":
        return None
    names = next(csv.reader(io.StringIO(line), delimiter=separator))
    names = [n if n != "" else f"_c{i}" for i, n in enumerate(names)]
    lowered = [n.lower() for n in names]
    return [n if lowered.count(n.lower()) == 1 else f"{n}{i}" for i, n in enumerate(names)]


def _segments(path: Column) -> Column:
    """How many segments a path or URI has after its scheme and host."""
    return F.size(F.split(F.regexp_replace(path, r"^[A-Za-z][^/]*:(//[^/]*)?", ""), "/+"))


def _scan(reader: DataFrameReader, form: str, folder: str) -> DataFrame:
    """The rows of the deliveries directly in a folder.

    Spark lists the folder as a whole. Asked for ``<folder>/*.csv``, it would look up each match on its own, in a task.
    """
    folder = folder.rstrip("/")
    if not re.match(r"/|[A-Za-z][^/]*:/", folder) or re.search(r"[*?\[{]|/\.\.?(/|$)", folder):
        return reader.format(form).load(f"{folder}/{READ_GLOB}")
    files = reader.format(form).options(pathGlobFilter=READ_GLOB, recursiveFileLookup=True).load(folder)
    return files.where(_segments(F.col("_metadata.file_path")) == _segments(F.lit(folder)) + 1)


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files the bronze scan reads in ``folder``: path, URI, size and modification time.

    File contents are not read (the binary source skips them when not selected).
    """
    files = _scan(spark.read, "binaryFile", folder)
    return files.select("path", F.col("_metadata.file_path").alias("uri"), "length", "modificationTime")


def _within(files: DataFrame | None) -> Column:
    """Whether a scanned file is within the modification times of ``files`` (uri, modificationTime); true if None.

    New files are mostly the latest ones, and Spark opens only the files for which this holds.
    """
    if files is None:
        return F.lit(True)
    first, last = files.agg(F.min("modificationTime"), F.max("modificationTime")).first()
    return F.col("_metadata.file_modification_time").between(F.lit(first), F.lit(last))


# Files up to this size are read whole to find their header, which is far quicker than line by line.
WHOLE_BYTES = 16 << 20
# The first line that is not blank, without the byte order mark that a file may begin with.
FIRST_LINE = r"(?:\A\uFEFF)?+([^\r\n]*[^\x00-\x20][^\r\n]*)"


def file_headers(spark: SparkSession, folder: str, files: DataFrame | None = None) -> DataFrame:
    """The ``header`` of each delivery of a folder, or of some ``files``: its first line that is not blank.

    ``path`` is the file's URI. Files without such a line are left out. The result is stored, as it takes reading the files.
    """
    path, small, within = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size") <= WHOLE_BYTES, _within(files)
    texts = _scan(spark.read.option("wholetext", True), "text", folder).where(small & within)
    short = texts.select(path, F.regexp_extract("value", FIRST_LINE, 1).alias("header")).where("header <> ''")
    lines = _scan(spark.read, "text", folder).where(~small & within).select(
        path, "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")
    )
    written = lines.where(F.col("value").rlike(r"[^\x00-\x20]"))
    found = short.unionAll(written.groupBy("path").agg(F.min_by("value", F.struct("block", "line")).alias("header")))
    if files is not None:
        # Both sides have a row for each file: they are shuffled rather than sent to every machine.
        found = found.join(files.select(F.col("uri").alias("path")).hint("merge"), "path", "left_semi")
    return store_list(found)


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] | None = None,
    options: dict | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Read every CSV file of a landing folder as text, binding columns by header name.

    ``columns`` fixes the output columns and their order: a file lacking one gives
    null and names outside the list are dropped. Without it the output has every
    header name, in the order of the files. Each row carries ``_source_file``, the URI of
    the file it came from. Extra reader options pass through to Spark's CSV reader.
    ``headers`` are the folder's ``file_headers``, if they are known already.
    """
    return read_csv_files(spark, folder, None, columns, options, headers=headers)


def read_csv_files(
    spark: SparkSession, folder: str, files: DataFrame | None, columns: Sequence[str] | None = None,
    options: dict | None = None, landed_column: str | None = None, headers: DataFrame | None = None,
) -> DataFrame:
    """``read_csv_folder`` for some of a folder's files; ``landed_column`` adds each file's modification time.

    ``files`` is a stored list (uri, modificationTime); None stands for all files.
    """
    headers = file_headers(spark, folder, files) if headers is None else headers
    # One row for each distinct header, however many files have it.
    kinds = headers.groupBy("header").agg(F.count(F.lit(1)).alias("files"), F.min("path").alias("first")).orderBy("first").collect()
    separator = (options or {}).get("sep", (options or {}).get("delimiter", ","))
    names = {kind["header"]: parse_header(kind["header"], separator) for kind in kinds}
    wanted = list(columns) if columns is not None else list(dict.fromkeys(name for each in names.values() for name in each))

    # A layout says where each wanted column stands in a file (-1: nowhere).
    layouts: dict[tuple[int, ...], list[str]] = {}
    counts: Counter = Counter()
    for kind in kinds:
        own = names[kind["header"]]
        layout = tuple(own.index(name) if name in own else -1 for name in wanted)
        layouts.setdefault(layout, []).append(kind["header"])
        counts[layout] += kind["files"]
    usual, *others = [layout for layout, _ in counts.most_common()] or [(-1,) * len(wanted)]

    width = max(map(len, names.values()), default=1)
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    reader = spark.read.schema(schema).options(**{"header": True, "inferSchema": False, **(options or {})})
    rows = source_file_lineage(_scan(reader, "csv", folder).where(_within(files))) if kinds else None
    if rows is None:
        fields = [*((name, "string") for name in wanted), ("_source_file", "string")]
        fields += [(landed_column, "timestamp")] if landed_column else []
        return spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in fields))
    if landed_column:
        rows = rows.withColumn("_landing_time", F.col("_metadata.file_modification_time"))
    if others or files is not None:
        number = [F.when(F.col("header").isin(layouts[layout]), i) for i, layout in enumerate(others)]
        listed = headers.select(F.col("path").alias("_source_file"), F.coalesce(*number, F.lit(-1)).alias("_layout"))
        if files is None:
            # Every file is read, so only those that deviate need to be looked up.
            rows = rows.join(store_list(listed.where("_layout >= 0")), "_source_file", "left")
        else:
            rows = rows.join(store_list(listed), "_source_file")

    def value(at: int) -> Column:
        """The wanted column number ``at``, from where the row's file has it."""
        field = lambda layout: F.col(f"_c{layout[at]}") if layout[at] >= 0 else F.lit(None).cast("string")
        chosen = None
        for i, layout in enumerate(others):
            if layout[at] != usual[at]:
                test = F.col("_layout") == i
                chosen = F.when(test, field(layout)) if chosen is None else chosen.when(test, field(layout))
        return field(usual) if chosen is None else chosen.otherwise(field(usual))

    landed = [F.col("_landing_time").alias(landed_column)] if landed_column else []
    return rows.select(*[value(i).alias(name) for i, name in enumerate(wanted)], "_source_file", *landed)
