"""Quality rules whose cut-offs follow each language and source.

Every text is measured once: symbols, repeated lines, repeated word runs and the mean
length of words. The measures go into quantile sketches per language and source, which
merge into sketches per language and over all; a text is rejected if a measure lies far
above what is usual in its own group, in its language or in all texts. What is usual
there is also taken from the middle one of the groups' limits, which one large group of
bad texts can't move. All of it is column expressions.

Null texts have no word and fail the base rule. Null languages and sources are groups
like any other. Rows are judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.native import bind, total
from strata.workspace import scratch_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# Of each measure: the ranks of a usual and a high value, and the distance above the high one that is always allowed.
MEASURES = {
    "symbol_share": (0.25, 0.75, 0.10), "dup_line_share": (0.25, 0.75, 0.30), "repeat_share": (0.50, 0.90, 0.20),
    "word_length": (0.25, 0.75, 1.0),
}
# Languages differ in these by nature, so that other languages set no limit.
OF_LANGUAGE = {"word_length"}


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are compared by 64-bit hash. Sorting the hashes with their positions in
    the low bits brings equal ones together.
    """
    def positions(hashes: Column) -> Column:
        low = F.expr("1L") * (F.pow(F.lit(2), F.length(F.bin(F.size(hashes)))).cast("bigint") - 1)
        place = lambda value: value.bitwiseAND(low).cast("int")
        packed = F.sort_array(F.transform(
            hashes, lambda value, i: value.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint"))
        ))

        def again(values: Column) -> Column:
            whole = lambda i: F.get(hashes, place(F.get(values, i)))
            return F.filter(values, lambda value, i: F.coalesce(whole(i) == whole(i - 1), F.lit(False))
                            | F.coalesce(whole(i) == whole(i + 1), F.lit(False)))

        return F.sort_array(F.transform(bind(packed, again), place))

    def covered(starts: Column) -> Column:
        return total(F.transform(
            starts, lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW)))
        ))

    hashed = lambda words: F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )
    count = lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), bind(positions(hashes), covered)
    ).otherwise(F.lit(0))
    return bind(words, lambda words: F.when(F.size(words) > WINDOW, bind(hashed(words), count)).otherwise(F.lit(0)))


def measure_documents(docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """``keep`` and the counts of every row's whole text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(words, lambda words: F.struct(
        F.size(words).alias("n_words"),
        total(F.transform(words, F.length)).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words"),
    ))
    counted = docs.select(
        *keep, counts.alias("counts"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        bind(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        bind(lines, F.size).alias("n_lines"),
    )
    return counted.select(
        *keep,
        *[F.col(name).cast("bigint").alias(name.split(".")[-1]) for name in (
            "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words", "n_lines"
        )],
    )


def _with_shares(measured: DataFrame) -> DataFrame:
    share = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    return measured.withColumns({
        "symbol_share": share("n_symbols", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    })


def group_limits(measured: DataFrame, spread: float = 3.0, prior_rows: int = 20) -> DataFrame:
    """Per ``lang`` and ``source``, the largest accepted value of each measure.

    A set of rows puts the limit at its high value plus ``spread`` times the distance from
    the usual value and the measure's allowance. A group's limit is drawn towards that of its
    language, as if ``prior_rows`` more rows had spoken for the latter, so that few rows decide
    little. The lowest of these holds: the limits of the group, of its language and of all
    rows, and the middle limits of the language's groups and of all groups.
    """
    names = list(MEASURES)
    own = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"), *[F.kll_sketch_agg_double(name).alias(name) for name in names]
    )

    def merged(*by: str) -> DataFrame:
        return own.groupBy(*by).agg(*[F.kll_merge_agg_double(name).alias(name) for name in names])

    def limit(name: str) -> Column:
        usual, high, allowance = MEASURES[name]
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (usual, high))
        return high + spread * (high - low) + allowance

    limits = lambda sketches, *keep: sketches.select(*keep, *[limit(name).alias(name) for name in names])
    same_language = lambda other: F.col("o.lang").eqNullSafe(F.col(f"{other}.lang"))
    languages = limits(merged("lang"), "lang").alias("l")
    weight = F.col("rows") / (F.col("rows") + prior_rows)
    groups = limits(own, "lang", "source", "rows").alias("o").join(languages, same_language("l")).select(
        "o.lang", "o.source",
        *[(weight * F.col(f"o.{name}") + (1 - weight) * F.col(f"l.{name}")).alias(name) for name in names],
    )
    middle = [F.percentile_approx(name, 0.5).alias(f"middle_{name}") for name in names]
    of_groups = groups.groupBy("lang").agg(*middle).alias("m")
    everything = limits(merged()).join(groups.agg(*middle)).alias("a")
    levels = groups.alias("o").join(languages, same_language("l")).join(of_groups, same_language("m")).join(F.broadcast(everything))

    def lowest(name: str) -> Column:
        found = [f"o.{name}", f"l.{name}", f"m.middle_{name}"]
        return F.least(*found, *([] if name in OF_LANGUAGE else [f"a.{name}", f"a.middle_{name}"]))

    return levels.select("o.lang", "o.source", *[lowest(name).alias(f"most_{name}") for name in names])


def judge_documents(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The measures of every row, ``base_failed`` and ``kept``. Reads the text, lang and source columns."""
    spark = docs.sparkSession
    path = scratch_dir(spark, "measures")
    measure_documents(docs, keep=(id_column, "lang", "source")).write.parquet(path)
    measured = _with_shares(spark.read.parquet(path))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    limits = group_limits(measured.where(~base_failed)).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    within = F.lit(True)
    for name in MEASURES:
        within &= F.coalesce(F.col(name) <= F.col(f"most_{name}"), F.lit(True))
    return measured.join(limits, same_group, "left").select(
        id_column, "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & within).alias("kept"),
    )
