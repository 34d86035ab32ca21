"""Data-quality, lineage and audit reports over landed rows, bronze and silver.

Each report is one or two aggregations over the rows it audits; none collects
rows to the driver. Per-column reports unpivot the columns into
(column_name, value) pairs so one shuffle serves every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.contracts import Contract
from strata.functions.casts import cast_to, is_fractional_integer_text
from strata.operators.contract import q, rejection_reasons, required_present
from strata.operators.sketches import hll_estimate, misra_gries
from strata.sources.landing import base_name, skip_reason
from strata.workspace import materialize, session_settings


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


SHORT_BYTES = 48
# A task that counts values holds all different ones it meets, so tasks get this much of the files and this many values.
COUNTED_BYTES = 16 << 20
COUNTED_VALUES = 2_000_000


def value_key(value: Column) -> Column:
    """A short text as it is; a longer one as its first characters and its digest."""
    digest = F.concat(F.rpad(F.substring(value, 1, 16), 16, " "), F.md5(value))
    return F.when(F.octet_length(value) < SHORT_BYTES, value).otherwise(digest)


def column_profile_approx(bronze: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """Rows, nulls, approximate distinct count and most frequent value per text column.

    Values are counted by ``value_key``, so that no task has to hold long texts; only the
    most frequent value of each column is then read as a whole.
    """
    long = bronze.select(*[q(c) for c in columns]).unpivot(
        ids=[], values=columns, variableColumnName="column_name", valueColumnName="value"
    )
    per_value = long.groupBy("column_name", value_key(F.col("value")).alias("key")).agg(F.count(F.lit(1)).alias("cnt"))
    seen = F.col("key").isNotNull()
    profile = per_value.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"),
        F.coalesce(F.sum(F.when(~seen, F.col("cnt"))), F.lit(0)).alias("nulls"),
        F.approx_count_distinct("key", 0.01).cast("double").alias("approx_distinct"),
        F.max_by(F.col("key"), F.when(seen, F.struct("cnt", "key"))).alias("top_key"),
        F.max(F.when(seen, F.col("cnt"))).alias("top_count"),
    )
    spark, split, tasks = bronze.sparkSession, "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
    needed = bronze.count() * len(columns) // COUNTED_VALUES
    with session_settings(spark, {split: COUNTED_BYTES, tasks: max(int(spark.conf.get(tasks)), needed)}):
        profile = materialize(profile)
    # One row for each column whose most frequent value is a long text.
    tops = F.broadcast(profile.where(F.octet_length("top_key") >= SHORT_BYTES).select("column_name", F.col("top_key").alias("key")))
    texts = long.where(F.octet_length("value") >= SHORT_BYTES).withColumn("key", value_key(F.col("value")))
    found = texts.join(tops, ["column_name", "key"]).groupBy("column_name").agg(F.max("value").alias("text"))
    return profile.join(found, "column_name", "left").select(
        F.lit(entity).alias("entity"), "column_name", "rows", "nulls", "approx_distinct",
        F.coalesce("text", "top_key").alias("top_value"), "top_count",
    )


def contract_preflight(fields: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Status of every contract column against the entity's bronze column names."""
    headers = landed_files.where(skip_reason(F.col("path")).isNull() & F.col("header").isNotNull())
    names = headers.select("entity", F.explode(F.split("header", ",")).alias("column_name")).distinct()
    contract_cols = fields.select(
        "contract_key", "entity", "position", F.col("name").alias("column_name"), "type"
    ).dropDuplicates(["contract_key", "position"])
    joined = contract_cols.join(names.withColumn("_present", F.lit(True)), ["entity", "column_name"], "left")
    spark_type = (
        F.when(F.col("type") == "INTEGER", "int").when(F.col("type") == "STRING", "string")
        .when(F.col("type") == "FLOAT", "float").when(F.col("type") == "DATE", "date")
        .when(F.col("type") == "TIMESTAMP", "timestamp").when(F.col("type") == "BOOLEAN", "boolean")
        .otherwise("string")
    )
    known = F.col("type").isin("INTEGER", "STRING", "FLOAT", "DATE", "TIMESTAMP", "BOOLEAN")
    status = (
        F.when(F.col("_present").isNull(), F.lit("missing"))
        .when(~known, F.lit("unknown_type")).otherwise(F.lit("ok"))
    )
    return joined.select("contract_key", "column_name", "type", spark_type.alias("spark_type"), status.alias("status"))


class PreflightFailed(ValueError):
    """A contract names columns that the entity's bronze data lacks."""


def rows_per_source_file(bronze: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Bronze rows per source file base name, with the landing time from the listing."""
    per_file = bronze.groupBy("_source_file").agg(F.count(F.lit(1)).alias("row_count"))
    listing = landed_files.select(F.col("path").alias("_source_file"), "landed_at")
    return per_file.join(listing, "_source_file", "left").select(
        base_name(F.col("_source_file")).alias("file_name"), "landed_at", "row_count"
    )


def schema_drift_report(landed_files: DataFrame, fields: DataFrame) -> DataFrame:
    """Per landed CSV: contract columns missing from its header, extra header names, and order drift."""
    silver = fields.where(F.col("dataset") == "silver").dropDuplicates(["contract_key", "position"])
    contract_cols = silver.groupBy("entity").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "name"))), lambda s: s["name"]).alias("_contract")
    )
    files = landed_files.where(F.lower(F.col("path")).endswith(".csv") & F.col("header").isNotNull())
    hdr = F.transform(F.split("header", ","), lambda s: F.trim(s))
    rows = files.select("path", "entity", hdr.alias("_header")).join(contract_cols, "entity")
    missing = F.filter("_contract", lambda c: ~F.array_contains("_header", c))
    extra = F.filter("_header", lambda h: ~F.array_contains("_contract", h))
    positions = F.transform(F.filter("_contract", lambda c: F.array_contains("_header", c)),
                            lambda c: F.array_position("_header", c))
    in_order = positions == F.array_sort(positions)
    return rows.select(
        "path", "entity", missing.alias("missing"), extra.alias("extra"), in_order.alias("in_order"),
    ).withColumn("drifted", (F.size("missing") > 0) | ~F.col("in_order"))


def unread_landed_objects(landed_files: DataFrame) -> DataFrame:
    """Objects the bronze scan skips, with the reason (subfolder, hidden or extension)."""
    reason = skip_reason(F.col("path"))
    return landed_files.select("path", "entity", "landed_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine(bronze: DataFrame, contract: Contract, raw_columns: list[str]) -> DataFrame:
    """The bronze rows silver drops, as landed, with why (see ``rejection_reasons``)."""
    tagged = bronze.select(
        *[q(c) for c in raw_columns],
        base_name(F.col("_source_file")).alias("source_file"),
        rejection_reasons(contract).alias("reasons"),
    )
    return tagged.where(F.size("reasons") > 0)


def cast_failure_report(bronze: DataFrame, contract: Contract, entity: str) -> DataFrame:
    """Per contract column: raw nulls, values that fail to cast, NaN values and fractional integers."""
    aggs, rows = [], []
    for i, c in enumerate(contract.columns):
        raw, value = q(c.name), cast_to(q(c.name), c.type)
        aggs += [
            F.count_if(raw.isNull()).alias(f"n{i}"),
            F.count_if(raw.isNotNull() & value.isNull()).alias(f"f{i}"),
            (F.count_if(F.isnan(value)) if c.type == "FLOAT" else F.lit(0).cast("long")).alias(f"x{i}"),
            (F.count_if(is_fractional_integer_text(raw)) if c.type == "INTEGER" else F.lit(0).cast("long")).alias(f"t{i}"),
        ]
        rows.append(F.struct(
            F.lit(c.name).alias("column_name"), F.col("rows"), F.col(f"n{i}").alias("raw_nulls"),
            F.col(f"f{i}").alias("cast_failures"), F.col(f"x{i}").alias("nan_values"), F.col(f"t{i}").alias("truncated"),
        ))
    one = bronze.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return one.select(F.inline(F.array(*rows))).select(F.lit(entity).alias("entity"), "*")


def silver_column_profile(silver: DataFrame, contract: Contract, entity: str) -> DataFrame:
    """Per silver column: rows, nulls, distinct values and text minimum and maximum."""
    aggs, rows = [], []
    for i, c in enumerate(contract.columns):
        col = q(c.name)
        text = None if c.type == "FLOAT" else (
            F.date_format(col, "yyyy-MM-dd") if c.type == "DATE" else col.cast("string")
        )
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"), F.countDistinct(col).alias(f"d{i}")]
        if text is None:
            lo = hi = F.lit(None).cast("string")
        else:
            aggs += [F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}")]
            fmt = (lambda x: F.date_format(x, "yyyy-MM-dd")) if c.type == "DATE" else (lambda x: x.cast("string"))
            lo, hi = fmt(F.col(f"lo{i}")), fmt(F.col(f"hi{i}"))
        rows.append(F.struct(
            F.lit(c.name).alias("column_name"), F.col("rows"), F.col(f"n{i}").alias("nulls"),
            F.col(f"d{i}").alias("distinct_values"), lo.alias("min_value"), hi.alias("max_value"),
        ))
    one = silver.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return one.select(F.inline(F.array(*rows))).select(F.lit(entity).alias("entity"), "*")


def reconciliation(bronze: DataFrame, contract: Contract, entity: str) -> DataFrame:
    """Per source file: bronze rows, rows kept by silver, and rows dropped."""
    typed = bronze.select(
        "_source_file", *[cast_to(q(c.name), c.type).alias(c.name) for c in contract.columns]
    )
    per_file = typed.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(required_present(contract)).alias("silver_rows")
    )
    return per_file.select(
        F.lit(entity).alias("entity"), base_name(F.col("_source_file")).alias("file_name"),
        "bronze_rows", "silver_rows", (F.col("bronze_rows") - F.col("silver_rows")).alias("dropped_rows"),
    )


def late_rows_report(silver_lineage: DataFrame, late_days: int = 3) -> DataFrame:
    """Per UTC landing date: silver rows, rows landing more than late_days after their sale date, and the worst lag."""
    lag = F.datediff(utc_date("_landed_at"), F.col("data_venda"))
    rows = silver_lineage.select(utc_date("_landed_at").alias("landing_date"), lag.alias("lag_days"))
    return rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > late_days).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    ).withColumn("late_share", F.col("late_rows") / F.col("rows"))


def freshness(bronze: DataFrame, silver: DataFrame, entity: str, business_date: str) -> DataFrame:
    """Files read, latest landing time, latest business date and the lag between them, for one entity."""
    files = bronze.groupBy().agg(
        F.countDistinct("_source_file").alias("files_read"), F.max("_landed_at").alias("last_landed_at")
    )
    biz = silver.agg(F.max(business_date).alias("last_business_date"))
    # Two one-row aggregates side by side.
    row_f, row_b = files.first(), biz.first()
    spark = bronze.sparkSession
    out = spark.createDataFrame(
        [(entity, row_f["files_read"], row_f["last_landed_at"], row_b["last_business_date"])],
        "entity string, files_read long, last_landed_at timestamp, last_business_date date",
    )
    return out.withColumn("lag_days", F.datediff(utc_date("last_landed_at"), F.col("last_business_date")))


def line_digest(columns: list[str]) -> Column:
    """A 128-bit digest of a row's texts; lengths keep apart rows whose texts only join alike."""
    parts = [F.coalesce(F.concat(F.length(q(c)).cast("string"), F.lit(":"), q(c)), F.lit("n")) for c in columns]
    return F.md5(F.concat(*parts))


def quality_scorecard(bronze: DataFrame, contract: Contract, entity: str, raw_columns: list[str]) -> DataFrame:
    """Per UTC landing date: files, bronze rows, rows silver rejects and repeated lines within a file."""
    typed_ok = required_present_raw(contract)
    tagged = bronze.select(
        "_source_file", utc_date("_landed_at").alias("landing_date"), typed_ok.alias("_ok"),
        line_digest(raw_columns).alias("_line"),
    )
    # Repeats: rows beyond the first copy of an identical line within one file.
    copies = tagged.groupBy("_source_file", "landing_date", "_line").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("_ok")).alias("_rej")
    )
    return copies.groupBy("landing_date").agg(
        F.countDistinct("_source_file").alias("files"),
        F.sum("_n").alias("bronze_rows"),
        F.sum("_rej").alias("rejected_rows"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
    ).select(
        F.lit(entity).alias("entity"), "landing_date", "files", "bronze_rows", "rejected_rows",
        "repeated_rows", (F.col("rejected_rows") / F.col("bronze_rows")).alias("reject_share"),
    )


def required_present_raw(contract: Contract) -> Column:
    """``required_present`` evaluated on raw text (casting each REQUIRED column inline)."""
    cond = F.lit(True)
    for c in contract.columns:
        if c.required:
            v = cast_to(q(c.name), c.type)
            ok = v.isNotNull() & ~F.isnan(v) if c.type == "FLOAT" else v.isNotNull()
            cond = cond & ok
    return cond


def content_fingerprint(columns: list[str]) -> tuple[Column, Column]:
    """Two independent row hashes; nulls are marked so (null, 'a') differs from ('a', null)."""
    parts = [F.coalesce(F.concat(F.lit("v"), q(c)), F.lit("n")) for c in columns]
    return F.xxhash64(*parts), F.hash(*parts)


def redelivered_files(raw: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """Files whose multiset of lines equals that of an earlier-landed file of the entity.

    A file's content is fingerprinted by the count and two order-free sums of row
    hashes; files are compared by fingerprint only, never pairwise.
    """
    h1, h2 = content_fingerprint(columns)
    per_file = raw.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(h1.cast("decimal(38,0)")).alias("_s1"),
        F.sum(h2.cast("long")).alias("_s2"),
    ).withColumn("file_name", base_name(F.col("source_file")))
    w = Window.partitionBy("rows", "_s1", "_s2").orderBy("landed_at", "file_name")
    firsts = per_file.select(
        "*",
        F.first("file_name").over(w).alias("original_file"),
        F.first("landed_at").over(w).alias("original_landed_at"),
    )
    return firsts.where(F.col("landed_at") > F.col("original_landed_at")).select(
        F.lit(entity).alias("entity"), "file_name", "original_file", "landed_at", "original_landed_at", "rows"
    )


def heavy_hitters(sales: DataFrame, share: float = 0.005, k: int = 2000) -> DataFrame:
    """Customers with at least ``share`` of all sales, from a Misra-Gries summary.

    Estimates undercount by at most N / (k + 1); reporting estimates of at least
    share * N - N / (k + 1) keeps every true heavy hitter and nothing below
    share * N - N / (k + 1). Estimates are centred by adding half the bound.
    """
    summary, n = misra_gries(sales, "cliente_id", k)
    if n == 0:
        return sales.sparkSession.createDataFrame([], "cliente_id int, approx_sales double, share double")
    slack = n / (k + 1)
    est = F.col("count").cast("double") + F.lit(slack / 2)
    return summary.where(F.col("count") >= F.lit(share * n - slack)).select(
        F.col("cliente_id").cast("int").alias("cliente_id"), est.alias("approx_sales"), (est / F.lit(n)).alias("share")
    )


def daily_active_customers_approx(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct buyers per date and month from HLL sketches; month sketches are unions of day sketches."""
    days = sales.groupBy(F.col("data_venda").alias("sale_date")).agg(F.hll_sketch_agg("cliente_id", lg_k).alias("_s"))
    months = days.groupBy(F.trunc("sale_date", "month").alias("_m")).agg(F.hll_union_agg("_s").alias("_ms"))
    return days.join(months, F.trunc(days["sale_date"], "month") == months["_m"]).select(
        "sale_date", hll_estimate("_s").alias("approx_customers"), hll_estimate("_ms").alias("approx_month_customers")
    )


def sale_value_quantiles(sales: DataFrame, key: Column, accuracy: int = 10000) -> DataFrame:
    """Per payment method: valid amounts and their 25/50/75/90/99th percentiles (Greenwald-Khanna)."""
    valid = F.col("valor_total").isNotNull() & ~F.isnan("valor_total")
    v = F.col("valor_total").cast("double")
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75, 0.9, 0.99], accuracy)
    return sales.where(valid).groupBy(key.alias("method")).agg(
        F.count(F.lit(1)).alias("rows"), qs.alias("_q")
    ).select("method", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90", "p99"])])
