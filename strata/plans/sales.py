"""Sales reports over current sales (one row per sale id, see ``current.latest_sales``).

Revenue is always the sum of ``valor_total`` widened to double, ignoring nulls
and NaN, and 0 when nothing is left. Refunds (negative amounts) count as they
are. Reports that meet the customer table pre-aggregate sales per customer
first, so the walk-in customer, who holds a large share of all sales, reaches
the join as a handful of rows rather than a hot key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import PIVOT_METHODS, method_key, pivot_method
from strata.operators.ranking import global_position
from strata.operators.stats import exact_median
from strata.workspace import materialize

WALK_IN = 1


def valid_amount(col: str = "valor_total") -> Column:
    """True when the amount is neither null nor NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def revenue(col: str = "valor_total") -> Column:
    """Sum of amounts as double, nulls and NaN ignored, 0 when none."""
    return F.coalesce(F.sum(F.when(valid_amount(col), F.col(col).cast("double"))), F.lit(0.0))


def month_of(col: str) -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(col), "month")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or null when den is null or 0."""
    return F.when(den.isNotNull() & (den != 0), num / den)


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Per sale date: sales, revenue, units, distinct customers and average ticket (over valid amounts)."""
    return sales.groupBy(F.col("data_venda").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("sales"),
        revenue().alias("revenue"),
        F.coalesce(F.sum(F.col("quantidade").cast("long")), F.lit(0)).alias("units"),
        F.countDistinct("cliente_id").alias("customers"),
        safe_ratio(
            F.sum(F.when(valid_amount(), F.col("valor_total").cast("double"))),
            F.count_if(valid_amount()),
        ).alias("avg_ticket"),
    )


def revenue_by_payment_method(sales: DataFrame) -> DataFrame:
    # Normalise the (few) distinct raw method texts per month, not every row.
    """Per month and normalised payment method: sales, revenue and the method's share of the month."""
    per_raw = sales.groupBy(month_of("data_venda").alias("month"), "metodo_pagto").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.when(valid_amount(), F.col("valor_total").cast("double"))).alias("revenue"),
    )
    per_method = per_raw.groupBy("month", method_key(F.col("metodo_pagto")).alias("method")).agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per_method.withColumn("share", safe_ratio(F.col("revenue"), month_total))


def payment_method_pivot(sales: DataFrame) -> DataFrame:
    """Monthly revenue with one column per main payment method, the rest as other, and the total."""
    per_raw = sales.groupBy(month_of("data_venda").alias("month"), "metodo_pagto").agg(
        F.sum(F.when(valid_amount(), F.col("valor_total").cast("double"))).alias("revenue")
    )
    keyed = per_raw.withColumn("bucket", pivot_method(method_key(F.col("metodo_pagto"))))
    columns = [*PIVOT_METHODS, "other"]
    wide = keyed.groupBy("month").pivot("bucket", columns).agg(F.sum("revenue"))
    filled = wide.select("month", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns])
    total = sum((F.col(c) for c in columns[1:]), F.col(columns[0]))
    return filled.withColumn("total", total)


def sales_per_customer_month(sales: DataFrame) -> DataFrame:
    """Pre-aggregate: one row per customer and month with sales and revenue."""
    return sales.groupBy("cliente_id", month_of("data_venda").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.when(valid_amount(), F.col("valor_total").cast("double"))).alias("revenue"),
    )


def with_state(per_customer: DataFrame, customers_std: DataFrame) -> DataFrame:
    """Attach the customer's standardised state: 'walk_in' for customer 1, 'unknown' if absent."""
    states = customers_std.select(F.col("id").alias("cliente_id"), "estado_std")
    joined = per_customer.join(states, "cliente_id", "left")
    state = (
        F.when(F.col("cliente_id") == WALK_IN, F.lit("walk_in"))
        .when(F.col("estado_std").isNull(), F.lit("unknown"))
        .otherwise(F.col("estado_std"))
    )
    return joined.withColumn("state", state)


def revenue_by_state(sales: DataFrame, customers_std: DataFrame) -> DataFrame:
    """Per month and customer state ('walk_in' for customer 1, 'unknown' without a state): sales, customers, revenue."""
    rows = with_state(sales_per_customer_month(sales), customers_std)
    return rows.groupBy("month", "state").agg(
        F.sum("sales").alias("sales"),
        F.countDistinct("cliente_id").alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def state_month_rollup(sales: DataFrame, customers_std: DataFrame) -> DataFrame:
    """Revenue and sales by state and month with state, month and grand-total subtotals (a cube)."""
    rows = with_state(sales_per_customer_month(sales), customers_std)
    cube = rows.cube("state", "month").agg(
        F.grouping_id().alias("_g"),
        F.sum("sales").alias("sales"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("state_month"))
        .when(F.col("_g") == 1, F.lit("state"))
        .when(F.col("_g") == 2, F.lit("month"))
        .otherwise(F.lit("total"))
    )
    return cube.select(level.alias("level"), "state", "month", "sales", "revenue")


def top_customers(sales: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the most revenue (walk-in excluded), ranked, with their share of all revenue."""
    per_customer = materialize(sales.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.when(valid_amount(), F.col("valor_total").cast("double"))).alias("_rev")
    )).select("cliente_id", "sales", F.coalesce("_rev", F.lit(0.0)).alias("revenue"), "_rev")
    # The grand total from the per-customer sums: one number.
    total = per_customer.agg(F.coalesce(F.sum("_rev"), F.lit(0.0)).alias("t")).first()["t"]
    per_customer = per_customer.drop("_rev")
    top = (
        per_customer.where(F.col("cliente_id") != WALK_IN)
        .orderBy(F.col("revenue").desc(), F.col("cliente_id").asc())
        .limit(k)
    )
    names = customers.select(F.col("id").alias("cliente_id"), "nome")
    ranked = top.join(names, "cliente_id", "left").withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("cliente_id").asc())).cast("int"),
    )
    return ranked.select(
        "rank", "cliente_id", "nome", "sales", "revenue",
        safe_ratio(F.col("revenue"), F.lit(total)).alias("share"),
    )


def monthly_revenue_growth(sales: DataFrame) -> DataFrame:
    """Every month from the first to the last sale, with revenue, the previous month and growth."""
    monthly = materialize(sales.groupBy(month_of("data_venda").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), revenue().alias("revenue")
    ))
    months = monthly.agg(
        F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month")
    )
    full = months.join(monthly, "month", "left").select(
        "month",
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return full.withColumn("prev_revenue", prev).withColumn(
        "growth", safe_ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    )


def customer_running_revenue(sales: DataFrame) -> DataFrame:
    """Per customer and sale date: that day's revenue, cumulative revenue and purchases so far."""
    per_day = sales.groupBy("cliente_id", F.col("data_venda").alias("sale_date")).agg(
        revenue().alias("day_revenue"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("cliente_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "cliente_id", "sale_date", "day_revenue",
        F.sum("day_revenue").over(w).alias("cumulative_revenue"),
        F.sum("_n").over(w).alias("purchases_to_date"),
    )


def customer_rfm(sales: DataFrame, reference: date = date(2026, 7, 1)) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 quintile scores (5 is best)."""
    per_customer = materialize(sales.where(F.col("cliente_id") != WALK_IN).groupBy("cliente_id").agg(
        F.datediff(F.lit(reference), F.max("data_venda")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        revenue().alias("monetary"),
    ))
    n = per_customer.count()
    scored = per_customer
    for score, order in (
        ("r_score", [F.col("recency_days").desc(), F.col("cliente_id").asc()]),
        ("f_score", [F.col("frequency").asc(), F.col("cliente_id").asc()]),
        ("m_score", [F.col("monetary").asc(), F.col("cliente_id").asc()]),
    ):
        scored = global_position(scored, order, "_p").withColumn(
            score, (F.lit(1) + F.floor(F.lit(5) * (F.col("_p") - 1) / F.lit(max(n, 1)))).cast("int")
        ).drop("_p")
    return scored.select(
        "cliente_id", F.col("recency_days").cast("int").alias("recency_days"),
        "frequency", "monetary", "r_score", "f_score", "m_score",
    )


def new_vs_returning_daily(sales: DataFrame) -> DataFrame:
    """Per sale date: buyers, first-time buyers, returning buyers and the revenue of first-time buyers."""
    per_day = sales.where(F.col("cliente_id") != WALK_IN).groupBy(
        "cliente_id", F.col("data_venda").alias("sale_date")
    ).agg(revenue().alias("rev"))
    first = F.min("sale_date").over(Window.partitionBy("cliente_id"))
    flagged = per_day.withColumn("_new", F.col("sale_date") == first)
    return flagged.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if("_new").alias("new_buyers"),
        (F.count(F.lit(1)) - F.count_if("_new")).alias("returning_buyers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("rev"))), F.lit(0.0)).alias("new_revenue"),
    )


def product_sales_summary(sales: DataFrame) -> DataFrame:
    """Per product: sales, units, revenue, distinct buyers and average unit price."""
    priced = valid_amount() & (F.col("quantidade") > 0)
    return sales.where(F.col("produto_id").isNotNull()).groupBy("produto_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum(F.col("quantidade").cast("long")), F.lit(0)).alias("units"),
        revenue().alias("revenue"),
        F.countDistinct("cliente_id").alias("buyers"),
        safe_ratio(
            F.sum(F.when(priced, F.col("valor_total").cast("double"))),
            F.sum(F.when(priced, F.col("quantidade").cast("double"))),
        ).alias("avg_unit_price"),
    )


def unit_price_outliers(sales: DataFrame, k: float = 5.0) -> DataFrame:
    """Sales whose unit price is non-positive or more than k median absolute deviations from the product median."""
    considered = sales.where(
        F.col("produto_id").isNotNull() & (F.col("quantidade") > 0) & valid_amount()
    ).select("id", "produto_id", (F.col("valor_total").cast("double") / F.col("quantidade")).alias("unit_price"))
    considered = materialize(considered)
    # Exact medians from per-value counts (no group is held whole in one buffer).
    med = exact_median(considered, ["produto_id"], "unit_price", "product_median")
    dev = considered.join(med, "produto_id").withColumn(
        "_abs", F.abs(F.col("unit_price") - F.col("product_median"))
    )
    mad = exact_median(dev, ["produto_id"], "_abs", "_mad")
    scored = dev.join(mad, "produto_id")
    flag = (F.col("unit_price") <= 0) | ((F.col("_mad") > 0) & (F.col("_abs") > k * F.col("_mad")))
    return scored.where(flag).select(
        "id", "produto_id", "unit_price", "product_median",
        F.when(F.col("_mad") > 0, (F.col("unit_price") - F.col("product_median")) / F.col("_mad")).alias("deviation"),
    )


def stratified_day_sample(sales: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Exactly ceil(n * fraction) sales per sale date, chosen by a seeded hash order.

    All sales get their position by date and hash from one range-partitioned sort;
    a date's first positions are its sample, so a large date is sorted by many tasks.
    """
    columns = ["data_venda", "id", "cliente_id", "valor_total"]
    placed = global_position(sales.select(*columns), ["data_venda", F.xxhash64(F.lit(seed), F.col("id")), "id"], "_at")
    days = placed.groupBy("data_venda").agg(
        F.min("_at").alias("_first"), F.ceil(F.count(F.lit(1)) * F.lit(fraction)).alias("_k")
    )
    return placed.join(days, "data_venda").where(F.col("_at") < F.col("_first") + F.col("_k")).select(
        F.col("data_venda").alias("sale_date"), "id", "cliente_id", "valor_total"
    )


def daily_volume_anomalies(sales: DataFrame, window_days: int = 28, z: float = 3.0) -> DataFrame:
    """Per sale date: sales against the mean and spread of the previous four weeks, flagged when |z| > 3."""
    counts = materialize(sales.groupBy(F.col("data_venda").alias("sale_date")).agg(F.count(F.lit(1)).alias("sales")))
    days = counts.agg(
        F.explode(F.sequence(F.min("sale_date"), F.max("sale_date"))).alias("sale_date")
    )
    dense = days.join(counts, "sale_date", "left").select(
        "sale_date", F.coalesce("sales", F.lit(0)).cast("long").alias("sales")
    )
    # One row per calendar day: a bounded series, so one ordered window is fine.
    w = Window.orderBy("sale_date")
    trailing = w.rowsBetween(-window_days, -1)
    stats = dense.select(
        "sale_date", "sales",
        F.row_number().over(w).alias("_i"),
        F.avg("sales").over(trailing).alias("trailing_mean"),
        F.stddev_pop("sales").over(trailing).alias("trailing_std"),
    ).where(F.col("_i") > window_days)
    zs = safe_ratio(F.col("sales") - F.col("trailing_mean"), F.col("trailing_std"))
    return stats.select(
        "sale_date", "sales", "trailing_mean", "trailing_std", zs.alias("z_score"),
        F.coalesce(F.abs(zs) > z, F.lit(False)).alias("anomaly"),
    )


def co_purchased_products(sales: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Product pairs bought together by one customer on one day, in at least ``min_baskets`` baskets.

    Each product of a basket is paired with the later ones, and pairs are counted
    in every task before they are shuffled.
    """
    baskets = materialize(
        sales.where(F.col("produto_id").isNotNull() & (F.col("cliente_id") != WALK_IN))
        .groupBy("cliente_id", "data_venda")
        .agg(F.array_sort(F.collect_set("produto_id")).alias("items"))
    )
    first = baskets.select("items", F.posexplode("items").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.where(F.col("baskets") >= min_baskets).withColumn("support", F.col("baskets") / F.lit(max(baskets.count(), 1)))


def revenue_restatement(versions: DataFrame, known_months: list[date]) -> DataFrame:
    """Each sale month's sales and revenue as they were known at the end of every later month.

    ``versions`` has the version of a sale that held at the end of each month in which
    one of its files landed: id, data_venda, valor_total and ``known_month``. A version
    adds to its sale month from then on, and takes back what it replaces; running sums
    over ``known_months`` then give every state at once.
    """
    # Decimals cancel exactly when an amount is taken back.
    amount = F.coalesce(F.when(valid_amount(), F.col("valor_total").cast("double").cast("decimal(30,9)")), F.lit(0))
    states = versions.select("id", "known_month", month_of("data_venda").alias("sale_month"), amount.alias("amount"))
    of_sale = Window.partitionBy("id").orderBy("known_month")
    before = lambda name: F.lag(name).over(of_sale).alias(f"old_{name}")
    steps = states.select("*", before("sale_month"), before("amount"))
    changes = steps.select("sale_month", "known_month", F.lit(1).alias("n"), "amount").unionAll(
        steps.where("old_sale_month is not null").select("old_sale_month", "known_month", F.lit(-1), -F.col("old_amount"))
    )
    sums = changes.groupBy("sale_month", "known_month").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("n").alias("added")
    )
    months = F.array(*[F.lit(month) for month in sorted(known_months)])
    grid = sums.where("added > 0").groupBy("sale_month").agg(F.min("known_month").alias("first")).select(
        "sale_month", F.explode(F.filter(months, lambda month: month >= F.col("first"))).alias("known_month")
    )
    of_month = Window.partitionBy("sale_month").orderBy("known_month")
    known = grid.join(sums, ["sale_month", "known_month"], "left").select(
        "sale_month", "known_month", F.coalesce(F.sum("n").over(of_month), F.lit(0)).alias("sales"),
        F.coalesce(F.sum("amount").over(of_month), F.lit(0)).cast("double").alias("revenue"),
    )
    return known.withColumn("prev_revenue", F.lag("revenue").over(of_month))
