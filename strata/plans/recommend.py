"""Product recommendations from what all customers have bought."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import salted_join
from strata.operators.ranking import global_position
from strata.plans.sales import WALK_IN
from strata.workspace import materialize


def recommend_products(sales: DataFrame, customers: DataFrame, last_day: date = date(2026, 5, 31), k: int = 10) -> DataFrame:
    """The ``k`` products with most buyers that each customer has not bought yet, best first.

    Learns from sales dated up to ``last_day``; the walk-in customer counts neither as a
    buyer nor as someone to advise. Every product has a place in one order by buyers, so
    a customer's list is the first free places beside those already bought: no customer
    is compared with the whole catalogue. ``score`` is the product's number of buyers.
    """
    sold = sales.where((F.col("data_venda") <= F.lit(last_day)) & F.col("produto_id").isNotNull() & (F.col("cliente_id") != WALK_IN))
    bought = materialize(sold.select("cliente_id", F.col("produto_id").alias("bought_id")).distinct())
    buyers = bought.groupBy(F.col("bought_id").alias("produto_id")).agg(F.count(F.lit(1)).cast("double").alias("score"))
    products = global_position(buyers, [F.col("score").desc(), "produto_id"], "place")
    catalogue = products.count()

    # Popular products and first places fill most rows, hence the salted joins.
    owned = salted_join(bought, products, "bought_id", "produto_id").groupBy("cliente_id").agg(
        F.collect_set("place").alias("owned")
    )
    people = customers.where(F.col("id") != WALK_IN).select(F.col("id").alias("cliente_id")).join(owned, "cliente_id", "left")
    taken = F.coalesce("owned", F.array().cast("array<bigint>"))
    first_places = F.sequence(F.lit(1).cast("bigint"), (F.size(taken) + k).cast("bigint"))
    free = F.filter(F.array_except(first_places, taken), lambda place: place <= catalogue)
    listed = people.select("cliente_id", F.posexplode(F.slice(free, 1, k)).alias("at", "free_place"))
    return salted_join(materialize(listed), products, "free_place", "place").select(
        "cliente_id", (F.col("at") + 1).cast("int").alias("rank"), "produto_id", "score"
    )
