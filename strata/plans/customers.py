"""Customer jobs: standardisation, contact checks, identity resolution, cohorts.

Current customers are one row per id (``current.latest_customers``). Sales are
always reduced to one row per customer (or customer and month) before they meet
the customer table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators.components import connected_components
from strata.plans.sales import WALK_IN, valid_amount
from strata.workspace import materialize


def standardize(customers: DataFrame) -> DataFrame:
    """Canonical names, cities, e-mail, phone, state and status per customer id."""
    return customers.select(
        "id",
        text.proper_name(F.col("nome")).alias("nome_std"),
        text.proper_name(F.col("cidade")).alias("cidade_std"),
        text.email_std(F.col("email")).alias("email_std"),
        text.phone_std(F.col("telefone")).alias("phone_std"),
        text.state_std(F.col("estado")).alias("estado_std"),
        text.status_std(F.col("status")).alias("status_std"),
    )


def contact_validation(customers: DataFrame) -> DataFrame:
    """Customers whose e-mail or phone fails the shape rules, with a flag per contact."""
    checked = customers.select(
        "id", "email", "telefone",
        text.email_ok(F.col("email")).alias("email_ok"),
        text.phone_ok(F.col("telefone")).alias("phone_ok"),
    )
    return checked.where(~F.coalesce("email_ok", F.lit(True)) | ~F.coalesce("phone_ok", F.lit(True)))


def resolve_entities(customer_rows: DataFrame, current_ids: DataFrame) -> DataFrame:
    """Group customer ids linked, transitively, by a shared e-mail or phone.

    Every id is linked to the smallest id that uses the same contact, and the
    connected groups of those links are the persons, however long the chains.
    Returns one row per current id: id, person_id (smallest id of its group) and
    group_size (current ids in the group).
    """
    contacts = F.array(
        F.concat(F.lit("e:"), text.email_std(F.col("email"))), F.concat(F.lit("p:"), text.phone_std(F.col("telefone")))
    )
    uses = customer_rows.select("id", F.explode(contacts).alias("contact")).where(F.col("contact").isNotNull()).distinct()
    uses = materialize(uses)
    first = uses.groupBy("contact").agg(F.min("id").alias("first_id"))
    groups = connected_components(uses.join(first, "contact").select("id", "first_id"), "id", "first_id")
    people = current_ids.select("id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("person_id")
    )
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(sizes, "person_id").select("id", "person_id", "group_size")


def golden_records(people: DataFrame, std: DataFrame, customers: DataFrame) -> DataFrame:
    """One record per person: attributes from the latest-updated member that has them."""
    members = people.join(std, "id").join(customers.select("id", "updated_at", "data_cadastro"), "id")
    recency = F.struct(F.col("updated_at"), -F.col("id"))
    attrs = ["nome_std", "email_std", "phone_std", "cidade_std", "estado_std", "status_std"]
    return members.groupBy("person_id").agg(
        F.array_sort(F.collect_list("id")).alias("member_ids"),
        *[F.max_by(F.col(a), F.when(F.col(a).isNotNull(), recency)).alias(a) for a in attrs],
        F.min("data_cadastro").alias("first_signup"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Per month and (from, to) status pair: transitions between consecutive customer versions."""
    status = F.coalesce(F.lower(F.trim(F.col("status"))), F.lit("unknown"))
    w = Window.partitionBy("id").orderBy("version")
    steps = history.select(
        "id", "valid_from", status.alias("to_status"), F.lag(status).over(w).alias("from_status")
    ).where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    month = F.trunc(F.to_date(F.to_utc_timestamp(F.col("valid_from"), F.current_timezone())), "month")
    return steps.groupBy(month.alias("month"), "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("id").alias("customers")
    )


def signup_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per sign-up month cohort and months since sign-up: cohort size, active buyers and retention."""
    cohort = customers.where(F.col("id") != WALK_IN).select(
        F.col("id").alias("cliente_id"), F.trunc("data_cadastro", "month").alias("cohort")
    )
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = sales.select("cliente_id", F.trunc("data_venda", "month").alias("m")).distinct()
    joined = active.join(cohort, "cliente_id").withColumn(
        "months_since", F.months_between("m", "cohort").cast("int")
    ).where(F.col("months_since") >= 0)
    counts = joined.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def first_purchase_lag(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per sign-up month: buyers and the days from sign-up to first purchase (mean, min, max, same-day share)."""
    first = sales.groupBy("cliente_id").agg(F.min("data_venda").alias("first_sale"))
    c = customers.where(F.col("id") != WALK_IN).select(F.col("id").alias("cliente_id"), "data_cadastro")
    lags = first.join(c, "cliente_id").withColumn("lag", F.datediff("first_sale", "data_cadastro"))
    return lags.groupBy(F.trunc("data_cadastro", "month").alias("cohort")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.avg("lag").alias("avg_lag_days"),
        F.min("lag").cast("int").alias("min_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        (F.count_if(F.col("lag") == 0) / F.count(F.lit(1))).alias("same_day_share"),
    )


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids with current sales but no current customer record, with their sales summary."""
    per_customer = sales.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("data_venda").alias("first_sale"),
        F.max("data_venda").alias("last_sale"),
        F.coalesce(F.sum(F.when(valid_amount(), F.col("valor_total").cast("double"))), F.lit(0.0)).alias("total_value"),
    )
    ids = customers.select(F.col("id").alias("cliente_id"))
    return per_customer.join(ids, "cliente_id", "left_anti")


def customers_without_sales(sales: DataFrame, customers: DataFrame, as_of: date = date(2026, 6, 30)) -> DataFrame:
    """Current customers with no current sale, with days since sign-up."""
    buyers = sales.select(F.col("cliente_id").alias("id")).distinct()
    return customers.join(buyers, "id", "left_anti").select(
        "id", "nome", "email", "status", "data_cadastro",
        F.datediff(F.lit(as_of), "data_cadastro").alias("days_since_signup"),
    )


def customer_survival(sales: DataFrame, std: DataFrame, stopped_before: date = date(2026, 4, 1)) -> DataFrame:
    """Per state: the estimated share of customers still buying n months after their first purchase.

    A customer whose last sale is before ``stopped_before`` has stopped; how long the
    others go on is not known yet, so they count only for the months seen so far (a
    product-limit estimate). ``std`` holds standardised customers; the walk-in customer is left out.
    """
    months = lambda day: F.year(day) * 12 + F.month(day)
    bought = sales.where(F.col("cliente_id") != WALK_IN).groupBy("cliente_id").agg(
        F.min("data_venda").alias("first"), F.max("data_venda").alias("last")
    )
    states = std.select(F.col("id").alias("cliente_id"), F.col("estado_std").alias("estado"))
    lives = bought.join(states, "cliente_id", "left").select(
        F.coalesce("estado", F.lit("unknown")).alias("estado"), (months("last") - months("first")).alias("months"),
        (F.col("last") < F.lit(stopped_before)).alias("stopped"),
    )
    # From here on, one row per state and month.
    ended = lives.groupBy("estado", "months").agg(F.count(F.lit(1)).alias("customers"), F.count_if("stopped").alias("stopped"))
    every = ended.groupBy("estado").agg(F.max("months").alias("longest")).select(
        "estado", F.explode(F.sequence(F.lit(0), "longest")).alias("months")
    )
    filled = every.join(ended, ["estado", "months"], "left").na.fill(0, ["customers", "stopped"])
    in_state = Window.partitionBy("estado").orderBy("months")
    at_risk = filled.withColumn("at_risk", F.sum("customers").over(in_state.rowsBetween(0, Window.unboundedFollowing)))
    going_on = F.product(1 - F.col("stopped") / F.col("at_risk")).over(in_state.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("estado", "months", "at_risk", "stopped", going_on.alias("survival"))
