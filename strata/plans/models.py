"""Models over current sales and customers, trained and scored with Spark ML.

Features are per-customer aggregates of current sales joined to the customer
table, so training data grows with customers, not with sales lines.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import state_std, status_std
from strata.plans.sales import WALK_IN, revenue
from strata.workspace import materialize

REFERENCE_DAY = date(2026, 7, 1)
LAST_SALE_DAY = date(2026, 6, 30)


def customer_features(sales: DataFrame, customers: DataFrame, reference: date = REFERENCE_DAY,
                      last_day: date = LAST_SALE_DAY) -> DataFrame:
    """Recency, frequency, monetary value, tenure and state per current customer (except walk-in).

    Customers without sales get frequency 0 and their tenure as recency.
    """
    per_customer = sales.where(F.col("data_venda") <= F.lit(last_day)).groupBy("cliente_id").agg(
        F.datediff(F.lit(reference), F.max("data_venda")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        revenue().alias("monetary"),
        F.datediff(F.lit(reference), F.min("data_venda")).alias("first_sale_days"),
    )
    base = customers.where(F.col("id") != WALK_IN).select(
        "id", "data_cadastro", F.coalesce(state_std(F.col("estado")), F.lit("unknown")).alias("state"),
        status_std(F.col("status")).alias("status_std"),
    )
    tenure = F.datediff(F.lit(reference), F.col("data_cadastro"))
    return base.join(per_customer.withColumnRenamed("cliente_id", "id"), "id", "left").select(
        "id", "status_std", "state",
        F.coalesce(tenure, F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce("recency_days", tenure, F.lit(0)).cast("double").alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).cast("double").alias("frequency"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
        F.coalesce("first_sale_days", F.lit(0)).cast("double").alias("first_sale_days"),
        F.col("frequency").isNull().cast("double").alias("no_sales"),
    )


def churn_model(sales: DataFrame, customers: DataFrame, seed: int = 7) -> DataFrame:
    """Predict inactive customers; ids divisible by 5 are held out for testing.

    Returns id, label (1 inactive, 0 active, null unlabelled), in_test and
    churn_probability for every current customer except the walk-in one.
    """
    feats = customer_features(sales, customers).withColumn(
        "label", F.when(F.col("status_std") == "inativo", 1).when(F.col("status_std") == "ativo", 0)
    ).withColumn("in_test", (F.col("id") % 5 == 0) & F.col("label").isNotNull())
    feats = materialize(feats)  # read by every boosting iteration
    numeric = ["recency_days", "frequency", "monetary", "tenure_days", "first_sale_days", "no_sales"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="state", outputCol="state_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_idx"], outputCols=["state_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "state_vec"], outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ])
    train = feats.where(F.col("label").isNotNull() & ~F.col("in_test")).withColumn("label", F.col("label").cast("double"))
    model = pipeline.fit(train)
    scored = model.transform(feats)
    return scored.select(
        "id", F.col("label").cast("int").alias("label"), "in_test",
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def revenue_forecast(daily: DataFrame, train_end: date = date(2026, 6, 2), horizon_days: int = 28,
                     half_life_days: int = 28) -> DataFrame:
    """Forecast daily revenue with a linear trend plus weekday effects.

    The model is fitted on all days up to ``train_end`` (days without sales count
    as 0), a day's weight halving every ``half_life_days``, and extrapolated over the horizon. Also returns
    the actual revenue and the naive same-weekday-last-week forecast.
    """
    from pyspark.ml.regression import LinearRegression

    spark = daily.sparkSession
    daily = materialize(daily.select("sale_date", "revenue"))
    start = daily.agg(F.min("sale_date")).first()[0] or train_end
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(train_end + timedelta(days=horizon_days)))).alias("sale_date")
    )
    series = calendar.join(daily.select("sale_date", "revenue"), "sale_date", "left").select(
        "sale_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.dayofweek("sale_date").alias("dow"),
        F.datediff("sale_date", F.lit(train_end)).cast("double").alias("t"),
    )
    dummies = [(F.col("dow") == k).cast("double").alias(f"d{k}") for k in range(2, 8)]
    design = VectorAssembler(inputCols=["t", *[f"d{k}" for k in range(2, 8)]], outputCol="features")
    rows = design.transform(series.select("*", *dummies))
    train = rows.where(F.col("sale_date") <= F.lit(train_end))
    weighted = train.withColumn("weight", F.pow(F.lit(2.0), F.col("t") / half_life_days))
    model = LinearRegression(featuresCol="features", labelCol="revenue", weightCol="weight", regParam=0.0).fit(weighted)
    naive = train.where(F.col("sale_date") > F.lit(train_end - timedelta(days=7))).select(
        "dow", F.col("revenue").alias("naive")
    )
    horizon = model.transform(rows.where(F.col("sale_date") > F.lit(train_end)))
    return horizon.join(naive, "dow").select(
        "sale_date", F.col("prediction").alias("forecast"), F.col("revenue").alias("actual"), "naive"
    )


def customer_segments(sales: DataFrame, customers: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means segments on standardised log recency, frequency, monetary value and tenure."""
    feats = customer_features(sales, customers).select(
        "id", "recency_days", "frequency", "monetary", "tenure_days",
        F.log1p("recency_days").alias("r"), F.log1p("frequency").alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("m"), F.log1p("tenure_days").alias("t"),
    )
    feats = materialize(feats)  # read by every k-means iteration
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m", "t"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        F.col("id").alias("cliente_id"), F.col("segment").cast("int").alias("segment"),
        F.col("recency_days").cast("int").alias("recency_days"), F.col("frequency").cast("long").alias("frequency"),
        "monetary", F.col("tenure_days").cast("int").alias("tenure_days"),
    )
