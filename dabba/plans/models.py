"""Learned models: delivery-time prediction and cancellation risk, as Spark ML pipelines.

Both split by time at a cutoff: training rows come strictly before it and
scored rows on or after it, so no later information leaks into training.
What a row knows of its restaurant's and rider's speed, or of its customer's
cancellations, comes from earlier days alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions.expressions import CANCELLED, DELIVERED, is_status, wall_clock
from dabba.session import run_dir, shared_dir
from dabba.sources.tables import Tables, table_path

# Training cutoff of both models: the feed period starts here.
DEFAULT_CUTOFF = dt.datetime(2024, 11, 1)


ETA_NUMERIC = ["distance", "estimated_time", "delivery_fee", "restaurant_mean", "rider_mean"]


# Delivery-time model ----------------------------------------------------------


def eta_rows(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered attempts with their order's time and restaurant."""
    return (
        deliveries.where(is_status("delivery_status", DELIVERED))
        .join(orders.select("order_id", "order_date", "restaurant_id", "total_amount"), "order_id")
        .withColumn("hour", F.hour("order_date").cast("double"))
        .withColumn("weekday", F.dayofweek("order_date").cast("double"))
        .withColumn("vehicle", F.coalesce("vehicle_type", F.lit("unknown")))
    )


def _earlier_days(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """(key, day) with how often ``value`` was known on the key's earlier days, and its mean.

    Rows are added up per day first, so that even the busiest restaurant has
    one short row a day to run through.
    """
    by_day = rows.where(F.col(key).isNotNull()).groupBy(key, "day").agg(
        F.count(value).alias("_n"), F.sum(F.col(value).cast("double")).alias("_sum")
    )
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known, total = F.coalesce(F.sum("_n").over(before), F.lit(0)), F.sum("_sum").over(before)
    return by_day.select(key, "day", known.cast("double").alias(f"{name}_n"), F.try_divide(total, known).alias(name))


def _eta_features(rows: DataFrame) -> DataFrame:
    """Features of every row; its restaurant's and rider's mean times come from earlier days only."""
    rows = rows.withColumn("day", F.to_date("order_date"))
    restaurant = _earlier_days(rows, "restaurant_id", "delivery_time", "restaurant_mean")
    rider = _earlier_days(rows, "delivery_person_id", "delivery_time", "rider_mean")
    return (
        rows.join(restaurant, ["restaurant_id", "day"], "left")
        .join(rider, ["delivery_person_id", "day"], "left")
        .select(
            "delivery_id",
            "order_date",
            F.col("delivery_time").cast("double").alias("label"),
            "hour",
            "weekday",
            "vehicle",
            *[F.col(c).cast("double").alias(c) for c in ETA_NUMERIC],
        )
    )


def eta_pipeline() -> Pipeline:
    imputed = [f"{c}_f" for c in ETA_NUMERIC]
    return Pipeline(
        stages=[
            Imputer(inputCols=ETA_NUMERIC, outputCols=imputed, strategy="median"),
            StringIndexer(inputCol="vehicle", outputCol="vehicle_ix", handleInvalid="keep"),
            VectorAssembler(inputCols=[*imputed, "hour", "weekday", "vehicle_ix"], outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=40, maxDepth=5, seed=7),
        ]
    )


def delivery_eta_model(
    orders: DataFrame, deliveries: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, model_path: str | None = None
) -> DataFrame:
    """Train on Delivered attempts before ``cutoff``; predict minutes for those on or after it.

    Returns (delivery_id, predicted_time); with ``model_path`` the fitted
    pipeline and its cutoff are saved there.
    """
    shared_dir(orders.sparkSession)
    rows = _eta_features(eta_rows(orders, deliveries)).checkpoint()
    model = eta_pipeline().fit(rows.where(F.col("label").isNotNull() & (F.col("order_date") < wall_clock(cutoff))))
    if model_path:
        save_model(model, model_path, cutoff)
    predicted = model.transform(rows.where(F.col("order_date") >= wall_clock(cutoff)))
    return predicted.select("delivery_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_time"))


def save_model(model: PipelineModel, path: str, cutoff: dt.datetime) -> None:
    """Save a fitted pipeline with the training cutoff beside it."""
    model.write().overwrite().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(cutoff,)], "training_cutoff timestamp_ntz").write.mode("overwrite").parquet(
        f"{path}/training"
    )


# Cancellation-risk model ------------------------------------------------------

QUOTED = ["quoted_minutes", "kitchen_queue", "riders_nearby", "payment_retries"]
CANCEL_NUMERIC = ["log_amount", "rating", "cancel_share_n", "cancel_share", *QUOTED]


def _cancel_rows(customers: DataFrame, restaurants: DataFrame, orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Features of every dated order; a customer's record comes from earlier days only."""
    rows = (
        orders.where(F.col("order_date").isNotNull())
        .join(restaurants.select("restaurant_id", "rating", "cuisine_type"), "restaurant_id", "left")
        .join(customers.select("customer_id").withColumn("_known", F.lit(1)), "customer_id", "left")
        .join(quotes.select("order_id", *QUOTED), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "status",
            F.when(is_status("status", CANCELLED), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
            F.log1p(F.col("total_amount").cast("double")).alias("log_amount"),
            F.col("rating").cast("double").alias("rating"),
            F.coalesce(F.lower(F.trim("cuisine_type")), F.lit("unknown")).alias("cuisine"),
            F.coalesce("payment_mode", F.lit("unknown")).alias("payment"),
            F.hour("order_date").cast("string").alias("hour"),
            F.dayofweek("order_date").cast("string").alias("weekday"),
            F.coalesce("_known", F.lit(0)).cast("double").alias("known_customer"),
            F.to_date("order_date").alias("day"),
            F.when(F.col("status").isNotNull(), is_status("status", CANCELLED).cast("double")).alias("known_label"),
            *[F.col(name).cast("double").alias(name) for name in QUOTED],
        )
    )
    return rows.join(_earlier_days(rows, "customer_id", "known_label", "cancel_share"), ["customer_id", "day"], "left")


def cancel_pipeline() -> Pipeline:
    categorical = ["cuisine", "payment", "hour", "weekday"]
    imputed = [f"{c}_f" for c in CANCEL_NUMERIC]
    return Pipeline(
        stages=[
            Imputer(inputCols=CANCEL_NUMERIC, outputCols=imputed, strategy="median"),
            StringIndexer(
                inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical]),
            VectorAssembler(
                inputCols=[*imputed, "known_customer", *[f"{c}_oh" for c in categorical]], outputCol="features"
            ),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )


def cancellation_risk_model(
    customers: DataFrame,
    restaurants: DataFrame,
    orders: DataFrame,
    quotes: DataFrame,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Learn the chance that an order is cancelled from orders before ``cutoff``; score later orders.

    Training uses orders with a status; every later order with a date is
    scored.  Returns (order_id, cancel_probability).
    """
    shared_dir(orders.sparkSession)
    rows = _cancel_rows(customers, restaurants, orders, quotes).checkpoint()
    model = cancel_pipeline().fit(rows.where(F.col("status").isNotNull() & (F.col("order_date") < wall_clock(cutoff))))
    if model_path:
        save_model(model, model_path, cutoff)
    scored = model.transform(rows.where(F.col("order_date") >= wall_clock(cutoff)))
    return scored.select("order_id", vector_to_array("probability")[1].alias("cancel_probability"))


def run_delivery_eta_model(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = run_dir(spark, "delivery_eta_model")
    predictions = delivery_eta_model(t.food_orders, t.deliveries, model_path=out)
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def run_cancellation_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = run_dir(spark, "cancellation_risk_model")
    scores = cancellation_risk_model(
        t.customers, t.restaurants, t.food_orders, spark.read.parquet(table_path(root, "order_quotes")), model_path=out
    )
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
