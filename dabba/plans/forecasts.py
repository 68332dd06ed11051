"""Looking ahead: orders per city and day, and customers who will stop ordering.

Both use only what happened before their cutoff.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions.expressions import CANCELLED, city, count_where, is_status, wall_clock
from dabba.plans.models import save_model
from dabba.session import run_dir, shared_dir
from dabba.sources.tables import Tables

DEMAND_CUTOFF = dt.date(2024, 12, 4)
CHURN_CUTOFF = dt.datetime(2024, 11, 2)

# A city's level comes from its last four weeks, the weekday pattern of all
# cities from three times as long.
LEVEL_DAYS = 28
PATTERN_DAYS = 84
# Of the growth from one four weeks to the next, so much is expected to last.
LASTING_GROWTH = 0.5


def city_demand_forecast(
    customers: DataFrame, orders: DataFrame, cutoff: dt.date = DEMAND_CUTOFF, horizon: int = 28
) -> DataFrame:
    """Expected orders for every city with an earlier order and each of the ``horizon`` days from ``cutoff`` on.

    Level of the city, times the weekday's share, times the growth of all
    cities together.  A small city's own weekdays and growth would be noise.
    """
    start = F.lit(cutoff)
    located = customers.select("customer_id", city("location").alias("city")).where("city IS NOT NULL")
    ago = F.datediff(start, "order_date")
    daily = (
        orders.where(F.col("order_date") < wall_clock(dt.datetime.combine(cutoff, dt.time())))
        .join(located, "customer_id").groupBy("city", ago.alias("ago")).agg(F.count(F.lit(1)).alias("orders"))
    )

    def within(first: int, last: int):
        return F.sum(F.when(F.col("ago").between(first, last), F.col("orders")).otherwise(0))

    levels = daily.groupBy("city").agg((within(1, LEVEL_DAYS) / LEVEL_DAYS).alias("level"))
    weekday = F.pmod(-F.col("ago"), F.lit(7))
    pattern = daily.where(F.col("ago") <= PATTERN_DAYS).groupBy(weekday.alias("weekday")).agg(F.sum("orders").alias("orders"))
    shares = pattern.agg(F.map_from_entries(F.collect_list(F.struct("weekday", "orders"))).alias("orders"), F.sum("orders").alias("all"))
    growth = daily.agg(F.try_divide(within(1, LEVEL_DAYS), within(LEVEL_DAYS + 1, 2 * LEVEL_DAYS)).alias("growth"))

    days = levels.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
    known = days.withColumns({"shares": shares.select(F.struct("*")).scalar(), "growth": growth.scalar()})
    share = F.try_divide(F.coalesce(F.try_element_at("shares.orders", F.col("ahead") % 7), F.lit(0)) * 7, F.col("shares.all"))
    steady = F.least(F.greatest(F.coalesce("growth", F.lit(1.0)), F.lit(0.5)), F.lit(2.0)) - 1
    trend = 1 + LASTING_GROWTH * steady * (F.col("ahead") + LEVEL_DAYS / 2) / LEVEL_DAYS
    return known.select(
        "city", F.date_add(start, F.col("ahead")).alias("order_day"),
        F.greatest(F.col("level") * F.coalesce(share, F.lit(1.0)) * trend, F.lit(0.0)).alias("expected_orders"),
    )


def write_forecast(forecast: DataFrame, cutoff: dt.date, path: str) -> None:
    """Write a forecast into the partition of its cutoff, replacing an earlier one."""
    forecast.withColumn("cutoff", F.lit(cutoff)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("cutoff").parquet(path)


RECENT_DAYS = (30, 60, 120)
CHURN_FEATURES = ["silence", "silence_in_gaps", "pace", "none_expected", "all_orders", "cancelled", *[f"last_{n}" for n in RECENT_DAYS]]


def churn_rows(customers: DataFrame, orders: DataFrame, moment: dt.datetime, horizon: dt.timedelta) -> DataFrame:
    """What was known at ``moment`` of each customer with an order before it.

    ``pace`` is the orders a customer of that age places in ``horizon``, and
    ``none_expected`` the chance of none if they came at random.
    """
    now = wall_clock(moment)
    days = F.timestamp_diff("HOUR", F.col("order_date"), now) / 24
    past = orders.where(F.col("order_date") < now).withColumn("days", days).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("days").alias("newest"), F.max("days").alias("oldest"),
        count_where(is_status("status", CANCELLED)).alias("n_cancelled"),
        *[F.log1p(count_where(F.col("days") < n)).alias(f"last_{n}") for n in RECENT_DAYS],
    )
    pace = (F.col("n") + 0.5) / (F.col("oldest") + 60) * (horizon.total_seconds() / 86_400)
    return customers.select("customer_id").join(past, "customer_id").select(
        "customer_id", F.log1p("newest").alias("silence"), F.log1p("n").alias("all_orders"),
        F.log1p(F.col("newest") * (F.col("n") + 1) / (F.col("oldest") + 30)).alias("silence_in_gaps"),
        F.log(pace).alias("pace"), F.exp(-pace).alias("none_expected"), (F.col("n_cancelled") / F.col("n")).alias("cancelled"),
        *[f"last_{n}" for n in RECENT_DAYS],
    )


def customer_churn_model(
    customers: DataFrame, orders: DataFrame, cutoff: dt.datetime = CHURN_CUTOFF,
    horizon: dt.timedelta = dt.timedelta(days=60), snapshots: int = 3, model_path: str | None = None,
) -> DataFrame:
    """The chance that a customer places no order within ``horizon`` after ``cutoff``.

    Learnt at earlier moments, each a horizon apart: what was known of the
    customers then, and whether they ordered before the next moment.  Returns
    (customer_id, churn_probability); with ``model_path`` the fitted model and
    its cutoff are saved there.
    """
    shared_dir(orders.sparkSession)

    def learnt_at(moment: dt.datetime) -> DataFrame:
        after = (F.col("order_date") >= wall_clock(moment)) & (F.col("order_date") < wall_clock(moment + horizon))
        stayed = orders.where(after).select("customer_id").distinct().withColumn("label", F.lit(0.0))
        return churn_rows(customers, orders, moment, horizon).join(stayed, "customer_id", "left").fillna(1.0, ["label"])

    rows = reduce(DataFrame.union, [learnt_at(cutoff - n * horizon) for n in range(1, snapshots + 1)]).checkpoint()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
    ]).fit(rows)
    if model_path:
        save_model(model, model_path, cutoff)
    chance = vector_to_array("probability")[1]
    return model.transform(churn_rows(customers, orders, cutoff, horizon)).select(
        "customer_id", F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6)).alias("churn_probability")
    )


def run_city_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = run_dir(spark, "city_demand_forecast")
    write_forecast(city_demand_forecast(t.customers, t.food_orders), DEMAND_CUTOFF, path)
    return spark.read.parquet(path).drop("cutoff")


def run_customer_churn_model(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = run_dir(spark, "customer_churn_model")
    customer_churn_model(t.customers, t.food_orders, model_path=out).write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
