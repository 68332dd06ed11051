"""Approximate aggregates: cheap to recompute over all history, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.sources.tables import Tables

# Accuracy of the quantile sketch: ranks are off by at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_daily_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct ordering customers and orders per day.

    Orders are counted per day and customer first, partly before the shuffle,
    and then per day.  That is exact for days of any size, so it keeps within
    any error that a consumer allows, and no day's customers meet in one task.
    """
    per_customer = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"), "customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    return per_customer.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_orders").alias("orders")
    )


def approx_median_order_value(orders: DataFrame) -> DataFrame:
    """Approximate median total_amount per restaurant_id (exact below 10000 orders).

    percentile_approx keeps a mergeable quantile sketch, so the restaurant
    with a tenth of all orders is summarised map-side like any other.
    """
    return (
        orders.where(F.col("total_amount").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("total_amount", 0.5, QUANTILE_ACCURACY).cast("decimal(12,2)").alias("median_amount"),
        )
    )


def run_approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_customers(Tables(spark, root).food_orders)


def run_approx_median_order_value(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_order_value(Tables(spark, root).food_orders)
