"""Restaurant rankings, cuisine demand and restaurant scorecards.

One restaurant can hold a tenth of all orders.  Every report therefore
aggregates orders by restaurant_id before joining the restaurants table:
the partial aggregate collapses the hot key inside each map task, so the
shuffle carries one row per restaurant per task instead of every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions.expressions import (
    CANCELLED,
    DELIVERED,
    count_where,
    hour_label,
    is_status,
    percentage,
    rounded_ratio,
    sum_where,
)
from dabba.operators.ranking import top_n
from dabba.sources.tables import Tables


def restaurant_order_counts(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of any status per restaurant that has orders."""
    counts = orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("total_orders"))
    return counts.join(restaurants.select("restaurant_id", "name"), "restaurant_id").select(
        "restaurant_id", "name", "total_orders"
    )


def top_restaurants_by_revenue(restaurants: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` restaurants with the most Delivered revenue; ties go to the smaller id."""
    revenue = (
        orders.where(is_status("status", DELIVERED))
        .groupBy("restaurant_id")
        .agg(F.sum("total_amount").alias("total_revenue"))
    )
    joined = revenue.join(restaurants.select("restaurant_id", "name"), "restaurant_id").select(
        "restaurant_id", "name", "total_revenue"
    )
    return top_n(joined, [F.col("total_revenue").desc_nulls_last(), F.col("restaurant_id").asc()], n)


def cuisine_popularity(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per cuisine type as stored, most ordered first; NULL cuisine is its own row."""
    counts = orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_orders"))
    return (
        counts.join(restaurants.select("restaurant_id", "cuisine_type"), "restaurant_id")
        .groupBy("cuisine_type")
        .agg(F.sum("_orders").alias("total_orders"))
        .orderBy(F.desc("total_orders"), "cuisine_type")
    )


def rating_vs_sales(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Each ordered-from restaurant's rating (1 place) beside its mean order value (2 places)."""
    stats = orders.groupBy("restaurant_id").agg(
        F.sum("total_amount").alias("_amount"), F.count("total_amount").alias("_priced")
    )
    return stats.join(restaurants.select("restaurant_id", "name", "rating"), "restaurant_id").select(
        "restaurant_id",
        "name",
        F.round("rating", 1).cast("decimal(3,1)").alias("avg_rating"),
        rounded_ratio("_amount", "_priced", places=2, precision=16).alias("avg_revenue"),
    )


def restaurant_cancellations(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, Cancelled orders and cancellation percentage per restaurant with orders."""
    stats = orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_where(is_status("status", CANCELLED)).alias("total_cancel_order"),
    )
    return stats.join(restaurants.select("restaurant_id", "name"), "restaurant_id").select(
        "restaurant_id",
        "name",
        "total_orders",
        "total_cancel_order",
        percentage("total_cancel_order", "total_orders").alias("cancel_rate"),
    )


def restaurant_peak_hour(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Each restaurant's busiest hour of day: exactly one row per restaurant.

    Ties go to the earliest hour and the NULL hour loses every tie.  The
    winner is max(struct(count, priority)) per restaurant: an ordinary
    aggregate with a map-side partial step, rather than a sort per group.
    """
    hourly = orders.groupBy("restaurant_id", F.hour("order_date").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_orders")
    )
    priority = F.coalesce(F.lit(23) - F.col("_hour"), F.lit(-1))
    best = hourly.groupBy("restaurant_id").agg(F.max(F.struct(F.col("_orders"), priority.alias("p"))).alias("_best"))
    peak_hour = F.when(F.col("_best.p") >= 0, F.lit(23) - F.col("_best.p"))
    return best.join(restaurants.select("restaurant_id", F.col("name").alias("restaurant_name")), "restaurant_id").select(
        "restaurant_id",
        "restaurant_name",
        hour_label(peak_hour).alias("peak_hour"),
        F.col("_best._orders").alias("total_orders"),
    )


def restaurant_scorecard(restaurants: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per restaurant: volume, Delivered revenue, cancel rate and delivery speed."""
    order_stats = orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        sum_where(is_status("status", DELIVERED), "total_amount").alias("delivered_revenue"),
        count_where(is_status("status", CANCELLED)).alias("_cancelled"),
    )
    delivered = deliveries.where(is_status("delivery_status", DELIVERED)).select("order_id", "delivery_time")
    speed = (
        delivered.join(orders.select("order_id", "restaurant_id"), "order_id")
        .groupBy("restaurant_id")
        .agg(F.sum("delivery_time").alias("_minutes"), F.count("delivery_time").alias("_timed"))
    )
    return (
        restaurants.select("restaurant_id", "name", "cuisine_type", "rating")
        .join(order_stats, "restaurant_id", "left")
        .join(speed, "restaurant_id", "left")
        .select(
            "restaurant_id",
            "name",
            "cuisine_type",
            "rating",
            F.coalesce("_orders", F.lit(0)).alias("total_orders"),
            F.col("delivered_revenue").cast("decimal(22,2)").alias("delivered_revenue"),
            percentage("_cancelled", "_orders").alias("cancel_rate"),
            rounded_ratio("_minutes", "_timed", places=2, precision=12).alias("avg_delivery_time"),
        )
    )


def rating_revenue_correlation(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: restaurants with a rating and Delivered revenue, and the Pearson correlation.

    NULL with fewer than two restaurants or a constant variable: the sample
    covariance is divided by the product of standard deviations with
    try_divide, which yields NULL on a zero divisor.
    """
    revenue = (
        orders.where(is_status("status", DELIVERED))
        .groupBy("restaurant_id")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    pairs = (
        revenue.join(restaurants.select("restaurant_id", "rating"), "restaurant_id")
        .where(F.col("rating").isNotNull() & F.col("revenue").isNotNull())
        .select(F.col("rating").cast("double").alias("x"), F.col("revenue").cast("double").alias("y"))
    )
    stats = pairs.agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.covar_samp("x", "y").alias("_cov"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"),
    )
    return stats.select(
        "restaurants",
        F.when(F.col("restaurants") >= 2, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))).alias(
            "correlation"
        ),
    )


def run_restaurant_order_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return restaurant_order_counts(t.restaurants, t.food_orders)


def run_top_restaurants_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_restaurants_by_revenue(t.restaurants, t.food_orders)


def run_cuisine_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cuisine_popularity(t.restaurants, t.food_orders)


def run_rating_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rating_vs_sales(t.restaurants, t.food_orders)


def run_restaurant_cancellations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return restaurant_cancellations(t.restaurants, t.food_orders)


def run_restaurant_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return restaurant_peak_hour(t.restaurants, t.food_orders)


def run_restaurant_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return restaurant_scorecard(t.restaurants, t.food_orders, t.deliveries)


def run_rating_revenue_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rating_revenue_correlation(t.restaurants, t.food_orders)
