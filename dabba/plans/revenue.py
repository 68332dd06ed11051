"""Revenue trends, order timing and cancellation reports over the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions.expressions import (
    CANCELLED,
    DELIVERED,
    area,
    city,
    count_where,
    hour_label,
    is_status,
    percentage,
    rounded_ratio,
    sum_where,
    year_month,
)
from dabba.sources.tables import Tables


def monthly_revenue_trend(orders: DataFrame) -> DataFrame:
    """Revenue per 'yyyy-MM' month (every status) against the next month that has orders.

    The window has no partition key, but its input is one row per calendar
    month, so its size is bounded by the calendar, not by the data.
    """
    monthly = orders.groupBy(year_month("order_date").alias("year_month")).agg(F.sum("total_amount").alias("revenue"))
    nxt = F.lead("revenue").over(Window.orderBy(F.col("year_month").asc_nulls_first()))
    return (
        monthly.withColumn("next_month_revenue", nxt)
        .withColumn("growth", F.col("next_month_revenue") - F.col("revenue"))
        .withColumn("growth_rate", rounded_ratio("growth", "revenue", scale=100, places=2, precision=12))
        .select("year_month", "revenue", "next_month_revenue", "growth", "growth_rate")
    )


def running_daily_sales(orders: DataFrame) -> DataFrame:
    """Sales per calendar day and their running total (one window row per day)."""
    daily = orders.groupBy(F.to_date("order_date").alias("orders_dates")).agg(
        F.sum("total_amount").alias("daily_sales")
    )
    frame = Window.orderBy(F.col("orders_dates").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "orders_dates", "daily_sales", F.sum("daily_sales").over(frame).alias("running_total_daily_sales")
    )


def lost_revenue(orders: DataFrame) -> DataFrame:
    """One row: the value of all Cancelled orders, NULL when there are none."""
    return orders.where(is_status("status", CANCELLED)).agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("total_lost_revenue")
    )


def restaurant_monthly_revenue_trend(orders: DataFrame) -> DataFrame:
    """Delivered revenue per restaurant and month against its previous month with revenue.

    The window is partitioned by restaurant over one row per month, so even
    the busiest restaurant contributes only a calendar's worth of rows.
    """
    monthly = (
        orders.where(is_status("status", DELIVERED) & F.col("order_date").isNotNull())
        .groupBy("restaurant_id", year_month("order_date").alias("year_month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    prev = F.lag("revenue").over(Window.partitionBy("restaurant_id").orderBy("year_month"))
    return monthly.withColumn("prev_month_revenue", prev).select(
        "restaurant_id",
        "year_month",
        "revenue",
        "prev_month_revenue",
        rounded_ratio(
            F.col("revenue") - F.col("prev_month_revenue"), "prev_month_revenue", scale=100, places=2, precision=12
        ).alias("growth_rate"),
    )


def _by_hour(orders: DataFrame) -> DataFrame:
    return orders.withColumn("_hour", F.hour("order_date"))


def peak_order_hours(orders: DataFrame) -> DataFrame:
    """Orders per hour of day, busiest first, labelled on a 12-hour clock ('12 AM', '07 PM')."""
    counts = _by_hour(orders).groupBy("_hour").agg(F.count(F.lit(1)).alias("total_order"))
    return counts.orderBy(F.desc("total_order"), "_hour").select(hour_label("_hour").alias("order_time"), "total_order")


def cancellation_rate(orders: DataFrame) -> DataFrame:
    """One row: orders with a status, Cancelled orders and their percentage."""
    return orders.agg(
        F.count("status").alias("total_orders"),
        F.sum(F.when(is_status("status", CANCELLED), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(
            "total_orders_cancel"
        ),
    ).select(
        "total_orders",
        "total_orders_cancel",
        percentage("total_orders_cancel", "total_orders").alias("cancelled_pct"),
    )


def cancellations_by_hour(orders: DataFrame) -> DataFrame:
    """Cancelled orders per hour label, most first, hours without cancellations kept with 0."""
    counts = _by_hour(orders).groupBy("_hour").agg(count_where(is_status("status", CANCELLED)).alias("total_cancel"))
    return counts.orderBy(F.desc("total_cancel"), "_hour").select(hour_label("_hour").alias("cancel_time"), "total_cancel")


def cancellation_rate_by_hour(orders: DataFrame) -> DataFrame:
    """Share of orders cancelled per hour of day (orders with a date and a status)."""
    counts = (
        _by_hour(orders.where(F.col("order_date").isNotNull() & F.col("status").isNotNull()))
        .groupBy("_hour")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            count_where(is_status("status", CANCELLED)).alias("total_cancel"),
        )
    )
    return counts.select(
        F.col("_hour").alias("order_hour"),
        "total_orders",
        "total_cancel",
        percentage("total_cancel", "total_orders").alias("cancel_rate"),
    )


def cancellations_by_area(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cancelled orders per customer area (address token 1), areas without cancellations kept."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(count_where(is_status("status", CANCELLED)).alias("_cancelled"))
    )
    located = customers.select("customer_id", area("location").alias("area")).where(F.col("area").isNotNull())
    return (
        per_customer.join(located, "customer_id")
        .groupBy("area")
        .agg(F.sum("_cancelled").alias("total_cancel"))
        .orderBy(F.desc("total_cancel"), "area")
    )


def revenue_anomalies(customers: DataFrame, orders: DataFrame, factor: int = 6) -> DataFrame:
    """Days on which a city's Delivered revenue was far from what is usual for that weekday.

    Usual is the median of the same weekday in the nine weeks before; the
    distance counts in median deviations from it, which a few odd weeks
    hardly move.  A day is never judged by later ones.
    """
    located = customers.select("customer_id", city("location").alias("city")).where("city IS NOT NULL")
    sales = (
        orders.where("order_date IS NOT NULL").join(located, "customer_id")
        .groupBy("city", F.to_date("order_date").alias("order_day"))
        .agg(sum_where(is_status("status", DELIVERED), "total_amount").alias("revenue"))
    )
    last = sales.agg(F.max("order_day").alias("last"))
    days = sales.groupBy("city").agg(F.min("order_day").alias("first")).withColumn("last", last.scalar())
    calendar = days.select("city", F.explode(F.sequence("first", "last")).alias("order_day"))
    before = Window.partitionBy("city", F.weekday("order_day")).orderBy("order_day").rowsBetween(-9, -1)
    middle = lambda values: F.get(F.sort_array(values), 4)
    judged = (
        calendar.join(sales, ["city", "order_day"], "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)"))
        .withColumn("weeks", F.collect_list("revenue").over(before)).where(F.size("weeks") == 9)
        .withColumn("usual_revenue", middle("weeks"))
        .withColumn("usual_deviation", middle(F.transform("weeks", lambda week: F.abs(week - F.col("usual_revenue")))))
    )
    far = F.abs(F.col("revenue") - F.col("usual_revenue")) > factor * F.col("usual_deviation")
    return judged.where((F.col("usual_revenue") != 0) & far).select(
        "city", "order_day", "revenue", "usual_revenue", F.col("usual_deviation").cast("decimal(22,2)").alias("usual_deviation")
    )


def run_revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_anomalies(t.customers, t.food_orders)


def run_monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_trend(Tables(spark, root).food_orders)


def run_running_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return running_daily_sales(Tables(spark, root).food_orders)


def run_lost_revenue(spark: SparkSession, root: str) -> DataFrame:
    return lost_revenue(Tables(spark, root).food_orders)


def run_restaurant_monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return restaurant_monthly_revenue_trend(Tables(spark, root).food_orders)


def run_peak_order_hours(spark: SparkSession, root: str) -> DataFrame:
    return peak_order_hours(Tables(spark, root).food_orders)


def run_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_rate(Tables(spark, root).food_orders)


def run_cancellations_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return cancellations_by_hour(Tables(spark, root).food_orders)


def run_cancellation_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_rate_by_hour(Tables(spark, root).food_orders)


def run_cancellations_by_area(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cancellations_by_area(t.customers, t.food_orders)
