"""Reports that feed dashboards and the app: the sales cube and restaurant recommendations."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions.expressions import CANCELLED, DELIVERED, area, city, is_status, year_month
from dabba.session import run_dir
from dabba.sources.tables import Tables

MONEY_TOTAL = "decimal(22,2)"

# The cube sorts each customer's orders in tasks of about this many, however long the table grows.
ORDERS_PER_TASK = 200_000


def sales_cube(customers: DataFrame, restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, cancellations, revenue and customers by month, city, cuisine and payment mode, with all subtotals.

    The flags all_months to all_payments tell a subtotal from a group whose
    value is NULL.  For each choice of month, cuisine and payment mode, one of
    a customer's orders with the same values is marked as the first.  A
    customer lives in one city, so sums of these marks count the distinct
    customers of every subtotal, and only the sums for the finest groups are
    taken over the orders themselves.
    """
    dimensions = {"month": "all_months", "cuisine_type": "all_cuisines", "payment_mode": "all_payments"}
    facts = (
        orders.select(
            "customer_id", "restaurant_id", year_month("order_date").alias("month"), "payment_mode",
            is_status("status", CANCELLED).alias("cancelled"),
            F.when(is_status("status", DELIVERED), F.col("total_amount")).alias("revenue"),
        )
        .join(restaurants.select("restaurant_id", "cuisine_type"), "restaurant_id", "left").drop("restaurant_id")
        .repartition(1 + orders.count() // ORDERS_PER_TASK, "customer_id")
        .join(customers.select("customer_id", city("location").alias("city")), "customer_id", "left")
    )
    # Sorted by these columns, the rows with equal values in the first one, two or three follow each other.
    firsts = {frozenset(): "first_order"}
    for names in (["month", "cuisine_type", "payment_mode"], ["cuisine_type", "payment_mode"], ["payment_mode", "month"]):
        sorted_rows = Window.partitionBy("customer_id", "city").orderBy(*names)
        starts = F.lag("customer_id").over(sorted_rows).isNull()
        marks = {"first_order": starts}
        for n, name in enumerate(names, 1):
            starts = starts | ~F.col(name).eqNullSafe(F.lag(name).over(sorted_rows))
            firsts[frozenset(names[:n])] = "first_by_" + "_".join(names[:n])
            marks[firsts[frozenset(names[:n])]] = starts
        facts = facts.withColumns({name: mark & F.col("customer_id").isNotNull() for name, mark in marks.items()})
    finest = facts.groupBy("city", *dimensions).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("cancelled").alias("cancelled_orders"),
        F.sum("revenue").alias("delivered_revenue"),
        *[F.count_if(name).alias(name) for name in firsts.values()],
    )
    flags = {"month": "all_months", "city": "all_cities", "cuisine_type": "all_cuisines", "payment_mode": "all_payments"}
    groupings = [list(some) for n in range(len(flags) + 1) for some in combinations(flags, n)]
    sums = finest.groupingSets(groupings, *flags).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in flags.items()],
        *[F.sum(name).alias(name) for name in ("orders", "cancelled_orders", "delivered_revenue", *firsts.values())],
    )
    active = F.coalesce(*[
        F.when(reduce(and_, [F.col(flag) != F.lit(name in some) for name, flag in dimensions.items()]), F.col(first))
        for some, first in firsts.items()
    ])
    return sums.where("orders > 0").select(
        *flags, *flags.values(), "orders", "cancelled_orders",
        F.coalesce("delivered_revenue", F.lit(0)).cast(MONEY_TOTAL).alias("delivered_revenue"),
        active.alias("active_customers"),
    )


def restaurant_recommendations(
    customers: DataFrame, restaurants: DataFrame, orders: DataFrame, n: int = 5
) -> DataFrame:
    """For each customer, the ``n`` most popular restaurants of their favourite cuisine that are new to them.

    A customer who knows k restaurants of a cuisine finds n new ones among
    its first n + k.  Each customer is joined to those places in the ranking
    only, never to a whole cuisine.
    """
    cuisines = restaurants.select("restaurant_id", F.lower(F.trim("cuisine_type")).alias("cuisine")).dropna()
    visits = (
        orders.groupBy("customer_id", "restaurant_id").agg(F.count_if(is_status("status", DELIVERED)).alias("delivered"))
        .join(cuisines, "restaurant_id").join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    best = Window.partitionBy("cuisine").orderBy(F.desc("fans"), "restaurant_id")
    ranked = (
        visits.where("delivered > 0").groupBy("cuisine", "restaurant_id").agg(F.count(F.lit(1)).alias("fans"))
        .withColumn("place", F.row_number().over(best))
    )
    favourites = (
        visits.groupBy("customer_id", "cuisine").agg(
            F.sum("delivered").alias("delivered"), F.count(F.lit(1)).cast("int").alias("known")
        )
        .where("delivered > 0").groupBy("customer_id")
        .agg(F.min(F.struct((-F.col("delivered")).alias("order"), "cuisine", "known")).alias("favourite"))
        .select("customer_id", "favourite.cuisine", F.explode(F.sequence(F.lit(1), F.col("favourite.known") + n)).alias("place"))
    )
    new = favourites.join(ranked, ["cuisine", "place"]).join(visits, ["customer_id", "restaurant_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return new.withColumn("position", position).where(F.col("position") <= n).select(
        "customer_id", "position", "restaurant_id", "cuisine", "fans"
    )


def order_facts(
    customers: DataFrame, restaurants: DataFrame, riders: DataFrame, orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Every order once, with its customer's area and city, its restaurant and its last delivery."""
    carried = ("delivery_status", "delivery_person_id", "delivery_time", "estimated_time")
    last = deliveries.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by(F.struct(*carried), "delivery_id").alias("last")
    ).select("order_id", "attempts", "last.*")
    places = customers.select("customer_id", area("location").alias("area"), city("location").alias("city"))
    return (
        orders.join(last, "order_id", "left")
        .join(places, "customer_id", "left")
        .join(restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"), "cuisine_type"), "restaurant_id", "left")
        .join(riders.select("delivery_person_id", F.col("name").alias("rider_name")), "delivery_person_id", "left")
        .withColumn("attempts", F.coalesce("attempts", F.lit(0)))
        .select(
            "order_id", "order_date", "status", "total_amount", "payment_mode", "customer_id", "area", "city", "restaurant_id",
            "restaurant_name", "cuisine_type", "attempts", "delivery_status", "delivery_person_id", "rider_name", "delivery_time",
            "estimated_time",
        )
    )


def run_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """The table as the dashboards read it: written by month, replacing the version before."""
    t = Tables(spark, root)
    path = run_dir(spark, "order_facts")
    facts = order_facts(t.customers, t.restaurants, t.riders, t.food_orders, t.deliveries)
    facts.withColumn("order_month", year_month("order_date")).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("order_month").parquet(path)
    return spark.read.parquet(path).drop("order_month")


def run_sales_cube(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_cube(t.customers, t.restaurants, t.food_orders)


def run_restaurant_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return restaurant_recommendations(t.customers, t.restaurants, t.food_orders)
