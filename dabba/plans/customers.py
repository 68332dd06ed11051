"""Customer value, loyalty and retention reports.

Every report aggregates the orders fact table by customer_id first (Spark
does the partial aggregate map-side, so a customer or a NULL key holding a
large share of the orders collapses before the shuffle) and only then joins
the customers dimension for names and addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions.expressions import (
    CANCELLED,
    DELIVERED,
    city,
    area,
    count_where,
    int_div,
    is_status,
    percentage,
    rounded_ratio,
    short_year_month,
    sum_where,
    year_month,
)
from dabba.operators.graph import connected_components
from dabba.operators.ranking import global_rank, top_n
from dabba.operators.sequences import day_gaps, day_runs
from dabba.sources.tables import Tables


def _names(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "name")


def top_customers(customers: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest spend on Delivered orders.

    Ties at the cut go to the smaller customer_id; NULL spends sort last.
    """
    spend = (
        orders.where(is_status("status", DELIVERED) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("total_amount_spend"))
    )
    joined = spend.join(_names(customers), "customer_id").select("customer_id", "name", "total_amount_spend")
    return top_n(joined, [F.col("total_amount_spend").desc_nulls_last(), F.col("customer_id").asc()], n)


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers that no order refers to, with empty order columns kept for the report's shape."""
    ordered = orders.where(F.col("customer_id").isNotNull()).select("customer_id")
    return customers.join(ordered, "customer_id", "left_anti").select(
        "customer_id",
        "name",
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("timestamp_ntz").alias("order_date"),
    )


def _spend_by_customer(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("total_spent"))
    )


def top_customers_per_city(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The highest-spending customers of each city (address token 3), ties kept.

    Rather than a window partitioned by city (one task would rank a whole
    large city), the per-city maximum is a partial aggregate and the winners
    are found by joining back on (city, spend), which spreads a big city
    over many tasks.
    """
    spend = _spend_by_customer(orders).join(
        customers.select("customer_id", "name", city("location").alias("city")).where(F.col("city").isNotNull()),
        "customer_id",
    )
    best = spend.groupBy(F.col("city").alias("_best_city")).agg(F.max("total_spent").alias("_best_spent"))
    winners = spend.join(
        best,
        (F.col("city") == F.col("_best_city")) & F.col("total_spent").eqNullSafe(F.col("_best_spent")),
    )
    return winners.select("city", "customer_id", "name", "total_spent", F.lit(1).cast("int").alias("rnk"))


def customer_revenue_share(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each known customer's Delivered spend as a percentage of all such spend.

    The grand total is a scalar subquery: Spark computes it once and inlines
    it, so no window without a partition and no join is needed.
    """
    totals = (
        orders.where(is_status("status", DELIVERED) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("customer_total"))
        .join(_names(customers), "customer_id")
    )
    grand = totals.agg(F.sum("customer_total")).scalar()
    return totals.select(
        "customer_id",
        "name",
        "customer_total",
        rounded_ratio("customer_total", grand, scale=100, places=2, precision=12).alias("revenue_percentage"),
    )


def customer_aov(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count, spend and average order value of each customer who ordered."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").alias("total_spending"),
            F.count("total_amount").alias("_priced"),
        )
    )
    return per_customer.join(_names(customers), "customer_id").select(
        "customer_id",
        "name",
        "total_orders",
        F.col("total_spending").cast("decimal(22,2)").alias("total_spending"),
        rounded_ratio("total_spending", "_priced", places=2, precision=16).alias("aov"),
    )


def overall_aov(orders: DataFrame) -> DataFrame:
    """One row: order count, total spend and average order value over every order."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_spending"),
        F.count("total_amount").alias("_priced"),
    ).select(
        "total_orders",
        "total_spending",
        rounded_ratio("total_spending", "_priced", places=2, precision=16).alias("aov"),
    )


def monthly_repeat_customers(customers: DataFrame, orders: DataFrame, more_than: int = 1) -> DataFrame:
    """Customer names with more than ``more_than`` orders in a 'yy-MMM' month.

    Customers are grouped by name as stored, so namesakes merge.  Orders are
    counted per (customer_id, month) before the join and the counts summed
    per name afterwards.
    """
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", short_year_month("order_date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    return (
        per_customer.join(_names(customers), "customer_id")
        .groupBy("name", "order_month")
        .agg(F.sum("_orders").alias("total_orders"))
        .where(F.col("total_orders") > more_than)
    )


def weekly_repeat_customers(customers: DataFrame, orders: DataFrame, more_than: int = 1) -> DataFrame:
    """Customers with more than ``more_than`` orders in one Monday-based week."""
    weekly = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", F.trunc(F.to_date("order_date"), "week").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .where(F.col("total_orders") > more_than)
    )
    return weekly.join(_names(customers), "customer_id").select("customer_id", "name", "week_start", "total_orders")


def order_day_gaps(orders: DataFrame) -> DataFrame:
    """Each customer's previous order day and the gap in days, per distinct order day."""
    days = orders.select("customer_id", F.to_date("order_date").alias("order_day")).distinct()
    return day_gaps(days, "customer_id", "order_day").select(
        "customer_id", "order_day", "previous_day", F.col("day_gap").cast("int").alias("day_gap")
    )


def order_streaks(orders: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of at least ``min_days`` consecutive calendar days with an order, per customer."""
    days = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.to_date("order_date").alias("order_day"))
        .distinct()
    )
    return (
        day_runs(days, "customer_id", "order_day")
        .where(F.col("run_days") >= min_days)
        .select(
            "customer_id",
            F.col("run_start").alias("streak_start"),
            F.col("run_end").alias("streak_end"),
            F.col("run_days").alias("streak_days"),
        )
    )


def retained_customers(orders: DataFrame, more_than: int = 2) -> DataFrame:
    """customer_id values (NULL included) with more than ``more_than`` orders of any status."""
    return (
        orders.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .where(F.col("total_orders") > more_than)
    )


def retention_rate(orders: DataFrame) -> DataFrame:
    """One row: ordering customers, those with two or more orders, and their share."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        count_where(F.col("n") >= 2).alias("returning_customers"),
    ).select(
        "customers",
        "returning_customers",
        percentage("returning_customers", "customers", precision=12).alias("retention_pct"),
    )


def customer_profile(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer: address tokens, order counts by outcome, spend and order span."""
    stats = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            count_where(is_status("status", DELIVERED)).alias("delivered_orders"),
            count_where(is_status("status", CANCELLED)).alias("cancelled_orders"),
            sum_where(is_status("status", DELIVERED), "total_amount").alias("delivered_spend"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
            F.count_distinct(F.to_date("order_date")).alias("order_days"),
        )
    )
    return customers.select("customer_id", "name", "location").join(stats, "customer_id", "left").select(
        "customer_id",
        "name",
        area("location").alias("area"),
        city("location").alias("city"),
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders"),
        F.coalesce("cancelled_orders", F.lit(0)).alias("cancelled_orders"),
        "delivered_spend",
        "first_order_at",
        "last_order_at",
        F.coalesce("order_days", F.lit(0)).alias("order_days"),
    )


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order monthly cohort that orders again in each later month.

    Orders shrink to distinct (customer, month) pairs, so the per-customer
    window that finds the cohort holds at most one row per calendar month.
    Cohorts then get one row per month up to the latest month with orders,
    zero-activity months included.
    """
    month_index = F.year("order_date") * F.lit(12) + F.month("order_date") - F.lit(1)
    active = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_index.alias("m"))
        .distinct()
        .withColumn("cohort", F.min("m").over(Window.partitionBy("customer_id")))
    )
    counts = active.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    latest = active.agg(F.max("m")).scalar()
    cohorts = counts.where(F.col("months_since") == 0).select(
        "cohort", F.col("active_customers").alias("cohort_size")
    )
    grid = cohorts.select(
        "cohort",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), (latest - F.col("cohort")).cast("int"))).alias("months_since"),
    )
    label_date = F.make_date((F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1))
    return grid.join(counts, ["cohort", "months_since"], "left").select(
        year_month(label_date).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        percentage(F.coalesce("active_customers", F.lit(0)), "cohort_size").alias("retention_pct"),
    )


def city_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer city: customers, ordering customers, orders, Delivered revenue, cancel rate."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            count_where(is_status("status", CANCELLED)).alias("_cancelled"),
            sum_where(is_status("status", DELIVERED), "total_amount").alias("_revenue"),
        )
    )
    located = customers.select("customer_id", city("location").alias("city")).where(F.col("city").isNotNull())
    return (
        located.join(per_customer, "customer_id", "left")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            count_where(F.col("_orders") > 0).alias("ordering_customers"),
            F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
            F.sum("_revenue").cast("decimal(22,2)").alias("delivered_revenue"),
            F.sum("_cancelled").alias("_cancelled"),
        )
        .select(
            "city",
            "customers",
            "ordering_customers",
            "orders",
            "delivered_revenue",
            percentage("_cancelled", "orders").alias("cancel_rate"),
        )
    )


# Entry points: each reads the tables under ``root`` and returns the report.


def revenue_concentration(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered revenue by tenths of the customers, best first, and how many of each bought only once."""
    spend = (
        orders.where(is_status("status", DELIVERED)).groupBy("customer_id")
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("spend"), F.count(F.lit(1)).alias("orders"))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    ranked = global_rank(spend, [F.desc("spend"), F.col("customer_id")], "place")
    buyers = ranked.agg(F.count(F.lit(1)))
    tenths = (
        ranked.withColumn("buyers", buyers.scalar())
        .groupBy((int_div(10 * (F.col("place") - 1), "buyers") + 1).cast("int").alias("decile"))
        .agg(
            F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") == 1).alias("one_time_customers"),
            F.sum("spend").cast("decimal(22,2)").alias("revenue"),
        )
        .orderBy("decile").limit(10)
    )
    # Ten rows at most, so windows over all of them are small.
    every = Window.partitionBy(F.lit(1))
    so_far = F.sum("revenue").over(every.orderBy("decile"))
    return tenths.select(
        "*", F.sum("revenue").over(every).alias("total"), so_far.alias("so_far")
    ).select(
        "decile", "customers", "one_time_customers", "revenue",
        percentage("revenue", "total", precision=12).alias("revenue_pct"),
        percentage("so_far", "total", precision=12).alias("cumulative_pct"),
    ).orderBy("decile")


def run_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_concentration(t.customers, t.food_orders)


def run_top_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_customers(t.customers, t.food_orders)


def run_customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customers_without_orders(t.customers, t.food_orders)


def run_top_customers_per_city(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_customers_per_city(t.customers, t.food_orders)


def run_customer_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_revenue_share(t.customers, t.food_orders)


def run_customer_aov(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_aov(t.customers, t.food_orders)


def run_overall_aov(spark: SparkSession, root: str) -> DataFrame:
    return overall_aov(Tables(spark, root).food_orders)


def run_monthly_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_repeat_customers(t.customers, t.food_orders)


def run_weekly_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weekly_repeat_customers(t.customers, t.food_orders)


def run_order_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    return order_day_gaps(Tables(spark, root).food_orders)


def run_order_streaks(spark: SparkSession, root: str) -> DataFrame:
    return order_streaks(Tables(spark, root).food_orders)


def run_retained_customers(spark: SparkSession, root: str) -> DataFrame:
    return retained_customers(Tables(spark, root).food_orders)


def run_retention_rate(spark: SparkSession, root: str) -> DataFrame:
    return retention_rate(Tables(spark, root).food_orders)


def run_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_profile(t.customers, t.food_orders)


def run_monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return monthly_cohort_retention(Tables(spark, root).food_orders)


def run_city_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return city_summary(t.customers, t.food_orders)


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) links: email trimmed and case-folded, phone without white space."""
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", r"(?U)\s+", "")
    keys = F.array(
        F.when(email.isNotNull() & (email != ""), F.concat(F.lit("email:"), email)),
        F.when(phone.isNotNull() & (phone != ""), F.concat(F.lit("phone:"), phone)),
    )
    return customers.select("customer_id", F.explode(keys).alias("key")).where(F.col("key").isNotNull())


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Accounts linked by a shared email or phone, directly or through other accounts.

    Clusters are connected components; cluster_id is the smallest member id.
    Accounts without a link to another account are left out.
    """
    components = connected_components(identity_keys(customers), "customer_id", "key")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        components.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select("customer_id", F.col("component").alias("cluster_id"), "cluster_size")
    )


def run_customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return customer_identity_clusters(Tables(spark, root).customers)


# Score cut points of the RFM segmentation: quintiles of each measure.
RFM_QUANTILES = [0.2, 0.4, 0.6, 0.8]


def _score(value: F.Column, cuts: F.Column, higher_is_better: bool = True) -> F.Column:
    """1-5 by how many quintile cut points ``value`` exceeds (reversed when lower is better)."""
    above = sum(F.when(value > cuts[i], F.lit(1)).otherwise(F.lit(0)) for i in range(len(RFM_QUANTILES)))
    return (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)


def rfm_segments(customers: DataFrame, orders: DataFrame, as_of: F.Column | None = None) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer, scored 1-5 and named.

    recency_days = days from the last order to ``as_of`` (default: midnight
    after the newest order); frequency = orders of any status; monetary =
    Delivered spend (0 without).  Scores use quintile cut points from one
    approximate-percentile aggregate over all customers, so no global sort
    or single-partition window is needed.
    """
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    if as_of is None:
        as_of = F.to_date(dated.agg(F.max("order_date")).scalar()).cast("timestamp_ntz") + F.make_dt_interval(
            F.lit(1)
        )
    per_customer = (
        dated.groupBy("customer_id")
        .agg(
            F.max("order_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(sum_where(is_status("status", DELIVERED), "total_amount"), F.lit(0)).alias("monetary"),
        )
        .join(_names(customers), "customer_id")
        .withColumn("recency_days", F.datediff(F.to_date(as_of), F.to_date("_last")))
    )
    cuts = per_customer.agg(
        F.struct(
            F.percentile_approx("recency_days", RFM_QUANTILES, 10000).alias("r"),
            F.percentile_approx("frequency", RFM_QUANTILES, 10000).alias("f"),
            F.percentile_approx(F.col("monetary").cast("double"), RFM_QUANTILES, 10000).alias("m"),
        )
    ).scalar()
    scored = per_customer.select(
        "customer_id",
        "name",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("recency_days"), cuts.getField("r"), higher_is_better=False).alias("r_score"),
        _score(F.col("frequency"), cuts.getField("f")).alias("f_score"),
        _score(F.col("monetary").cast("double"), cuts.getField("m")).alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("champions"))
        .when((r >= 3) & (f >= 4), F.lit("loyal"))
        .when((r >= 4) & (f <= 2), F.lit("new"))
        .when((r <= 2) & (f >= 4), F.lit("at_risk"))
        .when((r <= 2) & (f <= 2), F.lit("hibernating"))
        .otherwise(F.lit("regular"))
    )
    return scored.withColumn("segment", segment)


def run_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rfm_segments(t.customers, t.food_orders)
