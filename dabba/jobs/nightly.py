"""The nightly batch: every exact report over the canonical tables, each to its own output.

Reports are written under ``<out_root>/run_date=<date>/<report>``.  After a
report's output is complete, a one-row manifest entry (report, row_count)
is written under ``manifest/``; a restarted run skips every report that has
its entry and reads its row count back.  A failing report is retried once,
and the run fails if it fails again, leaving finished reports in place.

Reports are independent, so a few run at a time from a thread pool: Spark
schedules the concurrent jobs side by side, which keeps a cluster busy
while small reports wait on their final stages.

Most reports join or group the orders by order or by customer.  The run first
stores the tables in buckets of these keys, so that they are shuffled once for
all reports, and drops these copies at its end.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from dabba.plans import audits, customers, dashboards, delivery, restaurants, revenue, riders
from dabba.session import run_dir
from dabba.sources.schemas import SNAPSHOT_TABLES
from dabba.sources.tables import Tables

MANIFEST_SCHEMA = StructType([StructField("report", StringType()), StructField("row_count", LongType())])

Report = Callable[[Tables, dt.datetime], DataFrame]

# Every exact report over the five snapshot tables.  ``as_of`` is the run date at midnight.
NIGHTLY_REPORTS: dict[str, Report] = {
    "null_audit_customers": lambda t, a: audits.null_audit_table(t.customers, "customers"),
    "null_audit_restaurants": lambda t, a: audits.null_audit_table(t.restaurants, "restaurants"),
    "null_audit_food_orders": lambda t, a: audits.null_audit_table(t.food_orders, "food_orders"),
    "null_audit_deliveries": lambda t, a: audits.null_audit_table(t.deliveries, "deliveries"),
    "null_audit_riders": lambda t, a: audits.null_audit_table(t.riders, "riders"),
    "data_quality_summary": lambda t, a: audits.data_quality_summary({n: t.get(n) for n in SNAPSHOT_TABLES}),
    "referential_integrity_audit": lambda t, a: audits.referential_integrity_audit(
        t.customers, t.restaurants, t.riders, t.food_orders, t.deliveries
    ),
    "status_consistency_audit": lambda t, a: audits.status_consistency_audit(t.food_orders, t.deliveries),
    "top_customers": lambda t, a: customers.top_customers(t.customers, t.food_orders),
    "customers_without_orders": lambda t, a: customers.customers_without_orders(t.customers, t.food_orders),
    "top_customers_per_city": lambda t, a: customers.top_customers_per_city(t.customers, t.food_orders),
    "customer_revenue_share": lambda t, a: customers.customer_revenue_share(t.customers, t.food_orders),
    "customer_aov": lambda t, a: customers.customer_aov(t.customers, t.food_orders),
    "overall_aov": lambda t, a: customers.overall_aov(t.food_orders),
    "monthly_repeat_customers": lambda t, a: customers.monthly_repeat_customers(t.customers, t.food_orders),
    "weekly_repeat_customers": lambda t, a: customers.weekly_repeat_customers(t.customers, t.food_orders),
    "order_day_gaps": lambda t, a: customers.order_day_gaps(t.food_orders),
    "order_streaks": lambda t, a: customers.order_streaks(t.food_orders),
    "retained_customers": lambda t, a: customers.retained_customers(t.food_orders),
    "retention_rate": lambda t, a: customers.retention_rate(t.food_orders),
    "customer_profile": lambda t, a: customers.customer_profile(t.customers, t.food_orders),
    "monthly_cohort_retention": lambda t, a: customers.monthly_cohort_retention(t.food_orders),
    "city_summary": lambda t, a: customers.city_summary(t.customers, t.food_orders),
    "customer_identity_clusters": lambda t, a: customers.customer_identity_clusters(t.customers),
    "monthly_revenue_trend": lambda t, a: revenue.monthly_revenue_trend(t.food_orders),
    "running_daily_sales": lambda t, a: revenue.running_daily_sales(t.food_orders),
    "lost_revenue": lambda t, a: revenue.lost_revenue(t.food_orders),
    "restaurant_monthly_revenue_trend": lambda t, a: revenue.restaurant_monthly_revenue_trend(t.food_orders),
    "peak_order_hours": lambda t, a: revenue.peak_order_hours(t.food_orders),
    "cancellation_rate": lambda t, a: revenue.cancellation_rate(t.food_orders),
    "cancellations_by_hour": lambda t, a: revenue.cancellations_by_hour(t.food_orders),
    "cancellation_rate_by_hour": lambda t, a: revenue.cancellation_rate_by_hour(t.food_orders),
    "cancellations_by_area": lambda t, a: revenue.cancellations_by_area(t.customers, t.food_orders),
    "restaurant_order_counts": lambda t, a: restaurants.restaurant_order_counts(t.restaurants, t.food_orders),
    "top_restaurants_by_revenue": lambda t, a: restaurants.top_restaurants_by_revenue(t.restaurants, t.food_orders),
    "cuisine_popularity": lambda t, a: restaurants.cuisine_popularity(t.restaurants, t.food_orders),
    "rating_vs_sales": lambda t, a: restaurants.rating_vs_sales(t.restaurants, t.food_orders),
    "restaurant_cancellations": lambda t, a: restaurants.restaurant_cancellations(t.restaurants, t.food_orders),
    "restaurant_peak_hour": lambda t, a: restaurants.restaurant_peak_hour(t.restaurants, t.food_orders),
    "restaurant_scorecard": lambda t, a: restaurants.restaurant_scorecard(t.restaurants, t.food_orders, t.deliveries),
    "rating_revenue_correlation": lambda t, a: restaurants.rating_revenue_correlation(t.restaurants, t.food_orders),
    "rider_ranking": lambda t, a: riders.rider_ranking(t.deliveries, t.riders),
    "rider_success_ranking": lambda t, a: riders.rider_success_ranking(t.deliveries, t.riders),
    "rider_average_delay": lambda t, a: riders.rider_average_delay(t.deliveries, t.riders),
    "inactive_riders_literal": lambda t, a: riders.inactive_riders_literal(t.deliveries, t.riders, a),
    "inactive_riders": lambda t, a: riders.inactive_riders(t.food_orders, t.deliveries, t.riders, a),
    "top_riders_by_revenue": lambda t, a: riders.top_riders_by_revenue(t.food_orders, t.deliveries, t.riders),
    "rider_scorecard": lambda t, a: riders.rider_scorecard(t.riders, t.deliveries, t.food_orders),
    "delivery_time_by_area": lambda t, a: delivery.delivery_time_by_area(t.customers, t.food_orders, t.deliveries),
    "delivery_time_by_city": lambda t, a: delivery.delivery_time_by_city(t.customers, t.food_orders, t.deliveries),
    "kpi_dashboard": lambda t, a: delivery.kpi_dashboard(t.food_orders, t.deliveries, t.riders),
    "daily_kpi_history": lambda t, a: delivery.daily_kpi_history(t.food_orders, t.deliveries),
    "revenue_anomalies": lambda t, a: revenue.revenue_anomalies(t.customers, t.food_orders),
    "revenue_concentration": lambda t, a: customers.revenue_concentration(t.customers, t.food_orders),
    "rider_peak_load": lambda t, a: riders.rider_peak_load(t.riders, t.deliveries, t.food_orders),
    "order_facts": lambda t, a: dashboards.order_facts(t.customers, t.restaurants, t.riders, t.food_orders, t.deliveries),
    "sales_cube": lambda t, a: dashboards.sales_cube(t.customers, t.restaurants, t.food_orders),
    "restaurant_recommendations": lambda t, a: dashboards.restaurant_recommendations(
        t.customers, t.restaurants, t.food_orders
    ),
}


# Reports that join or group the orders by customer; the others get them by order.
BY_CUSTOMER = {
    "top_customers", "customers_without_orders", "top_customers_per_city", "customer_revenue_share", "customer_aov",
    "monthly_repeat_customers", "weekly_repeat_customers", "order_day_gaps", "order_streaks", "retained_customers",
    "retention_rate", "customer_profile", "monthly_cohort_retention", "city_summary", "cancellations_by_area",
    "revenue_anomalies", "revenue_concentration", "restaurant_recommendations",
}

CONCURRENT_REPORTS = 4

ORDERS_PER_BUCKET = 200_000


@contextmanager
def _bucketed(spark: SparkSession, tables: Tables) -> Iterator[tuple[Tables, Tables]]:
    """The tables with orders and deliveries stored by order, and with orders and customers stored by customer."""
    database = f"nightly_{uuid.uuid4().hex[:12]}"
    buckets = 1 + tables.food_orders.count() // ORDERS_PER_BUCKET

    def stored(key: str, *names: str) -> Tables:
        found = Tables(spark, tables.root)
        for name in names:
            copy = f"{database}.{name}_by_{key}"
            tables.get(name).repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(copy, format="parquet")
            setattr(found, name, spark.table(copy))
        return found

    spark.sql(f"CREATE DATABASE {database} LOCATION '{run_dir(spark, database)}'")
    try:
        yield stored("order_id", "food_orders", "deliveries"), stored("customer_id", "food_orders", "customers")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def _manifest(spark: SparkSession, run_root: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").json(f"{run_root}/manifest")
    except AnalysisException:
        return None


def _run_report(spark: SparkSession, name: str, build: Report, tables: Tables, as_of: dt.datetime, run_root: str):
    """Write one report and its manifest entry, retrying once; returns the error of the second failure."""
    for attempt in (1, 2):
        try:
            build(tables, as_of).write.mode("overwrite").parquet(f"{run_root}/{name}")
            rows = spark.read.parquet(f"{run_root}/{name}").count()
            entry = spark.createDataFrame([(name, rows)], MANIFEST_SCHEMA).coalesce(1)
            entry.write.mode("overwrite").json(f"{run_root}/manifest/{name}")
            return None
        except Exception as error:
            if attempt == 2:
                return error
    return None


def nightly_reports(
    spark: SparkSession,
    tables_root: str,
    out_root: str,
    run_date: dt.date,
    reports: dict[str, Report] | None = None,
) -> DataFrame:
    """Run every report for ``run_date``; returns (report, row_count) per report."""
    reports = NIGHTLY_REPORTS if reports is None else reports
    tables = Tables(spark, tables_root)
    as_of = dt.datetime.combine(run_date, dt.time())
    run_root = f"{out_root.rstrip('/')}/run_date={run_date.isoformat()}"
    manifest = _manifest(spark, run_root)
    finished = set() if manifest is None else {r.report for r in manifest.select("report").collect()}
    pending = [(name, build) for name, build in reports.items() if name not in finished]
    errors = []
    if pending:
        with _bucketed(spark, tables) as (by_order, by_customer), ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:

            def run(item: tuple[str, Report]) -> Exception | None:
                return _run_report(spark, *item, by_customer if item[0] in BY_CUSTOMER else by_order, as_of, run_root)

            errors = list(pool.map(run, pending))
    failed = [(name, err) for (name, _), err in zip(pending, errors) if err is not None]
    if failed:
        raise RuntimeError(f"nightly reports failed twice: {[name for name, _ in failed]}") from failed[0][1]
    result = _manifest(spark, run_root)
    return result.where(F.col("report").isin(list(reports)))


def run_nightly_reports(spark: SparkSession, root: str) -> DataFrame:
    """Nightly run for the day after the newest order in the tables."""
    newest = Tables(spark, root).food_orders.agg(F.max(F.to_date("order_date"))).first()[0]
    run_date = (newest or dt.date.today()) + dt.timedelta(days=1)
    return nightly_reports(spark, root, run_dir(spark, "nightly_reports"), run_date)
