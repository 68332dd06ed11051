"""Data-quality audits: missing fields, broken references, status disagreements, feed lateness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions.expressions import DELIVERED, count_where, is_status, percentage
from dabba.operators.audit import null_audit, null_profile
from dabba.sources.schemas import SNAPSHOT_TABLES
from dabba.sources.tables import Tables

# Columns each null audit checks; ids that reports join on are not checked
# except the customer id.
AUDITED_COLUMNS = {
    "customers": ["customer_id", "name", "email", "phone", "location", "total_orders", "average_rating"],
    "restaurants": ["name", "cuisine_type", "owner_name", "average_delivery_time", "rating", "total_orders"],
    "food_orders": ["order_date", "status", "total_amount", "payment_mode"],
    "deliveries": ["delivery_status", "delivery_fee", "delivery_time", "distance", "vehicle_type"],
    "riders": ["name", "contact_number", "vehicle_type", "total_deliveries", "average_rating", "location"],
}


def null_audit_table(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` with a NULL in any audited column."""
    return null_audit(df, AUDITED_COLUMNS[table])


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and share of every column of every given table (one aggregate pass per table)."""
    profiles = [null_profile(df, name) for name, df in tables.items()]
    return (
        reduce(DataFrame.unionByName, profiles)
        .select(
            "table_name",
            "column_name",
            "total_rows",
            "null_rows",
            percentage("null_rows", "total_rows").alias("null_pct"),
        )
    )


def _reference_check(label: str, referring: DataFrame, ref_col: str, referenced: DataFrame, id_col: str) -> DataFrame:
    """One row for one foreign key: rows checked, NULL refs, dangling refs and the smallest dangling value.

    A single left join against the distinct referenced ids feeds one
    aggregate; adaptive execution splits a hot key's join partition.
    """
    ids = referenced.select(F.col(id_col).alias("_ref_id")).distinct()
    joined = referring.select(F.col(ref_col).alias("_ref")).join(ids, F.col("_ref") == F.col("_ref_id"), "left")
    dangling = F.col("_ref").isNotNull() & F.col("_ref_id").isNull()
    return joined.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        count_where(F.col("_ref").isNull()).alias("null_refs"),
        count_where(dangling).alias("dangling_refs"),
        F.min(F.when(dangling, F.col("_ref"))).alias("sample_value"),
    ).select(F.lit(label).alias("relationship"), "*")


def referential_integrity_audit(
    customers: DataFrame, restaurants: DataFrame, riders: DataFrame, orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Null and dangling foreign keys for the four relationships the reports join on."""
    checks = [
        _reference_check("food_orders.customer_id -> customers", orders, "customer_id", customers, "customer_id"),
        _reference_check(
            "food_orders.restaurant_id -> restaurants", orders, "restaurant_id", restaurants, "restaurant_id"
        ),
        _reference_check("deliveries.order_id -> food_orders", deliveries, "order_id", orders, "order_id"),
        _reference_check(
            "deliveries.delivery_person_id -> riders", deliveries, "delivery_person_id", riders, "delivery_person_id"
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def status_consistency_audit(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders whose status disagrees with their delivery attempts, one row per (order, issue)."""
    attempts = deliveries.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_attempts"),
        count_where(is_status("delivery_status", DELIVERED)).alias("_successes"),
    )
    joined = orders.select("order_id", "status").join(attempts, "order_id", "left").select(
        "order_id",
        "status",
        F.coalesce("_attempts", F.lit(0)).alias("attempts"),
        F.coalesce("_successes", F.lit(0)).alias("successes"),
    )
    delivered = is_status("status", DELIVERED)
    issues = F.filter(
        F.array(
            F.when(delivered & (F.col("successes") == 0), F.lit("delivered_without_success")),
            F.when(~delivered & (F.col("successes") > 0), F.lit("success_on_unfinished")),
            F.when(F.col("successes") >= 2, F.lit("many_successes")),
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select("order_id", F.explode(issues).alias("issue"), "status", "attempts", "successes")


def late_update_audit(updates: DataFrame) -> DataFrame:
    """Arrival delay of feed events per (event day, source), each update_id counted once."""
    events = updates.dropDuplicates(["update_id"]).select(
        F.to_date("event_time").alias("event_day"),
        "source",
        F.timestamp_diff("SECOND", F.col("event_time"), F.col("received_at")).alias("delay"),
    )
    return events.groupBy("event_day", "source").agg(
        F.count(F.lit(1)).alias("events"),
        count_where(F.col("delay") > 3600).alias("late_1h"),
        count_where(F.col("delay") > 86400).alias("late_24h"),
        F.max("delay").alias("max_delay_s"),
    )


def _run_null_audit(spark: SparkSession, root: str, table: str) -> DataFrame:
    return null_audit_table(Tables(spark, root).get(table), table)


def run_null_audit_customers(spark: SparkSession, root: str) -> DataFrame:
    return _run_null_audit(spark, root, "customers")


def run_null_audit_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return _run_null_audit(spark, root, "restaurants")


def run_null_audit_food_orders(spark: SparkSession, root: str) -> DataFrame:
    return _run_null_audit(spark, root, "food_orders")


def run_null_audit_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _run_null_audit(spark, root, "deliveries")


def run_null_audit_riders(spark: SparkSession, root: str) -> DataFrame:
    return _run_null_audit(spark, root, "riders")


def run_data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return data_quality_summary({name: t.get(name) for name in SNAPSHOT_TABLES})


def run_referential_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return referential_integrity_audit(t.customers, t.restaurants, t.riders, t.food_orders, t.deliveries)


def run_status_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status_consistency_audit(t.food_orders, t.deliveries)


def run_late_update_audit(spark: SparkSession, root: str) -> DataFrame:
    return late_update_audit(Tables(spark, root).order_updates)
