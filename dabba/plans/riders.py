"""Rider rankings, delays, inactivity and revenue carried.

Rider load is skewed, so deliveries are aggregated by delivery_person_id
(partial aggregate map-side) before the riders table is joined.  Rankings
over all riders use a range-partitioned rank instead of a window without a
partition key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions.expressions import (
    DELIVERED,
    count_where,
    int_div,
    is_status,
    percentage,
    rounded_ratio,
    truncated_mean,
    wall_clock,
)
from dabba.operators.ranking import global_rank, top_n
from dabba.sources.tables import Tables

# Day zero of the date arithmetic the original inactivity report relied on.
LEGACY_DAY_ZERO = dt.date(1900, 1, 1)


def _names(riders: DataFrame) -> DataFrame:
    return riders.select("delivery_person_id", "name")


def _rider_stats(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.where(F.col("delivery_person_id").isNotNull())
        .groupBy("delivery_person_id")
        .agg(
            F.count(F.lit(1)).alias("total_deliveries"),
            F.sum("delivery_time").alias("_minutes"),
            F.count("delivery_time").alias("_timed"),
            count_where(is_status("delivery_status", DELIVERED)).alias("successful_deliveries"),
        )
        .withColumn("avg_delivery_time", truncated_mean("_minutes", "_timed"))
    )


def rider_ranking(deliveries: DataFrame, riders: DataFrame) -> DataFrame:
    """Riders ranked by deliveries (desc), then truncated mean minutes (asc, NULL first)."""
    stats = _rider_stats(deliveries).join(_names(riders), "delivery_person_id")
    ranked = global_rank(
        stats,
        [F.col("total_deliveries").desc(), F.col("avg_delivery_time").asc_nulls_first()],
        "delivery_rank",
    )
    return ranked.select(
        "delivery_person_id",
        "name",
        "total_deliveries",
        "avg_delivery_time",
        "successful_deliveries",
        "delivery_rank",
    )


def rider_success_ranking(deliveries: DataFrame, riders: DataFrame) -> DataFrame:
    """Riders ranked by success share, then deliveries, then truncated mean minutes."""
    stats = (
        _rider_stats(deliveries)
        .join(_names(riders), "delivery_person_id")
        .withColumn("success_pct", percentage("successful_deliveries", "total_deliveries"))
    )
    ranked = global_rank(
        stats,
        [
            F.col("success_pct").desc(),
            F.col("total_deliveries").desc(),
            F.col("avg_delivery_time").asc_nulls_first(),
        ],
        "success_rank",
    )
    return ranked.select("delivery_person_id", "name", "total_deliveries", "success_pct", "success_rank")


def rider_average_delay(deliveries: DataFrame, riders: DataFrame) -> DataFrame:
    """Truncated mean of actual minus estimated minutes per rider; negative is early."""
    delay = F.col("delivery_time") - F.col("estimated_time")
    stats = (
        deliveries.where(F.col("delivery_person_id").isNotNull())
        .groupBy("delivery_person_id")
        .agg(F.sum(delay).alias("_delay"), F.count(delay).alias("_both"))
    )
    return stats.join(_names(riders), "delivery_person_id").select(
        "delivery_person_id", "name", truncated_mean("_delay", "_both").alias("avg_delay_by_riders")
    )


def snapshot_end(orders: DataFrame) -> Column:
    """Midnight after the newest order: the default 'as of' time of a snapshot.

    A scalar subquery, so the reports stay lazy and deterministic.
    """
    newest = orders.agg(F.max("order_date")).scalar()
    return F.to_date(newest).cast("timestamp_ntz") + F.make_dt_interval(F.lit(1))


def _as_of(as_of: dt.datetime | Column | None) -> Column:
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of
    return wall_clock(as_of)


def inactive_riders_literal(
    deliveries: DataFrame, riders: DataFrame, as_of: dt.datetime | Column | None = None, days: int = 30
) -> DataFrame:
    """The legacy inactivity rule, kept so its output can be compared.

    It takes the longest delivery duration in minutes, reads it as a number
    of days after 1900-01-01, and compares that date with ``as_of`` minus
    ``days``; so nearly every rider qualifies.  Without ``as_of``, it is now.  ``inactive_riders`` answers
    the question it meant to ask.
    """
    longest = (
        deliveries.where(F.col("delivery_person_id").isNotNull())
        .groupBy("delivery_person_id")
        .agg(F.max("delivery_time").alias("last_delivery_date"))
    )
    as_date = F.date_add(F.lit(LEGACY_DAY_ZERO), F.col("last_delivery_date")).cast("timestamp_ntz")
    cutoff = _as_of(as_of) - F.make_dt_interval(F.lit(days))
    return (
        _names(riders)
        .join(longest, "delivery_person_id", "left")
        .where(F.col("last_delivery_date").isNull() | (as_date < cutoff))
        .select("delivery_person_id", "name", F.col("last_delivery_date").cast("int"))
    )


def inactive_riders(
    orders: DataFrame,
    deliveries: DataFrame,
    riders: DataFrame,
    as_of: dt.datetime | Column | None = None,
    days: int = 30,
) -> DataFrame:
    """Riders with no completed delivery in the ``days`` before ``as_of``.

    A completion is a Delivered attempt at its order's time plus the
    delivery minutes; completions after ``as_of`` are ignored.
    Without ``as_of``, it is the current time in the session's zone.
    """
    as_of_col = _as_of(as_of)
    completed_at = F.col("order_date") + F.make_dt_interval(mins=F.col("delivery_time"))
    completions = (
        deliveries.where(
            is_status("delivery_status", DELIVERED)
            & F.col("delivery_person_id").isNotNull()
            & F.col("delivery_time").isNotNull()
        )
        .select("order_id", "delivery_person_id", "delivery_time")
        .join(orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id")
        .select("delivery_person_id", completed_at.alias("completed_at"))
        .where(F.col("completed_at") <= as_of_col)
        .groupBy("delivery_person_id")
        .agg(F.max("completed_at").alias("last_delivery_at"))
    )
    cutoff = as_of_col - F.make_dt_interval(F.lit(days))
    return (
        _names(riders)
        .join(completions, "delivery_person_id", "left")
        .where(F.col("last_delivery_at").isNull() | (F.col("last_delivery_at") < cutoff))
        .select("delivery_person_id", "name", "last_delivery_at")
    )


def _delivered_order_rows(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivery rows (any attempt status) of Delivered orders, with the order amount."""
    return deliveries.where(F.col("delivery_person_id").isNotNull()).select("order_id", "delivery_person_id").join(
        orders.where(is_status("status", DELIVERED)).select("order_id", "total_amount"), "order_id"
    )


def top_riders_by_revenue(orders: DataFrame, deliveries: DataFrame, riders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` riders carrying the most Delivered-order revenue, with count, mean and rank.

    An order counts once per delivery row.  The rank window runs only over
    the ``n`` returned rows, after the distributed top-n.
    """
    stats = (
        _delivered_order_rows(orders, deliveries)
        .groupBy("delivery_person_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            F.count("total_amount").alias("_priced"),
        )
        .join(_names(riders), "delivery_person_id")
        .select(
            "delivery_person_id",
            "name",
            "total_orders",
            "total_revenue",
            rounded_ratio("total_revenue", "_priced", places=6, precision=16).alias("avg_revenue"),
        )
    )
    top = top_n(stats, [F.col("total_revenue").desc_nulls_last(), F.col("delivery_person_id").asc()], n)
    rank = F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last()))
    return top.withColumn("rank_over_total_rev", rank.cast("int"))


def rider_scorecard(riders: DataFrame, deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per rider: attempts, success share, mean delay and revenue carried."""
    delay = F.col("delivery_time") - F.col("estimated_time")
    attempts = (
        deliveries.where(F.col("delivery_person_id").isNotNull())
        .groupBy("delivery_person_id")
        .agg(
            F.count(F.lit(1)).alias("_attempts"),
            count_where(is_status("delivery_status", DELIVERED)).alias("_successes"),
            F.sum(delay).alias("_delay"),
            F.count(delay).alias("_both"),
        )
    )
    carried = (
        deliveries.where(is_status("delivery_status", DELIVERED) & F.col("delivery_person_id").isNotNull())
        .select("order_id", "delivery_person_id")
        .join(orders.select("order_id", "total_amount"), "order_id")
        .groupBy("delivery_person_id")
        .agg(F.sum("total_amount").alias("carried_revenue"))
    )
    return (
        _names(riders)
        .join(attempts, "delivery_person_id", "left")
        .join(carried, "delivery_person_id", "left")
        .select(
            "delivery_person_id",
            "name",
            F.coalesce("_attempts", F.lit(0)).alias("attempts"),
            F.coalesce("_successes", F.lit(0)).alias("successes"),
            percentage("_successes", "_attempts").alias("success_pct"),
            rounded_ratio("_delay", "_both", places=2, precision=12).alias("avg_delay"),
            F.col("carried_revenue").cast("decimal(22,2)").alias("carried_revenue"),
        )
    )


def rider_peak_load(riders: DataFrame, deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """The most deliveries each rider carried at once, when that was first, and the time with two or more.

    A sweep over each rider's moments: a delivery adds one at its order's
    time and takes it away when its minutes are over.  What happens at the
    same moment is added up first, so touching deliveries don't overlap.
    """
    carried = (
        deliveries.where(is_status("delivery_status", DELIVERED) & (F.col("delivery_time") > 0))
        .join(orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id")
        .select("delivery_person_id", F.inline(F.array(
            F.struct(F.col("order_date").alias("at"), F.lit(1).alias("change")),
            F.struct((F.col("order_date") + F.make_dt_interval(mins="delivery_time")).alias("at"), F.lit(-1).alias("change")),
        )))
    )
    sweep = Window.partitionBy("delivery_person_id").orderBy("at")
    moments = carried.groupBy("delivery_person_id", "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started")
    ).select(
        "delivery_person_id", "at", "started", F.sum("change").over(sweep).alias("load"),
        F.timestamp_diff("MICROSECOND", F.col("at"), F.lead("at").over(sweep)).alias("lasts"),
    )
    loads = moments.groupBy("delivery_person_id").agg(
        F.sum("started").alias("deliveries"),
        F.min(F.struct((-F.col("load")).alias("minus_load"), "at")).alias("peak"),
        F.coalesce(F.sum(F.when(F.col("load") > 1, F.col("lasts"))), F.lit(0)).alias("shared"),
    )
    return loads.join(_names(riders), "delivery_person_id").select(
        "delivery_person_id", "name", "deliveries", (-F.col("peak.minus_load")).alias("peak_load"),
        F.col("peak.at").alias("peak_at"), int_div("shared", F.lit(1_000_000)).alias("shared_seconds"),
    )


def run_rider_peak_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rider_peak_load(t.riders, t.deliveries, t.food_orders)


def run_rider_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rider_ranking(t.deliveries, t.riders)


def run_rider_success_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rider_success_ranking(t.deliveries, t.riders)


def run_rider_average_delay(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rider_average_delay(t.deliveries, t.riders)


def run_inactive_riders_literal(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inactive_riders_literal(t.deliveries, t.riders, snapshot_end(t.food_orders))


def run_inactive_riders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inactive_riders(t.food_orders, t.deliveries, t.riders, snapshot_end(t.food_orders))


def run_top_riders_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_riders_by_revenue(t.food_orders, t.deliveries, t.riders)


def run_rider_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rider_scorecard(t.riders, t.deliveries, t.food_orders)
