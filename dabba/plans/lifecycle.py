"""Reports over the history of single orders, from the status feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.sources.tables import Tables
from dabba.streaming.feed import OPEN_STATUSES
from dabba.streaming.merge import recognised_events

EVENT_ORDER = ("event_time", "received_at", "update_id")


def order_lifecycle(updates: DataFrame) -> DataFrame:
    """Per order: when it was placed, accepted, picked up and finished, the waits between, and reversals.

    A reversal is a finishing event whose status differs from that of the
    finishing event before it.  Copies of an event sort next to each other
    and change nothing, so the feed is shuffled once, by order.
    """
    finishing = ~F.col("status").isin(OPEN_STATUSES)
    earlier = Window.partitionBy("order_id").orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    outcome_before = F.last(F.when(finishing, F.col("status")), ignorenulls=True).over(earlier)
    events = recognised_events(updates).select(
        "order_id", *EVENT_ORDER, "status", (finishing & (F.col("status") != outcome_before)).alias("reverses")
    )

    def first_time(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("event_time")))

    def seconds(start: str, end: str) -> Column:
        return F.timestamp_diff("SECOND", F.col(start), F.col(end))

    return (
        events.groupBy("order_id").agg(
            first_time(F.col("status") == "Placed").alias("placed_at"),
            first_time(F.col("status") == "Accepted").alias("accepted_at"),
            first_time(F.col("status") == "Out for Delivery").alias("out_at"),
            first_time(finishing).alias("finished_at"),
            F.max(F.struct(*EVENT_ORDER, "status"))["status"].alias("final_status"),
            F.count_if("reverses").alias("reversals"),
        ).select(
            "order_id", "placed_at", "accepted_at", "out_at", "finished_at",
            seconds("placed_at", "accepted_at").alias("accept_s"),
            seconds("accepted_at", "out_at").alias("kitchen_s"),
            seconds("out_at", "finished_at").alias("ride_s"),
            "final_status", "reversals",
        )
    )


def order_status_history(updates: DataFrame) -> DataFrame:
    """Every order's periods of one status: order_id, status, valid_from and valid_to (excluded; NULL for the last).

    Of events at the same moment the last one received counts.  The periods
    depend on what happened when, not on when the feed reported it.
    """
    moments = recognised_events(updates).groupBy("order_id", "event_time").agg(
        F.max(F.struct("received_at", "update_id", "status"))["status"].alias("status")
    )
    in_order = Window.partitionBy("order_id").orderBy("event_time")
    return (
        moments.withColumn("before", F.lag("status").over(in_order))
        .where(~F.col("status").eqNullSafe(F.col("before")))
        .select("order_id", "status", F.col("event_time").alias("valid_from"), F.lead("event_time").over(in_order).alias("valid_to"))
    )


def correct_status_history(history: DataFrame, updates: DataFrame, arrived: DataFrame) -> DataFrame:
    """The history after events ``arrived``, however late; ``updates`` is the whole feed with them.

    Only the periods of orders with new events are worked out again.
    """
    touched = recognised_events(arrived).select("order_id").distinct()
    again = order_status_history(updates.join(touched, "order_id", "left_semi"))
    return history.join(touched, "order_id", "left_anti").unionByName(again)


def status_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (order_id, at) with the status that each order had then; NULL before its first event."""
    then = (F.col("m.at") >= F.col("h.valid_from")) & (F.col("h.valid_to").isNull() | (F.col("m.at") < F.col("h.valid_to")))
    return moments.alias("m").join(
        history.alias("h"), (F.col("m.order_id") == F.col("h.order_id")) & then, "left"
    ).select("m.*", "h.status")


def run_order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return order_status_history(Tables(spark, root).order_updates)


def run_order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return order_lifecycle(Tables(spark, root).order_updates)
