"""Physical plans, cross-report invariants, edge cases and the RFM segmentation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dabba.jobs.nightly import NIGHTLY_REPORTS
from dabba.plans import customers, revenue, riders
from dabba.sources.schemas import FOOD_ORDERS
from dabba.sources.tables import Tables
from tests.comparing import assert_same_rows

AS_OF = dt.datetime(2025, 1, 1)

# Windows without a partition key run in one task.  They are allowed only
# over inputs bounded without the data growing: one row per calendar month
# or day, or one row per shuffle partition (the offsets of a distributed rank).
BOUNDED_ORDER_COLUMNS = ("year_month#", "orders_dates#", "_range_part#", "_p#")


def plan_nodes(df):
    """Every node of the physical plan before adaptive re-planning, subqueries included."""
    stack = [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        yield node
        for group in (node.children(), node.subqueries()):
            stack.extend(group.apply(i) for i in range(group.size()))


def child_names(node) -> list[str]:
    children = node.children()
    names = []
    while children.size() == 1:
        node = children.apply(0)
        names.append(node.getClass().getSimpleName())
        children = node.children()
    return names


@pytest.mark.parametrize("name", sorted(NIGHTLY_REPORTS))
def test_report_plan_stays_on_the_jvm_and_distributed(spark, sf001, name):
    df = NIGHTLY_REPORTS[name](Tables(spark, sf001), AS_OF)
    for node in plan_nodes(df):
        kind = node.getClass().getSimpleName()
        assert "EvalPython" not in kind, kind
        assert kind not in ("CartesianProductExec", "BroadcastNestedLoopJoinExec")
        if kind == "WindowExec" and node.partitionSpec().isEmpty():
            order = node.orderSpec().toString()
            after_limit = "TakeOrderedAndProjectExec" in child_names(node)
            assert after_limit or any(c in order for c in BOUNDED_ORDER_COLUMNS), (name, order)


def test_report_reads_only_the_columns_it_needs(spark, sf001):
    df = revenue.lost_revenue(Tables(spark, sf001).food_orders)
    scans = [n for n in plan_nodes(df) if n.getClass().getSimpleName() == "FileSourceScanExec"]
    assert len(scans) == 1
    read = set(scans[0].requiredSchema().fieldNames())
    assert read == {"status", "total_amount"}
    assert "status" in scans[0].toString()


# Invariants between reports --------------------------------------------------------


def test_hour_counts_sum_to_the_order_totals(spark, sf001):
    t = Tables(spark, sf001)
    dated = t.food_orders.where(F.col("order_date").isNotNull())
    peak = revenue.peak_order_hours(t.food_orders).where(F.col("order_time").isNotNull())
    assert peak.agg(F.sum("total_order")).first()[0] == dated.count()
    cancelled_by_hour = revenue.cancellations_by_hour(t.food_orders).agg(F.sum("total_cancel")).first()[0]
    assert cancelled_by_hour == revenue.cancellation_rate(t.food_orders).first().total_orders_cancel


def test_running_total_ends_at_all_revenue(spark, sf001):
    t = Tables(spark, sf001)
    last = revenue.running_daily_sales(t.food_orders).orderBy(F.col("orders_dates").desc_nulls_last()).first()
    monthly = revenue.monthly_revenue_trend(t.food_orders).agg(F.sum("revenue")).first()[0]
    assert last.running_total_daily_sales == monthly


def test_ordering_and_silent_customers_partition_the_customers(spark, sf001):
    t = Tables(spark, sf001)
    silent = {r.customer_id for r in customers.customers_without_orders(t.customers, t.food_orders).collect()}
    ordering = {r.customer_id for r in customers.customer_aov(t.customers, t.food_orders).collect()}
    assert not silent & ordering
    assert silent | ordering == {r.customer_id for r in t.customers.select("customer_id").collect()}


def test_repartitioned_input_gives_the_same_report(spark, sf001):
    t = Tables(spark, sf001)
    shuffled = t.food_orders.repartition(5, "restaurant_id")
    for build in (revenue.monthly_revenue_trend, revenue.running_daily_sales, revenue.peak_order_hours):
        assert_same_rows(build(shuffled).collect(), build(t.food_orders).collect())


# Edge cases on rows built here ------------------------------------------------------


def test_lost_revenue_is_null_without_cancellations(spark):
    fields = FOOD_ORDERS.fieldNames()
    base = dict.fromkeys(fields)
    row = {**base, "order_id": 1, "restaurant_id": 1, "status": "Delivered", "total_amount": Decimal("5.00")}
    orders = spark.createDataFrame([tuple(row[f] for f in fields)], FOOD_ORDERS)
    assert revenue.lost_revenue(orders).first().total_lost_revenue is None


# RFM segmentation against a brute-force computation -------------------------------------


def test_rfm_measures_match_pandas_and_scores_follow_them(spark, sf001):
    t = Tables(spark, sf001)
    got = customers.rfm_segments(t.customers, t.food_orders).toPandas().set_index("customer_id")

    orders = t.food_orders.select("customer_id", "order_date", "status", "total_amount").toPandas()
    orders = orders.dropna(subset=["customer_id", "order_date"])
    as_of = orders["order_date"].max().normalize() + pd.Timedelta(days=1)
    orders["delivered"] = orders["total_amount"].where(orders["status"] == "Delivered")
    expected = orders.groupby("customer_id").agg(
        last=("order_date", "max"), frequency=("order_date", "size"), monetary=("delivered", "sum")
    )
    known = set(t.customers.select("customer_id").toPandas()["customer_id"])
    expected = expected[expected.index.isin(known)]
    expected["recency_days"] = (as_of.normalize() - expected["last"].dt.normalize()).dt.days

    assert set(got.index) == set(expected.index)
    joined = got.join(expected, rsuffix="_expected")
    assert (joined["frequency"] == joined["frequency_expected"]).all()
    assert (joined["recency_days"] == joined["recency_days_expected"]).all()
    assert (joined["monetary"].astype(float) - joined["monetary_expected"].astype(float)).abs().max() < 1e-6

    for score in ("r_score", "f_score", "m_score"):
        assert got[score].between(1, 5).all()
    # A score never falls when its measure improves.
    for measure, score, sign in (("frequency", "f_score", 1), ("monetary", "m_score", 1), ("recency_days", "r_score", -1)):
        ordered = got.assign(_key=sign * got[measure].astype(float)).sort_values("_key")
        assert ordered.groupby("_key")[score].min().cummax().equals(ordered.groupby("_key")[score].min())
    assert set(got["segment"]) <= {"champions", "loyal", "new", "at_risk", "hibernating", "regular"}
