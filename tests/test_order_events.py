"""Overdue alerts and order lifecycles on shuffled, repeated and late events."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from dabba.plans import dashboards, lifecycle, revenue
from dabba.sources.schemas import CUSTOMERS, FOOD_ORDERS, ORDER_UPDATES, RESTAURANTS
from dabba.sources.tables import Tables

START = dt.datetime(2024, 11, 5, 12)


def event(update_id: int, order_id: int, status: str, minute: float, received: float | None = None, restaurant: int | None = None):
    """A made-up feed event, so many minutes after START."""
    at, got = (START + dt.timedelta(minutes=m) for m in (minute, minute if received is None else received))
    return (update_id, order_id, None, restaurant, status, at, got, None, None, "app")


def land(folder: str, number: int, table: pa.Table) -> None:
    path = os.path.join(folder, f"part-{number:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number,) * 2)


def land_events(spark, folder: str, number: int, rows: list[tuple]) -> None:
    land(folder, number, spark.createDataFrame(rows, ORDER_UPDATES).toArrow())


def plain_lifecycle(rows: list[tuple]) -> set[tuple]:
    orders: dict[int, list] = {}
    for row in {row[0]: row for row in rows}.values():
        orders.setdefault(row[1], []).append((row[5], row[6], row[0], row[4]))
    found = set()
    for order_id, events in orders.items():
        events.sort()
        first = lambda *names: next((time for time, _, _, status in events if status in names), None)
        ends = [status for *_, status in events if status in ("Delivered", "Cancelled", "Not Fulfilled")]
        times = [first("Placed"), first("Accepted"), first("Out for Delivery"), first("Delivered", "Cancelled", "Not Fulfilled")]
        waits = [None if None in pair else int((pair[1] - pair[0]).total_seconds()) for pair in zip(times, times[1:])]
        found.add((order_id, *times, *waits, events[-1][-1], sum(a != b for a, b in zip(ends, ends[1:]))))
    return found


def test_lifecycles_equal_a_walk_over_shuffled_repeated_events(spark):
    rng = random.Random(9)
    statuses = ["Placed", "Accepted", "Out for Delivery", "Delivered", "Cancelled", "Not Fulfilled"]
    rows = [
        event(i, rng.randrange(60), rng.choice(statuses), rng.randrange(40) + rng.random(), rng.randrange(3)) for i in range(500)
    ]
    rows += rng.sample(rows, 120)
    rng.shuffle(rows)
    got = lifecycle.order_lifecycle(spark.createDataFrame(rows, ORDER_UPDATES)).collect()
    assert len(got) == 60 and set(map(tuple, got)) == plain_lifecycle(rows)


def test_late_events_correct_the_stored_status_history(spark):
    rows = [event(1, 1, "Placed", 0), event(2, 1, "Accepted", 10), event(3, 1, "accepted ", 20), event(4, 2, "Placed", 5)]
    late = [event(5, 1, "Cancelled", 15, received=99), event(6, 1, "Placed", 20, received=98)]
    feed, all_events = (spark.createDataFrame(part, ORDER_UPDATES) for part in (rows, rows + late))
    history = lifecycle.order_status_history(feed)
    corrected = lifecycle.correct_status_history(history, all_events, spark.createDataFrame(late, ORDER_UPDATES))
    minute = lambda n: START + dt.timedelta(minutes=n)
    assert sorted(map(tuple, corrected.collect()), key=lambda row: row[::2]) == [
        (1, "Placed", minute(0), minute(10)), (1, "Accepted", minute(10), minute(15)), (1, "Cancelled", minute(15), minute(20)),
        (1, "Placed", minute(20), None), (2, "Placed", minute(5), None),
    ]
    moments = spark.createDataFrame([(1, minute(-1)), (1, minute(0)), (1, minute(15)), (1, minute(500)), (3, minute(0))], "order_id long, at timestamp_ntz")
    assert sorted((row[0], row[1], row[2]) for row in lifecycle.status_at(corrected, moments).collect()) == [
        (1, minute(-1), None), (1, minute(0), "Placed"), (1, minute(15), "Cancelled"), (1, minute(500), "Placed"), (3, minute(0), None)
    ]


def test_only_planted_jumps_are_anomalies(spark):
    # Made-up sales: the same every week but for two days.
    odd_days = {80: 900, 101: 0}
    orders = [
        (day, 1, 1, START + dt.timedelta(days=day), "Delivered", Decimal(odd_days.get(day, 100 + day % 7)), "Card")
        for day in range(130)
    ]
    customers = spark.createDataFrame([(1, None, None, None, "a, b, Town", None, None)], CUSTOMERS)
    found = revenue.revenue_anomalies(customers, spark.createDataFrame(orders, FOOD_ORDERS)).collect()
    assert {(row.order_day - START.date()).days for row in found} == set(odd_days)


def test_every_grouping_of_the_cube_holds_all_orders(spark, odd):
    orders = Tables(spark, odd).food_orders.count()
    flags = ["all_months", "all_cities", "all_cuisines", "all_payments"]
    sums = dashboards.run_sales_cube(spark, odd).groupBy(flags).sum("orders").collect()
    assert len({row[:4] for row in sums}) == 16 and {row[4] for row in sums} == {orders}
    t = Tables(spark, odd)
    assert dashboards.sales_cube(t.customers, t.restaurants, t.food_orders.limit(0)).collect() == []


def test_cube_counts_customers_without_repeating_the_orders(spark, monkeypatch):
    monkeypatch.setattr(dashboards, "ORDERS_PER_TASK", 50)
    # Made-up orders, some without a customer, a restaurant's cuisine or a payment mode.
    orders = [
        (n, None if n % 11 == 0 else n * n % 17, n * 7 % 5, START + dt.timedelta(days=n * 13 % 90), "Delivered", Decimal(n), [None, "Card", "Cash"][n * n % 3])
        for n in range(400)
    ]
    customers = [(c, None, None, None, f"a, b, Town {c % 3}", None, None) for c in range(15)]
    restaurants = [(r, None, [None, "Thai", "Pizza"][r % 3], None, None, None, None) for r in range(5)]
    cube = dashboards.sales_cube(
        spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(restaurants, RESTAURANTS),
        spark.createDataFrame(orders, FOOD_ORDERS),
    )
    ordering = defaultdict(set)
    for _, customer, restaurant, date, _, _, payment in orders:
        town = f"Town {customer % 3}" if customer is not None and customer < 15 else None
        values = (f"{date:%Y-%m}", town, restaurants[restaurant][2], payment)
        for flags in product([False, True], repeat=4):
            key = *(None if flag else value for value, flag in zip(values, flags)), *flags
            ordering[key] |= {customer} - {None}
    assert {tuple(row[:8]): row.active_customers for row in cube.collect()} == {key: len(who) for key, who in ordering.items()}
    # The plan's text starts with its last step: only sums are copied for the subtotals, never the orders.
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Expand") < plan.index("partial_count(1)")
