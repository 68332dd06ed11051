"""Reports and jobs on a few invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from dabba.plans import approximate, customers, restaurants, riders
from dabba.sources import loaders
from dabba.sources.schemas import SCHEMAS
from dabba.sources.tables import Tables, table_path


def table(spark, name, rows):
    """Rows of a marketplace table from dicts; what isn't given is null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(field) for field in schema.fieldNames()) for row in rows], schema)


def order(order_id, customer_id, restaurant_id, when, status, amount):
    return {
        "order_id": order_id, "customer_id": customer_id, "restaurant_id": restaurant_id,
        "order_date": when and dt.datetime.fromisoformat(when), "status": status,
        "total_amount": amount and Decimal(amount),
    }


@pytest.fixture(scope="module")
def orders(spark):
    return table(spark, "food_orders", [
        order(1, 1, 10, "2024-03-01 12:10", "Delivered", "100.00"),
        order(2, 1, 10, "2024-03-01 12:50", "Delivered", "50.00"),
        order(3, 1, 10, "2024-03-04 19:00", "Cancelled", "70.00"),
        order(4, 2, 10, "2024-03-04 19:30", "Delivered", "150.00"),
        order(5, 3, 20, "2024-03-05 00:05", "Delivered", "80.00"),
        order(6, 3, 20, None, "Pending", "10.00"),
        order(7, None, 20, "2024-03-05 23:59", "Delivered", None),
    ])


@pytest.fixture(scope="module")
def people(spark):
    return table(spark, "customers", [
        {"customer_id": 1, "name": "Asha", "location": "North, 1 Lane, Puri"},
        {"customer_id": 2, "name": "Bela", "location": "South, 2 Lane, Puri"},
        {"customer_id": 3, "name": "Chand", "location": "South, 3 Lane , Tal "},
        {"customer_id": 4, "name": "Dev", "location": None},
    ])


@pytest.fixture(scope="module")
def deliveries(spark):
    return table(spark, "deliveries", [
        {"delivery_id": 1, "order_id": 1, "delivery_person_id": 7, "delivery_status": "Delivered", "delivery_time": 20},
        {"delivery_id": 2, "order_id": 2, "delivery_person_id": 8, "delivery_status": "Delivered", "delivery_time": 31},
        {"delivery_id": 3, "order_id": 4, "delivery_person_id": 8, "delivery_status": "Failed", "delivery_time": None},
        {"delivery_id": 4, "order_id": 4, "delivery_person_id": 7, "delivery_status": "Delivered", "delivery_time": 40},
        {"delivery_id": 5, "order_id": 3, "delivery_person_id": 7, "delivery_status": "Failed", "delivery_time": 12},
        {"delivery_id": 6, "order_id": 99, "delivery_person_id": 7, "delivery_status": "Delivered", "delivery_time": 5},
    ])


@pytest.fixture(scope="module")
def crew(spark):
    return table(spark, "riders", [{"delivery_person_id": 7, "name": "Gita"}, {"delivery_person_id": 8, "name": "Hari"}])


def test_order_day_gaps(orders):
    got = {(r.customer_id, r.order_day): (r.previous_day, r.day_gap) for r in customers.order_day_gaps(orders).collect()}
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    assert got[1, first] == (None, None) and got[1, second] == (first, 3) and got[2, second] == (None, None)


def test_restaurant_peak_hour(spark, orders):
    places = table(spark, "restaurants", [{"restaurant_id": 10, "name": "Tiffin"}, {"restaurant_id": 20, "name": "Thali"}])
    # Restaurant 10 has two orders at noon and two at seven: the earlier hour wins.
    got = {r.restaurant_id: (r.restaurant_name, r.peak_hour, r.total_orders)
           for r in restaurants.restaurant_peak_hour(places, orders).collect()}
    assert got == {10: ("Tiffin", "12 PM", 2), 20: ("Thali", "12 AM", 1)}


def test_top_customers_per_city_keep_ties(people, orders):
    got = customers.top_customers_per_city(people, orders).collect()
    assert {(r.city, r.name, r.rnk) for r in got} >= {("Tal", "Chand", 1)}
    assert len({r.total_spent for r in got if r.city == "Puri"}) == 1


@pytest.mark.parametrize("customers_a_day", [20, 20_000])
def test_daily_customers_are_exact_for_any_day(spark, customers_a_day):
    rows = spark.range(3 * customers_a_day).selectExpr(
        f"id % {customers_a_day} AS customer_id", "TIMESTAMP_NTZ '2024-01-01 10:00:00' AS order_date"
    )
    got = approximate.approx_daily_active_customers(rows).first()
    assert (got.active_customers, got.orders) == (customers_a_day, 3 * customers_a_day)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_inactivity_does_not_depend_on_the_session_zone(spark, orders, deliveries, crew, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Hari's last delivery ended on 1 March at 13:21.
        at = lambda minute: dt.datetime(2024, 3, 31, 13, minute)
        got = [{r.name for r in riders.inactive_riders(orders, deliveries, crew, at(m)).collect()} for m in (21, 22)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [set(), {"Hari"}]


def test_inactivity_counts_from_now_unless_told_otherwise(spark, crew):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    recent, old = (str(now - dt.timedelta(days=days))[:16] for days in (3, 40))
    orders = table(spark, "food_orders", [order(1, 1, 10, recent, "Delivered", "1.00"), order(2, 1, 10, old, "Delivered", "1.00")])
    known = sorted(crew.select("delivery_person_id", "name").collect())[:2]
    deliveries = table(spark, "deliveries", [
        {"delivery_id": i, "order_id": i, "delivery_person_id": rider.delivery_person_id, "delivery_status": "Delivered",
         "delivery_time": 30} for i, rider in enumerate(known, start=1)
    ])
    silent = {row.delivery_person_id for row in riders.inactive_riders(orders, deliveries, crew).collect()}
    assert known[0].delivery_person_id not in silent and known[1].delivery_person_id in silent
    assert riders.inactive_riders_literal(deliveries, crew).count() == crew.count()


def test_phones_match_whatever_their_white_space(spark):
    rows = table(spark, "customers", [
        {"customer_id": 1, "phone": "+99 1234567890"}, {"customer_id": 2, "phone": "+99\u00a01234567890"},
    ])
    assert {r.cluster_id for r in customers.customer_identity_clusters(rows).collect()} == {1}


def test_reports_read_what_the_loader_wrote(spark, orders):
    raw, out = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="loaded-")
    orders.write.parquet(table_path(raw, "food_orders"))
    few = tempfile.mkdtemp(prefix="raw-")
    orders.where("order_id = 1").selectExpr("* EXCEPT (total_amount)", "'100.005' AS total_amount").unionByName(
        orders.where("order_id = 2").selectExpr("* EXCEPT (total_amount)", "'50.0' AS total_amount")
    ).write.parquet(table_path(few, "food_orders"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        loaders.load_table(spark, "food_orders", table_path(raw, "food_orders"), out)
        assert Tables(spark, out).food_orders.count() == 7
        again = loaders.load_table(spark, "food_orders", table_path(few, "food_orders"), out)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.order_id for r in Tables(spark, out).food_orders.collect()] == [2]
    assert [r.reason for r in loaders.read_quarantine(spark, again).collect()] == ["bad_type:total_amount"]
