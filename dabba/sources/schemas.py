"""Declared schemas of the marketplace tables.

Money is decimal(12,2) rupees, durations are whole minutes and timestamps
carry no time zone.  The first column of each snapshot table is its id.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT, INT, STRING, DOUBLE = LongType(), IntegerType(), StringType(), DoubleType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
RATING = DecimalType(3, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    """A schema of nullable fields, in order."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])

CUSTOMERS = _schema(
    ("customer_id", BIGINT), ("name", STRING), ("email", STRING), ("phone", STRING),
    ("location", STRING), ("total_orders", INT), ("average_rating", RATING),
)
RESTAURANTS = _schema(
    ("restaurant_id", BIGINT), ("name", STRING), ("cuisine_type", STRING), ("owner_name", STRING),
    ("average_delivery_time", INT), ("rating", RATING), ("total_orders", INT),
)
RIDERS = _schema(
    ("delivery_person_id", BIGINT), ("name", STRING), ("contact_number", STRING), ("vehicle_type", STRING),
    ("total_deliveries", INT), ("average_rating", RATING), ("location", STRING),
)
FOOD_ORDERS = _schema(
    ("order_id", BIGINT), ("customer_id", BIGINT), ("restaurant_id", BIGINT), ("order_date", TIMESTAMP),
    ("status", STRING), ("total_amount", MONEY), ("payment_mode", STRING),
)
DELIVERIES = _schema(
    ("delivery_id", BIGINT), ("order_id", BIGINT), ("delivery_person_id", BIGINT), ("delivery_status", STRING),
    ("delivery_time", INT), ("estimated_time", INT), ("delivery_fee", MONEY), ("distance", DOUBLE),
    ("vehicle_type", STRING),
)
ORDER_UPDATES = _schema(
    ("update_id", BIGINT), ("order_id", BIGINT), ("customer_id", BIGINT), ("restaurant_id", BIGINT),
    ("status", STRING), ("event_time", TIMESTAMP), ("received_at", TIMESTAMP), ("total_amount", MONEY),
    ("payment_mode", STRING), ("source", STRING),
)

SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "restaurants": RESTAURANTS,
    "riders": RIDERS,
    "food_orders": FOOD_ORDERS,
    "deliveries": DELIVERIES,
    "order_updates": ORDER_UPDATES,
}

# The id column of each snapshot table.
KEYS: dict[str, str] = {
    "customers": "customer_id",
    "restaurants": "restaurant_id",
    "riders": "delivery_person_id",
    "food_orders": "order_id",
    "deliveries": "delivery_id",
}

SNAPSHOT_TABLES = ("customers", "restaurants", "riders", "food_orders", "deliveries")
