"""Reading the marketplace tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dabba.sources.schemas import SCHEMAS

DATABASE_ROOT = "database:"


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``: a Parquet file or folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def in_database(database: str) -> str:
    """The root that makes readers and reports take their tables by name from a catalog database."""
    return f"{DATABASE_ROOT}{database}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema, from a folder or from a database (``in_database``).

    Giving the schema skips footer inference and fixes the column types, so
    every report sees the same types whatever wrote the files.  A column that
    only partitions the table still prunes folders but isn't returned.
    """
    if root.startswith(DATABASE_ROOT):
        return spark.table(f"`{root.removeprefix(DATABASE_ROOT)}`.`{name}`").select(*SCHEMAS[name].fieldNames())
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name)).select(*SCHEMAS[name].fieldNames())


class Tables:
    """Lazily read tables of one folder or database, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.root, "customers")

    @cached_property
    def restaurants(self) -> DataFrame:
        return read_table(self.spark, self.root, "restaurants")

    @cached_property
    def riders(self) -> DataFrame:
        return read_table(self.spark, self.root, "riders")

    @cached_property
    def food_orders(self) -> DataFrame:
        return read_table(self.spark, self.root, "food_orders")

    @cached_property
    def deliveries(self) -> DataFrame:
        return read_table(self.spark, self.root, "deliveries")

    @cached_property
    def order_updates(self) -> DataFrame:
        return read_table(self.spark, self.root, "order_updates")

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row and column of one table, for exploration.

    Returned lazily: a caller that selects a few columns or filters gets a
    pruned, pushed-down Parquet scan, not a full read.
    """
    return read_table(spark, root, name)


def run_scan_customers(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "customers")


def run_scan_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "restaurants")


def run_scan_food_orders(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "food_orders")


def run_scan_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "deliveries")


def run_scan_riders(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "riders")
