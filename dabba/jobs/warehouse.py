"""The warehouse refresh: raw tables and status feed in, one database of named tables out.

Every refresh writes a whole new version of the five tables next to the
earlier ones.  Only when all of it is there do the table names move on to the
new files, so a refresh that fails leaves the published tables alone, and a
report that is still reading keeps its files.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from dabba.sources.loaders import load_table, read_loaded, read_quarantine
from dabba.sources.schemas import SCHEMAS, SNAPSHOT_TABLES
from dabba.sources.tables import read_table, table_path
from dabba.streaming.merge import merge_order_updates

DATABASE = "marketplace"


def publish(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Let table ``name`` of the database read the Parquet files under ``path``."""
    table = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(table):
        escaped = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{escaped}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=SCHEMAS[name])


def refresh_warehouse(spark: SparkSession, raw_root: str, database: str = DATABASE) -> DataFrame:
    """Load the raw tables, merge the feed into the orders and publish all five by name.

    Returns one row per table: table_name, rows_read, rows_quarantined,
    rows_added (orders that only the feed knew) and row_count.  Refused rows
    stay beside the version's tables, each with its reason.  Earlier versions
    are left for the caller to clear away.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    version = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/versions/{uuid.uuid4().hex}"

    def load(name: str) -> tuple[str, int, int, int, int]:
        loaded = load_table(spark, name, table_path(raw_root, name), f"{version}/loaded")
        path, kept = loaded.clean_path, read_loaded(spark, loaded).count()
        row_count = kept
        if name == "food_orders":
            path = table_path(version, name)
            merged = merge_order_updates(read_loaded(spark, loaded), read_table(spark, raw_root, "order_updates"))
            # Files of neighbouring dates let date filters skip most of them.
            merged.repartitionByRange("order_date").sortWithinPartitions("order_date").write.parquet(path)
            row_count = spark.read.schema(SCHEMAS[name]).parquet(path).count()
        read = spark.read.parquet(table_path(raw_root, name)).count()
        return path, read, read_quarantine(spark, loaded).count(), row_count - kept, row_count

    with ThreadPoolExecutor(len(SNAPSHOT_TABLES)) as pool:
        loads = dict(zip(SNAPSHOT_TABLES, pool.map(load, SNAPSHOT_TABLES)))
    for name, (path, *_) in loads.items():
        publish(spark, database, name, path)
    return spark.createDataFrame(
        [(name, *counts) for name, (_, *counts) in loads.items()],
        "table_name string, rows_read long, rows_quarantined long, rows_added long, row_count long",
    )


def run_refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return refresh_warehouse(spark, root)
