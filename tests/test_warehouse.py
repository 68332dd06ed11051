"""The warehouse refresh, and reports that read its tables by name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest

from dabba.jobs.nightly import nightly_reports
from dabba.jobs.warehouse import refresh_warehouse
from dabba.plans import customers, dashboards
from dabba.sources.schemas import KEYS, SNAPSHOT_TABLES
from dabba.sources.tables import Tables, in_database, table_path
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def database(spark, odd):
    name = f"refresh_{uuid.uuid4().hex[:8]}"
    return name, sorted(map(tuple, refresh_warehouse(spark, odd, name).collect()))


def test_counts_add_up_and_tables_hold_them(spark, odd, database):
    name, rows = database
    assert [row[0] for row in rows] == sorted(SNAPSHOT_TABLES)
    for table, read, quarantined, added, row_count in rows:
        assert row_count == read - quarantined + added == spark.table(f"{name}.{table}").count()
        raw = spark.read.parquet(table_path(odd, table))
        key = KEYS[table]
        assert read == raw.count()
        assert read - quarantined == raw.where(f"{key} IS NOT NULL").groupBy(key).count().where("count = 1").count()
        assert added == 0 or table == "food_orders"


def test_second_run_returns_the_same_and_readers_keep_their_files(spark, odd, database):
    name, rows = database
    reading = spark.table(f"{name}.food_orders")
    before = sorted(reading.collect(), key=str)
    assert sorted(map(tuple, refresh_warehouse(spark, odd, name).collect())) == rows
    assert sorted(reading.collect(), key=str) == before
    assert sorted(spark.table(f"{name}.food_orders").collect(), key=str) == before


def test_failed_refresh_leaves_the_published_tables(spark, odd, database):
    name = database[0]
    before = spark.table(f"{name}.customers").inputFiles()
    incomplete = tempfile.mkdtemp(prefix="dabba-test-")
    for table in ("customers", "restaurants", "riders", "deliveries"):
        os.symlink(table_path(odd, table), table_path(incomplete, table))
    with pytest.raises(Exception, match="food_orders"):
        refresh_warehouse(spark, incomplete, name)
    assert spark.table(f"{name}.customers").inputFiles() == before


def test_reports_run_on_the_database_by_name(spark, database):
    root = in_database(database[0])
    folder = tempfile.mkdtemp(prefix="dabba-test-")
    for table in SNAPSHOT_TABLES:
        spark.table(f"{database[0]}.{table}").write.parquet(table_path(folder, table))
    for report in (customers.run_top_customers, dashboards.run_sales_cube):
        assert_same_rows(report(spark, root).collect(), report(spark, folder).collect())
    reports = {"top_customers": lambda t, a: customers.top_customers(t.customers, t.food_orders)}
    done = nightly_reports(spark, root, f"{folder}/reports", dt.date(2025, 1, 1), reports).collect()
    assert [tuple(row) for row in done] == [("top_customers", 10)]
    assert Tables(spark, root).customers.count() == spark.table(f"{database[0]}.customers").count()
