"""Jobs whose result SQL cannot state: checked against brute force, round trips or held-out quality."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dabba.jobs import nightly
from dabba.operators.ranking import global_rank, prior_max
from dabba.plans import approximate, customers, models
from dabba.sources import loaders
from dabba.sources.schemas import CUSTOMERS
from dabba.sources.tables import Tables, table_path


def scratch() -> str:
    return tempfile.mkdtemp(prefix="dabba-test-run-")


# Distributed rank and running maximum ---------------------------------------------


def test_global_rank_equals_window_rank(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 20), rng.choice([None, 1, 2, 3])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, a int, b int").repartition(7)
    order = [F.col("a").desc(), F.col("b").asc_nulls_first()]
    ours = {r.id: r.rk for r in global_rank(df, order, "rk").collect()}
    expected = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(Window.orderBy(*order))).collect()}
    assert ours == expected


def test_prior_max_excludes_equal_keys(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 300), rng.randint(0, 10_000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, t int, v int")
    got = {r.id: r.m for r in prior_max(df, "t", "v", "m").collect()}
    for i, t, _ in rows:
        earlier = [v for _, t2, v in rows if t2 < t]
        assert got[i] == (max(earlier) if earlier else None)


# Identity clusters ------------------------------------------------------------


def union_find_clusters(rows):
    parent = {cid: cid for cid, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, email, phone in rows:
        keys = []
        if email is not None and email.strip().lower():
            keys.append(("e", email.strip().lower()))
        if phone is not None and "".join(phone.split()):
            keys.append(("p", "".join(phone.split())))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = cid
    groups = {}
    for cid, _, _ in rows:
        groups.setdefault(find(cid), []).append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() if len(g) > 1 for cid in g}


def test_identity_clusters_on_built_rows(spark):
    # Made-up accounts for the test: a chain linked alternately by email and
    # phone, case and space variants, NULL and empty values that link nothing.
    rows = [
        (1, "a@x.org", "+99 1"),
        (2, " A@X.ORG ", "+99 2"),
        (3, "c@x.org", "+992"),
        (4, "c@x.org", None),
        (5, "", ""),
        (6, None, None),
        (7, "", " "),
        (8, "h@x.org", "+99 8"),
        (9, "i@x.org", "+99 8"),
        (10, None, "+99\t1"),
    ]
    df = spark.createDataFrame([(c, "n", e, p, None, None, None) for c, e, p in rows], CUSTOMERS)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customers.customer_identity_clusters(df).collect()}
    assert got == union_find_clusters(rows)
    assert got[4] == (1, 5)


def test_connected_components_of_a_long_chain(spark):
    from dabba.operators.graph import connected_components

    # A chain of 300 nodes, each sharing one key with the next, stored in
    # shuffled order, plus a separate pair and a node whose key is its own.
    pairs = [(i, f"k{i}") for i in range(300)] + [(i + 1, f"k{i}") for i in range(299)]
    pairs += [(1000, "solo"), (1001, "solo"), (2000, "alone")]
    random.Random(11).shuffle(pairs)
    edges = spark.createDataFrame(pairs, "n long, k string")
    got = {r.n: r.component for r in connected_components(edges, "n", "k").collect()}
    assert got == {**{i: 0 for i in range(300)}, 1000: 1000, 1001: 1000, 2000: 2000}


def test_identity_clusters_on_table(spark, sf001):
    t = Tables(spark, sf001)
    rows = [(r.customer_id, r.email, r.phone) for r in t.customers.select("customer_id", "email", "phone").collect()]
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customers.run_customer_identity_clusters(spark, sf001).collect()}
    assert got == union_find_clusters(rows)


# Approximate aggregates -------------------------------------------------------


def test_approx_daily_active_customers(spark, sf001):
    exact = (
        Tables(spark, sf001)
        .food_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("orders"))
    )
    truth = {r.order_day: (r.n, r.orders) for r in exact.collect()}
    got = {r.order_day: (r.active_customers, r.orders) for r in approximate.run_approx_daily_active_customers(spark, sf001).collect()}
    assert got.keys() == truth.keys()
    for day, (n, orders) in truth.items():
        est, got_orders = got[day]
        assert got_orders == orders
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def _rank_ok(values, chosen, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == chosen]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_median_order_value(spark, sf001):
    pdf = Tables(spark, sf001).food_orders.select("restaurant_id", "total_amount").toPandas().dropna()
    got = approximate.run_approx_median_order_value(spark, sf001).collect()
    assert len(got) == pdf["restaurant_id"].nunique()
    for r in got:
        values = list(pdf.loc[pdf["restaurant_id"] == r.restaurant_id, "total_amount"])
        assert r.orders == len(values)
        assert _rank_ok(values, r.median_amount, 0.5)


# Models -----------------------------------------------------------------------


def test_eta_model_beats_stored_estimate(spark, sf001):
    t = Tables(spark, sf001)
    predictions = models.delivery_eta_model(t.food_orders, t.deliveries)
    scored = predictions.join(t.deliveries, "delivery_id").where(
        F.col("delivery_time").isNotNull() & F.col("estimated_time").isNotNull()
    )
    errors = scored.agg(
        F.avg(F.abs(F.col("predicted_time") - F.col("delivery_time"))).alias("model"),
        F.avg(F.abs(F.col("estimated_time") - F.col("delivery_time"))).alias("estimate"),
        F.min("predicted_time").alias("lowest"),
    ).first()
    assert errors.lowest >= 0
    assert errors.model <= errors.estimate
    expected_rows = (
        t.deliveries.where(F.col("delivery_status") == "Delivered")
        .join(t.food_orders.where(F.col("order_date") >= F.lit(models.DEFAULT_CUTOFF)), "order_id")
        .count()
    )
    assert predictions.count() == expected_rows


def test_later_delivery_times_leave_earlier_features_alone(spark, sf001):
    t = Tables(spark, sf001)
    rows = models.eta_rows(t.food_orders, t.deliveries)
    later = F.col("order_date") >= F.lit("2024-06-01").cast("timestamp_ntz")
    changed = rows.withColumn("delivery_time", F.when(later, 999).otherwise(F.col("delivery_time")))
    before, after = (
        {tuple(row) for row in models._eta_features(data).where(~later).collect()} for data in (rows, changed)
    )
    assert before == after


def test_cancellation_model_beats_base_rate(spark, sf001):
    t = Tables(spark, sf001)
    quotes = spark.read.parquet(table_path(sf001, "order_quotes"))
    scores = models.cancellation_risk_model(t.customers, t.restaurants, t.food_orders, quotes)
    held_out = scores.join(t.food_orders.where(F.col("status").isNotNull()), "order_id").select(
        "cancel_probability", (F.col("status") == "Cancelled").cast("double").alias("y")
    )
    pdf = held_out.toPandas()
    train_rate = (
        t.food_orders.where(F.col("status").isNotNull() & (F.col("order_date") < F.lit(models.DEFAULT_CUTOFF)))
        .agg(F.avg((F.col("status") == "Cancelled").cast("double")))
        .first()[0]
    )
    p = pdf["cancel_probability"].clip(1e-6, 1 - 1e-6)
    model_loss = -(pdf["y"] * p.map(math.log) + (1 - pdf["y"]) * (1 - p).map(math.log)).mean()
    base_loss = -(pdf["y"] * math.log(train_rate) + (1 - pdf["y"]) * math.log(1 - train_rate)).mean()
    assert 0 <= pdf["cancel_probability"].min() and pdf["cancel_probability"].max() <= 1
    assert model_loss < 0.98 * base_loss
    assert abs(pdf["cancel_probability"].mean() - pdf["y"].mean()) < 0.03


# Load jobs --------------------------------------------------------------------


def test_loader_quarantines_null_repeated_and_mistyped_rows(spark):
    root = scratch()
    # Made-up raw customers for the test: a NULL id, an id on two rows (one
    # an exact copy), a counter that is not a number, and two good rows.
    raw = pd.DataFrame(
        {
            "customer_id": ["1", "2", "2", None, "4", "5", "2"],
            "name": [" Asha ", "Ben", "Ben", "Cy", "Dev", "Eli", "Ben"],
            "email": [None, "b@x", "b@x", "c@x", "d@x", "e@x", "b@x"],
            "phone": ["1", "2", "2", "3", "4", "5", "2"],
            "location": ["a, b, c", None, None, "x", "y", "z", None],
            "total_orders": ["3", "1", "1", "0", "many", "7", "1"],
            "average_rating": ["4.50", "3.00", "3.00", "1.00", "2.00", None, "3.00"],
        }
    )
    raw_path = os.path.join(root, "raw_customers.csv")
    raw.to_csv(raw_path, index=False)
    out = os.path.join(root, "out")
    for _ in range(2):
        result = loaders.load_table(spark, "customers", raw_path, out, fmt="csv")
    clean = loaders.read_loaded(spark, result)
    quarantined = loaders.read_quarantine(spark, result)
    assert clean.schema == CUSTOMERS
    assert sorted(r.customer_id for r in clean.collect()) == [1, 5]
    assert clean.where("customer_id = 1").first().name == " Asha "
    reasons = sorted(
        ((r.customer_id, r.reason) for r in quarantined.collect()),
        key=lambda pair: (pair[0] is not None, pair[0] or "", pair[1]),
    )
    assert reasons == [
        (None, "null_key"),
        ("2", "duplicate_key"),
        ("2", "duplicate_key"),
        ("2", "duplicate_key"),
        ("4", "bad_type:total_orders"),
    ]
    assert clean.count() + quarantined.count() == len(raw)


def test_load_food_orders_partitions_by_month(spark, odd):
    result = loaders.load_table(spark, "food_orders", table_path(odd, "food_orders"), scratch())
    months = {p.split("=")[1] for p in os.listdir(result.clean_path) if p.startswith("order_month=")}
    assert "__HIVE_DEFAULT_PARTITION__" in months or loaders.read_loaded(spark, result).where("order_date IS NULL").count() == 0
    assert any(m.startswith("2024-") for m in months)


# Streaming --------------------------------------------------------------------


def split_feed(root: str, parts: int, arrival_order: bool = False) -> list[str]:
    """The feed split into ``parts`` Parquet files, in stored order or in order of arrival."""
    feed = pq.read_table(table_path(root, "order_updates"))
    if arrival_order:
        feed = feed.sort_by([("received_at", "ascending"), ("update_id", "ascending")])
    folder = tempfile.mkdtemp(prefix="dabba-feed-")
    size = math.ceil(feed.num_rows / parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(feed.slice(i * size, size), path)
        # File streams take files in modification-time order: land them one second apart.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


def staged_source(files: list[str], upto: int) -> str:
    """A source folder holding the first ``upto`` feed files, as a feed that has arrived so far."""
    folder = tempfile.mkdtemp(prefix="dabba-source-")
    grow_source(folder, files, upto)
    return folder


def grow_source(folder: str, files: list[str], upto: int) -> None:
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy2(f, target)

# Daily tables and the nightly run -----------------------------------------------


def test_nightly_retries_once_and_skips_finished_reports(spark, sf001):
    out = scratch()
    calls = {"flaky": 0, "broken": 0}

    def flaky(t, as_of):
        calls["flaky"] += 1
        if calls["flaky"] == 1:
            raise RuntimeError("first attempt fails")
        return t.riders

    def broken(t, as_of):
        calls["broken"] += 1
        raise RuntimeError("always fails")

    reports = {"riders_copy": flaky, "lost_revenue": nightly.NIGHTLY_REPORTS["lost_revenue"], "broken": broken}
    run_date = dt.date(2025, 1, 1)
    with pytest.raises(RuntimeError):
        nightly.nightly_reports(spark, sf001, out, run_date, reports)
    assert calls == {"flaky": 2, "broken": 2}
    del reports["broken"]
    manifest = nightly.nightly_reports(spark, sf001, out, run_date, reports)
    assert calls["flaky"] == 2
    assert {r.report: r.row_count for r in manifest.collect()} == {"riders_copy": 100, "lost_revenue": 1}
