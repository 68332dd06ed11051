"""Forecasts against what happened after the cutoff."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dabba.functions.expressions import city, wall_clock
from dabba.plans import forecasts
from dabba.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def tables(spark, request):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_demand_forecast_beats_repeating_the_last_week(spark, tables):
    cutoff, horizon = forecasts.DEMAND_CUTOFF, 28
    located = tables.customers.select("customer_id", city("location").alias("city")).where("city IS NOT NULL")
    placed = tables.food_orders.where("order_date IS NOT NULL").join(located, "customer_id")
    counts = {
        (row.city, row.day): row["count"]
        for row in placed.groupBy("city", F.to_date("order_date").alias("day")).count().collect()
    }
    got = forecasts.city_demand_forecast(tables.customers, tables.food_orders).collect()
    cities = {name for name, day in counts if day < cutoff}
    assert len(got) == len(cities) * horizon and {row.city for row in got} == cities
    error = last_week = 0.0
    for name, day, expected in got:
        assert np.isfinite(expected) and expected >= 0
        real = counts.get((name, day), 0)
        week_before = cutoff - dt.timedelta(days=7 - (day - cutoff).days % 7)
        error += (expected - real) ** 2
        last_week += (counts.get((name, week_before), 0) - real) ** 2
    assert error < 0.9 * last_week
    earlier = tables.food_orders.where(F.col("order_date") < wall_clock(dt.datetime.combine(cutoff, dt.time())))
    assert sorted(forecasts.city_demand_forecast(tables.customers, earlier).collect()) == sorted(got)


def test_churn_chances_order_customers_and_are_calibrated(spark, tables):
    cutoff, horizon = forecasts.CHURN_CUTOFF, dt.timedelta(days=60)
    scores = forecasts.customer_churn_model(tables.customers, tables.food_orders).toPandas()
    ordered = tables.food_orders.where(F.col("order_date") < wall_clock(cutoff)).select("customer_id").distinct()
    assert len(scores) == tables.customers.join(ordered, "customer_id", "left_semi").count()
    after = (F.col("order_date") >= wall_clock(cutoff)) & (F.col("order_date") < wall_clock(cutoff + horizon))
    stayed = {row.customer_id for row in tables.food_orders.where(after).select("customer_id").distinct().collect()}
    churned = ~scores["customer_id"].isin(stayed).to_numpy()
    chance = scores["churn_probability"].to_numpy()
    assert ((chance > 0) & (chance < 1)).all()
    ranks = scores["churn_probability"].rank().to_numpy()
    pairs = (ranks[churned].sum() - churned.sum() * (churned.sum() + 1) / 2) / churned.sum() / (~churned).sum()
    share = churned.mean()
    loss = -np.where(churned, np.log(chance), np.log(1 - chance)).mean()
    assert pairs > 0.65
    assert loss < -(share * np.log(share) + (1 - share) * np.log(1 - share))
    before = tables.food_orders.where(F.col("order_date") < wall_clock(cutoff))
    again = forecasts.customer_churn_model(tables.customers, before).toPandas().sort_values("customer_id")
    assert np.allclose(again["churn_probability"], scores.sort_values("customer_id")["churn_probability"], atol=1e-6)
