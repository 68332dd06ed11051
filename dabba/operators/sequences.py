"""Per-key sequences of calendar days: gaps and consecutive runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_gaps(days: DataFrame, key: str, day: str) -> DataFrame:
    """For distinct (key, day) rows: the key's previous day and the gap in days.

    Rows are distinct per (key, day), so a key holds at most one row per
    calendar day and the window over one key stays bounded by the calendar,
    however many orders a single customer places.
    """
    w = Window.partitionBy(key).orderBy(F.col(day).asc_nulls_first())
    prev = F.lag(day).over(w)
    return days.select(
        key,
        day,
        prev.alias("previous_day"),
    ).withColumn("day_gap", F.datediff(F.col(day), F.col("previous_day")))


def day_runs(days: DataFrame, key: str, day: str) -> DataFrame:
    """Maximal runs of consecutive days per key: key, run_start, run_end, run_days.

    Classic gaps-and-islands: day minus its row number is constant within a
    run, so runs become a plain group-by after one bounded window per key.
    """
    w = Window.partitionBy(key).orderBy(day)
    island = F.date_sub(F.col(day), F.row_number().over(w).cast("int"))
    return (
        days.withColumn("_island", island)
        .groupBy(key, "_island")
        .agg(F.min(day).alias("run_start"), F.max(day).alias("run_end"))
        .select(
            key,
            "run_start",
            "run_end",
            (F.datediff("run_end", "run_start") + F.lit(1)).cast("int").alias("run_days"),
        )
    )
