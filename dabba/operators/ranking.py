"""Top-n and ranking without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.session import shared_dir


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``.

    ``order`` must end with a unique key so the cut is deterministic.  Spark
    plans sort + limit as TakeOrderedAndProject: each partition keeps its own
    top n and only those are merged, so no full sort or shuffle happens.
    """
    return df.orderBy(*order).limit(n)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add SQL RANK() over the whole frame in ``order`` (ties share a rank, the next one skips).

    A window without PARTITION BY would pull every row into one task.
    Instead the rows are range-partitioned on the sort key, which puts equal
    keys in the same partition and orders the partitions.  Each partition
    ranks its own rows; the offset of a partition is the number of rows in
    the partitions before it, taken from a table with one row per partition.

    Range bounds come from sampling, which may differ between evaluations,
    so the range-partitioned rows are checkpointed once to the shared
    checkpoint folder and both the local ranks and the partition sizes are
    read from that single copy.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local_rank", F.rank().over(Window.partitionBy("_range_part").orderBy(*order)))
    sizes = ranged.groupBy("_range_part").agg(F.count(F.lit(1)).alias("_part_rows"))
    # One row per shuffle partition: a size bound that does not grow with the data.
    offsets = sizes.select(
        "_range_part",
        (
            F.sum("_part_rows").over(Window.orderBy("_range_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range_part")
        .withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local_rank")).cast("int"))
        .drop("_range_part", "_local_rank", "_offset")
    )


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add, per row, the largest ``value_col`` among rows with a strictly smaller ``order_col``.

    Rows with equal ``order_col`` do not see each other.  A running maximum
    over the whole frame would be one task; instead ties are collapsed, the
    keys are range-partitioned (checkpointed once, as in ``global_rank``),
    each partition keeps its own running maximum and the maximum of all
    earlier partitions comes from a table with one row per partition.
    """
    shared_dir(df.sparkSession)
    per_key = df.groupBy(order_col).agg(F.max(value_col).alias("_v"))
    ranged = per_key.repartitionByRange(F.col(order_col)).withColumn("_p", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_p").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(order_col, "_p", F.max("_v").over(before).alias("_local"))
    earlier_parts = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    prior = ranged.groupBy("_p").agg(F.max("_v").alias("_pm")).select(
        "_p", F.max("_pm").over(earlier_parts).alias("_prior")
    )
    keyed = local.join(F.broadcast(prior), "_p").select(order_col, F.greatest("_local", "_prior").alias(out_col))
    return df.join(keyed, order_col)
