"""Data-quality operators that work on any table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Whole rows in which at least one of ``columns`` is SQL NULL.

    Nothing is counted, filled or dropped; repeated rows stay repeated.
    The predicate is a plain filter, pushed into the Parquet scan.
    """
    return df.where(reduce(or_, [F.col(c).isNull() for c in columns]))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: table_name, column_name, total_rows, null_rows.

    One pass over the table computes every column's null count in a single
    aggregate; the wide result is then unpivoted into rows.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"), F.lit(i).alias("ordinal"))
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select(
        F.lit(table_name).alias("table_name"), F.col("_total").alias("total_rows"), F.inline(pairs)
    ).select("table_name", "column_name", "total_rows", "null_rows", "ordinal")
