"""Load jobs: raw files to canonical tables, with bad rows quarantined.

Each job reads a raw table, enforces the declared schema value by value,
checks that the id column is filled and unique, writes the rows that pass
as the canonical table and the rest, with a reason, to a quarantine table.
Both writes replace the previous version, so re-running on the same input
leaves the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField, StructType

from dabba.functions.expressions import year_month
from dabba.session import run_dir
from dabba.sources.schemas import KEYS, SCHEMAS
from dabba.sources.tables import table_path

# Quarantine reasons.
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
BAD_TYPE = "bad_type"


@dataclass
class LoadResult:
    table: str
    clean_path: str
    quarantine_path: str


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw file as it is; text formats keep every value as a string."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def _loses_digits(field: StructField, typed: Column) -> Column:
    """Whether a whole or decimal column's type rounds or cuts the raw value."""
    if not isinstance(field.dataType, (IntegralType, DecimalType)):
        return F.lit(False)
    exact = "decimal(38,10)"
    return F.coalesce(F.col(field.name).try_cast(exact) != typed.try_cast(exact), F.lit(False))


def validate(raw: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Type every declared column and flag rows that must be quarantined.

    Returns the declared columns (typed), the same columns as raw text
    (``_raw_<name>``) and ``_reason``: NULL for a good row, otherwise
    'bad_type:<columns>', 'null_key' or 'duplicate_key'.

    Copies of one id are counted with a partial aggregate and joined back,
    so a heavily repeated id never lands whole on one task: adaptive
    execution splits that join partition.
    """
    missing = [f.name for f in schema if f.name not in raw.columns]
    if missing:
        raise ValueError(f"raw input lacks declared columns: {missing}")
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema}
    bad = [
        F.when(F.col(f.name).isNotNull() & (typed[f.name].isNull() | _loses_digits(f, typed[f.name])), F.lit(f.name))
        for f in schema
    ]
    checked = raw.select(
        *[typed[f.name].alias(f.name) for f in schema],
        *[F.col(f.name).cast("string").alias(f"_raw_{f.name}") for f in schema],
        F.concat_ws(",", *bad).alias("_bad_types"),
    )
    copies = checked.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    reason = (
        F.when(F.col("_bad_types") != "", F.concat(F.lit(BAD_TYPE + ":"), F.col("_bad_types")))
        .when(F.col(key).isNull(), F.lit(NULL_KEY))
        .when(F.col("_copies") > 1, F.lit(DUPLICATE_KEY))
    )
    return checked.join(copies, key, "left").withColumn("_reason", reason)


def split_clean(flagged: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(clean rows in the declared schema, quarantined rows as raw text plus reason)."""
    clean = flagged.where(F.col("_reason").isNull()).select(*[f.name for f in schema])
    quarantined = flagged.where(F.col("_reason").isNotNull()).select(
        *[F.col(f"_raw_{f.name}").alias(f.name) for f in schema], F.col("_reason").alias("reason")
    )
    return clean, quarantined


def load_table(
    spark: SparkSession,
    table: str,
    raw_path: str,
    out_root: str,
    fmt: str = "parquet",
) -> LoadResult:
    """Validate one raw table and write its canonical and quarantine tables under ``out_root``."""
    schema, key = SCHEMAS[table], KEYS[table]
    flagged = validate(read_raw(spark, raw_path, fmt), schema, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean, quarantined = split_clean(flagged, schema)
        clean_path = table_path(out_root, table)
        quarantine_path = f"{out_root.rstrip('/')}/{table}_quarantine"
        if table == "food_orders":
            (
                clean.withColumn("order_month", year_month("order_date"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("order_month")
                .parquet(clean_path)
            )
        else:
            clean.write.mode("overwrite").parquet(clean_path)
        quarantined.write.mode("overwrite").parquet(quarantine_path)
    finally:
        flagged.unpersist()
    return LoadResult(table, clean_path, quarantine_path)


def read_loaded(spark: SparkSession, result: LoadResult) -> DataFrame:
    """The canonical table a load wrote, in its declared schema."""
    return spark.read.parquet(result.clean_path).select(*SCHEMAS[result.table].fieldNames())


def read_quarantine(spark: SparkSession, result: LoadResult) -> DataFrame:
    return spark.read.parquet(result.quarantine_path)


def _run_load(spark: SparkSession, root: str, table: str) -> DataFrame:
    result = load_table(spark, table, table_path(root, table), run_dir(spark, f"load_{table}"))
    return read_loaded(spark, result)


def run_load_customers(spark: SparkSession, root: str) -> DataFrame:
    return _run_load(spark, root, "customers")


def run_load_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return _run_load(spark, root, "restaurants")


def run_load_riders(spark: SparkSession, root: str) -> DataFrame:
    return _run_load(spark, root, "riders")


def run_load_food_orders(spark: SparkSession, root: str) -> DataFrame:
    return _run_load(spark, root, "food_orders")


def run_load_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _run_load(spark, root, "deliveries")
