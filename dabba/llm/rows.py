"""What the corpus jobs share: words of a text, and an identity for each row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.sources.tables import table_path

# A word is a run of characters other than the ASCII space and controls 9 to
# 13.  ``bytes.split`` divides UTF-8 text at exactly these.
WORD = r"[^\x20\x09-\x0D]+"

# So many ids are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` under ``root``, with the schema of its files."""
    return spark.read.parquet(table_path(root, name))


def text_bytes(column: pa.Array) -> list[bytes]:
    """Each text of an Arrow string column in UTF-8; a null is an empty text."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and text of the documents that ``labels`` names by doc_id, with its columns.

    Texts are many times as large as labels, so they stay where they are while
    the labels are few enough to be sent to them.
    """
    if labels.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        labels = F.broadcast(labels)
    return docs.select("doc_id", "text").join(labels, "doc_id")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_hash(df: DataFrame) -> Column:
    """A 96-bit hash of all columns of a row, as a struct of two numbers."""
    hashable = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and kind != "variant"]
    return F.struct(F.xxhash64(*hashable).alias("long"), F.hash(*hashable).alias("short"))


def with_row_identity(df: DataFrame, hash_name: str, copy: str) -> DataFrame:
    """Add a hash of the row and a running number among fully equal rows.

    The pair names a row by its content alone, so two passes over the table
    agree on it even if Spark divides the files differently or repeats lost
    tasks.  Equal rows are interchangeable, whichever gets which number.
    """
    same = Window.partitionBy(hash_name).orderBy(hash_name)
    return df.withColumn(hash_name, row_hash(df)).withColumn(copy, F.row_number().over(same))
