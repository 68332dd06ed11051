"""Exact top-k search by inner product, by refining histograms of all scores."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.llm.rows import read_corpus_table

BINS = 64
# Queries scored in one pass, and vectors scored at a time in a task: their
# product bounds the memory of a task.
QUERY_BLOCK = 1024
VECTOR_SLICE = 2048


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): each component x as floor(scale * x).

    Vectors that are null or have a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")
    )


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers, cut or filled with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(lengths), width), np.int64)
    for row, end, length in zip(rows, np.cumsum(lengths), lengths):
        row[: min(length, width)] = flat[end - length: end][:width]
    return rows


def _scores(batches: Iterator[pa.RecordBatch], queries: np.ndarray, own: np.ndarray, exact_float: bool):
    """Ids, scores (vector by query) and which of them count, for a slice of vectors at a time."""
    number = np.float64 if exact_float else np.int64
    turned = queries.T.astype(number)
    for batch in batches:
        for start in range(0, batch.num_rows, VECTOR_SLICE):
            part = batch.slice(start, VECTOR_SLICE)
            ids = part.column(0).to_numpy(zero_copy_only=False)
            scores = _matrix(part.column(1), queries.shape[1]).astype(number) @ turned
            yield ids, scores.astype(np.int64), ids[:, None] != own


def _count_bins(vectors: DataFrame, block, low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """How many scores of each query fall in each of its bins, over all vectors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, own, exact_float = block.value
        counts = np.zeros(len(own) * BINS, np.int64)
        first = np.arange(len(own)) * BINS
        for _, scores, counted in _scores(batches, queries, own, exact_float):
            bins = (scores - low) // width
            inside = counted & (bins >= 0) & (bins < BINS)
            counts += np.bincount((bins + first)[inside], minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])

    cells = vectors.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(low) * BINS, np.int64)
    counts[cells["cell"]] = cells["n"]
    return counts.reshape(-1, BINS)


def _kth_scores(vectors: DataFrame, block, k: int, reach: int) -> np.ndarray:
    """Each query's k-th highest score; below all scores if there are fewer than k."""
    n = len(block.value[1])
    # A power of BINS: the finer bins of the next pass then fill exactly the
    # bin they divide, and count no score of the one above again.
    start = 1
    while start * BINS <= 2 * reach:
        start *= BINS
    low, width = np.full(n, -reach), np.full(n, start)
    missing = np.full(n, k)
    while True:
        counts = _count_bins(vectors, block, low, width)
        from_top = counts[:, ::-1].cumsum(axis=1)
        above = (from_top < missing[:, None]).sum(axis=1)
        short = above == BINS
        above = np.minimum(above, BINS - 1)
        passed = np.where(above > 0, from_top[np.arange(n), above - 1], 0)
        missing = np.where(short, missing, missing - passed)
        low = np.where(short, low, low + (BINS - 1 - above) * width)
        if width[0] == 1:
            return low
        width = width // BINS


def _best_rows(vectors: DataFrame, block, least: np.ndarray, k: int) -> DataFrame:
    """(query, vec_id, score) of scores from ``least`` on, at most k of a slice for each query."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, own, exact_float = block.value
        for ids, scores, counted in _scores(batches, queries, own, exact_float):
            order = np.argsort(ids, kind="stable")
            ids, scores = ids[order], scores[order]
            enough = counted[order] & (scores >= least)
            for query in np.flatnonzero(enough.any(axis=0)):
                rows = np.flatnonzero(enough[:, query])
                rows = rows[np.argsort(-scores[rows, query], kind="stable")[:k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), query)), pa.array(ids[rows]), pa.array(scores[rows, query])],
                    names=["query", "vec_id", "score"],
                )

    return vectors.mapInArrow(select, "query long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k highest inner products.

    Both tables have vec_id and v, a vector of whole numbers; a shorter vector
    counts as filled up with zeros.  A query is compared with every vector
    but those of its own vec_id; ties go to the smaller vec_id, and a
    repeated row counts each time.  Null ids take no part.

    Queries are taken in blocks.  For a block, every vector is scored in each
    of a few passes: each counts scores in finer bins around the k-th highest,
    until that score is known; the last pass returns the rows that reach it.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id IS NOT NULL")
    found = []
    rows = queries.where("vec_id IS NOT NULL").toLocalIterator()
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = vectors.agg(F.max(norm)).first()[0] or 0.0
    while part := list(islice(rows, query_block)):
        width = max(len(row.v) for row in part)
        matrix = np.array([row.v + [0] * (width - len(row.v)) for row in part], np.int64).reshape(len(part), width)
        own = np.array([row.vec_id for row in part])
        reach = int((longest * (matrix.astype(float) ** 2).sum(axis=1).max()) ** 0.5 * (1 + 1e-9)) + 1
        block = spark.sparkContext.broadcast((matrix, own, reach < 2**52))
        least = _kth_scores(vectors, block, k, min(reach, 2**61))
        best = _best_rows(vectors, block, least, k)
        ranked = best.withColumn(
            "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        ).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, int(name)) for i, name in enumerate(own)], "query long, query_id long")
        found.append(ranked.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.union, found)


def run_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = whole_vectors(read_corpus_table(spark, root, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
