"""A quality score for texts: naive Bayes support vectors over words and forms of words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.rows import read_corpus_table, text_bytes, with_labels

BUCKETS = 1 << 17
# The classifier is fitted on about so many labelled texts, picked by hash.
# The class counts behind its feature scales come from all of them.
MAX_FIT_ROWS = 10_000
# Features count as if seen in so many more texts, good and bad in the usual
# proportion, so that a word seen once tells little.
PRIOR_TEXTS = 5

# A word's form keeps its marks and tells capitals (A), other letters (a) and
# digits (0) apart.
FORMS = bytes(
    ord("0") if 48 <= c <= 57 else ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 or c > 127 else c
    for c in range(256)
)


def features(text: bytes) -> np.ndarray:
    """The hashed n-grams of a text: one or two words, and the forms of one to three.

    Repeated characters of a form count once (``word...`` is ``a.``), and a
    word that repeats the one before has the form ``=``.  An n-gram is either
    there or not; how often makes no difference.  Never empty.  Forms take the
    first half of the buckets, words in lower case the second.
    """
    codes = np.frombuffer(text.translate(FORMS), np.uint8)
    changed = np.ones(len(codes), bool)
    changed[1:] = codes[1:] != codes[:-1]
    forms = codes[changed].tobytes().split()
    words = text.split()
    for i in [i for i, (a, b) in enumerate(zip(words, words[1:]), start=1) if a == b]:
        forms[i] = b"="
    grams = {*forms, *map(b" ".join, {*zip(forms, forms[1:]), *zip(forms, forms[1:], forms[2:])}), b""}
    lower = text.lower().split()
    wording = {*lower, *map(b" ".join, zip(lower, lower[1:]))}
    half = BUCKETS // 2
    return np.unique([*(crc32(gram) % half for gram in grams), *(half + crc32(gram) % half for gram in wording)])


@dataclass
class QualityModel:
    """A weight for each feature; a text's margin is the mean weight of its features, scaled."""

    weights: np.ndarray

    def score(self, text: bytes) -> float:
        """Between 0 and 1; from 0.5 on, the text is likelier good than not."""
        found = features(text)
        margin = self.weights[found].sum() / len(found) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of a linear classifier with hinge loss, by dual coordinate descent.

    ``rows`` hold each text's features, ``scale`` the value that a feature has
    where it occurs.  Every step solves for one text's multiplier, which stays
    between 0 and ``cost``, and moves the weights along.
    """
    weights, multipliers = np.zeros(BUCKETS), np.zeros(len(rows))
    signs = np.where(good, 1.0, -1.0)
    squares = np.array([(scale[row] ** 2).sum() / len(row) for row in rows])
    shuffle = np.random.default_rng(0)
    for _ in range(rounds):
        for i in shuffle.permutation(np.flatnonzero(squares)):
            values = scale[rows[i]] / len(rows[i]) ** 0.5
            gradient = signs[i] * (weights[rows[i]] @ values) - 1
            multiplier = min(max(multipliers[i] - gradient / squares[i], 0.0), cost)
            weights[rows[i]] += (multiplier - multipliers[i]) * signs[i] * values
            multipliers[i] = multiplier
    return weights * scale


def _with_features(labelled: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int32())), batch.column(2)], names=["doc_id", "features", "good"]
            )

    return labelled.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "good").mapInArrow(
        scan, "doc_id long, features array<int>, good int"
    )


def _class_counts(labelled: DataFrame) -> np.ndarray:
    """In how many texts of either class (bad, good) each feature occurs; at BUCKETS, the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: Counter = Counter()
        for batch in batches:
            for good, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cells.update([(good, feature) for feature in (*found, BUCKETS)])
        good, found = zip(*cells) if cells else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(good, pa.int32()), pa.array(found, pa.int64()), pa.array(cells.values(), pa.int64())],
            names=["good", "feature", "texts"],
        )

    sums = (
        labelled.select("good", "features").mapInArrow(count, "good int, feature long, texts long")
        .groupBy("good", "feature").agg(F.sum("texts").alias("texts")).toPandas()
    )
    counts = np.zeros((2, BUCKETS + 1))
    counts[sums["good"], sums["feature"]] = sums["texts"]
    return counts


def fit_quality(docs: DataFrame, labels: DataFrame, cost: float = 1.0, rounds: int = 15) -> QualityModel:
    """Learn to tell texts labelled quality 1 from those labelled 0, by doc_id.

    The weights are fitted on a sample of about MAX_FIT_ROWS labelled texts.

    A feature's scale is the log ratio of its share of good texts to its share
    of bad ones, counted over all labelled texts.  Without texts of both
    classes every weight is zero and every score 0.5.  Where labels of a
    doc_id differ, the lower counts.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("good")
    )
    labelled = _with_features(with_labels(docs, marked)).persist()
    counts = _class_counts(labelled)
    if not counts[:, BUCKETS].all():
        labelled.unpersist()
        return QualityModel(np.zeros(BUCKETS))
    texts = counts[:, BUCKETS:]
    shares = (counts[:, :BUCKETS] + PRIOR_TEXTS * texts / texts.sum()) / (texts + PRIOR_TEXTS)
    scale = np.log(shares[1] / shares[0]) * (counts[:, :BUCKETS].sum(axis=0) > 0)
    every = max(1, round(texts.sum() / MAX_FIT_ROWS))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0
    sample = labelled.where(chosen).select("doc_id", "good", "features").toArrow().combine_chunks()
    labelled.unpersist()
    # The texts' features stay together in one array, which takes little memory.
    features_of_all = sample["features"].combine_chunks()
    found = np.split(features_of_all.flatten().to_numpy(), features_of_all.offsets.to_numpy()[1:-1])
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")
    good = sample["good"].to_numpy()[order] == 1
    return QualityModel(fit_hinge([found[i] for i in order], good, scale, cost, rounds))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The model's score of a text column; a null is an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score((text or "").encode()) for text in texts], dtype=float)

    return score(F.col(text).cast("string"))


def held_out() -> Column:
    """Whether a doc_id belongs to the third of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 for good).

    Learns from the labels of all documents that aren't held out.  Null and
    empty texts are scored like any other; the language, source and id of a
    document have no part in its score.
    """
    model = fit_quality(docs.where(~held_out()), labels)
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model learnt from the labels doesn't reject."""
    return docs.where(quality_score(fit_quality(docs.where(~held_out()), labels)) >= 0.5)


def run_score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels table."""
    return score_documents(read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "labels"))
