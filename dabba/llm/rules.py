"""Quality rules: countable faults of a text, and how much its wording resembles trusted texts.

The wording is judged by hashed n-grams.  Their shares in trusted texts and in
the whole corpus are two multinomial models; a text's score is the mean log
ratio of the two over its n-grams, so long and short texts compare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.rows import hash_words, read_corpus_table, text_bytes, with_labels

BUCKETS = 1 << 14
# N-grams are made of words, numbers (all alike) and runs of other marks.
TOKENS = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
WINDOW = 5

# A text whose n-grams are on average this much rarer in trusted texts than
# in the corpus, in natural logarithms, is dropped.
LEAST_SCORE = -0.25

FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngrams(text: bytes) -> np.ndarray:
    """The bucket of each word and each pair of neighbouring words, repeats included."""
    tokens = [b"0" if token[:1].isdigit() else token for token in TOKENS.findall(text)]
    single = np.fromiter(map(crc32, tokens), np.int64, len(tokens))
    pairs = (single[:-1] * 0x9E3779B1 + single[1:]) >> 7
    return np.concatenate([single, pairs]) % BUCKETS


def repeated_window_words(words: list[bytes]) -> int:
    """How many words lie in a window of five that occurs at least twice."""
    if len(words) <= WINDOW:
        return 0
    hashes = hash_words(words)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for offset in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[offset: offset + len(windows)]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    changes = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[which] > 1)
    changes[starts] += 1
    changes[starts + WINDOW] -= 1
    return int(np.count_nonzero(changes.cumsum()))


def text_facts(text: bytes) -> tuple[int, int, int, int, int]:
    """The counts named in FACTS."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.decode()) - sum(map(text.count, map(bytes, zip(SPACES)))),
        sum(map(text.count, map(bytes, zip(SYMBOLS)))),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                counts += np.bincount(ngrams(text), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(counts)], names=["bucket", "n"])

    sums = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")
    ).toPandas()
    counts = np.zeros(BUCKETS)
    counts[sums["bucket"]] = sums["n"]
    return counts


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """For each bucket, the logarithm of its share of trusted n-grams to its share of all.

    The trusted counts are smoothed by one n-gram per bucket, spread like the
    corpus.  Without trusted n-grams all ratios are zero.
    """
    shares = (corpus + 1) / (corpus.sum() + BUCKETS)
    return np.log((trusted + BUCKETS * shares) / (trusted.sum() + BUCKETS) / shares)


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents labelled as good and not as toxic; where labels of a doc_id differ, the worse counts."""
    trusted = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic")
    ).where("quality = 1 AND toxic = 0").select("doc_id")
    return with_labels(docs, trusted)


def judge_texts(
    docs: DataFrame, trusted: DataFrame, least_words: int = 10, most_repeated: float = 0.2,
    least_score: float = LEAST_SCORE,
) -> DataFrame:
    """One row per document: doc_id, the counts in FACTS, base_failed, score and kept.

    A text fails the base rules if it has fewer than ``least_words`` words, or
    if more than the share ``most_repeated`` of them lie in repeated windows.
    It is kept if it passes them and scores ``least_score`` or more.  A null
    text is an empty one; a text without n-grams scores 0.
    """
    ratios = log_ratios(count_ngrams(trusted), count_ngrams(docs))
    spread = docs.sparkSession.sparkContext.broadcast(ratios)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            facts = np.array([text_facts(text) for text in texts], np.int64).reshape(-1, len(FACTS))
            scores = [spread.value[found].mean() if len(found) else 0.0 for found in map(ngrams, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, facts.T), pa.array(scores, pa.float64())],
                names=["doc_id", *FACTS, "score"],
            )

    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counts = ", ".join(f"{name} long" for name in FACTS)
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(judge, f"doc_id long, {counts}, score double")
        .select("doc_id", *FACTS, failed.alias("base_failed"), "score", (~failed & (F.col("score") >= least_score)).alias("kept"))
    )


def run_judge_texts(spark: SparkSession, root: str) -> DataFrame:
    """The rules applied to all documents, with those labelled as good as the trusted ones."""
    docs = read_corpus_table(spark, root, "documents")
    return judge_texts(docs, trusted_texts(docs, read_corpus_table(spark, root, "labels")))
