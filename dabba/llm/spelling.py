"""Spelling variants: words one edit apart, grouped under the far commoner form.

Candidates come from bit-sliced position indexes.  An index over many words
of one length has a set of words, kept as bits of a number, for each position
and letter.  Going through a word letter by letter, a few operations on whole
sets tell which indexed words agree so far with no error and with one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.llm.rows import text_bytes
from dabba.session import shared_dir

# Runs of a-z and U+00C0 to U+00FF.
LETTERS = re.compile("[a-z\u00c0-\u00ff]+")

# About so many letters are indexed together.
INDEX_LETTERS = 1 << 16
# Words of so many letters or more are counted as one class when indexes are planned.
LONG = 64
# A half shared by more words than this is spread over several indexes.
HALF_WORDS = 1 << 15
# So many different words are counted in a task before their counts are passed on.
COUNTER_WORDS = 500_000


def count_words(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """(word, n) for the letter runs of all texts, with A to Z in lower case; shorter words are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                counts.update(LETTERS.findall(text.lower().decode()))
                if len(counts) > COUNTER_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        kept = [word for word in counts if len(word) >= least_length]
        return pa.RecordBatch.from_arrays(
            [pa.array(kept, pa.string()), pa.array([counts[word] for word in kept], pa.int64())],
            names=["word", "n"],
        )

    texts = docs.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").where(F.length("word") >= least_length).groupBy("word").agg(
        F.sum("n").alias("n")
    )


class PositionIndex:
    """Words of one length, as a set of words for each position and letter."""

    def __init__(self, words: list[str]):
        self.length = len(words[0])
        self.all = (1 << len(words)) - 1
        letters = np.array(words).view(np.uint32).reshape(len(words), self.length)
        self.sets: list[dict[str, int]] = []
        for column in letters.T:
            order = np.argsort(column, kind="stable")
            starts = np.flatnonzero(np.diff(column[order], prepend=-1))
            found = {}
            for rows in np.split(order, starts[1:]):
                bits = np.zeros(len(words), bool)
                bits[rows] = True
                found[chr(column[rows[0]])] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
            self.sets.append(found)

    def one_edit_from(self, word: str, last: bool) -> Iterator[int]:
        """The numbers of indexed words that ``word`` is one edit away from and shares a half with.

        ``word`` has as many letters as they have, or one more.  The shared
        half is their first one, or with ``last`` their last one.
        """
        half, surplus = self.length // 2, len(word) - self.length
        same, other = (half, self.length), (0, half)
        if not last:
            same, other = other, (half, self.length)
        exact, edited = self.all, 0
        for letters, letter in zip(self.sets[slice(*same)], word[same[0] + surplus * last:]):
            exact &= letters.get(letter, 0)
            if not exact:
                return
        before: dict[str, int] = {}
        for letters, letter in zip([*self.sets[slice(*other)], *[{}] * surplus], word[other[0]:]):
            here = exact & letters.get(letter, 0)
            if surplus:
                edited = (edited & before.get(letter, 0)) | exact
            else:
                edited = (edited & letters.get(letter, 0)) | (exact ^ here)
            exact, before = here, letters
        while edited:
            lowest = edited & -edited
            yield lowest.bit_length() - 1
            edited ^= lowest


def _halves(length: Column, looking: bool) -> Column:
    """The first and the last half of a word, as an indexed word of ``length`` letters has them."""
    first = (length / 2).cast("int")
    return F.array(*[
        F.struct(
            F.lit(looking).alias("looking"), length.alias("length"), F.lit(last).alias("last"),
            F.xxhash64(F.lit(last), part).alias("half"),
        )
        for last, part in ((False, F.left("word", first)), (True, F.right("word", length - first)))
    ])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every ordered pair of words that differ by exactly one letter.

    ``words`` has each word once, with its count n; all have three letters or
    more.  One edit leaves the first or the last half of a word as it is, so a
    word is looked up in the indexes that hold words with one of its halves:
    those of its own length, and those of one letter less.
    """
    length = F.length("word")
    letters = {
        row.length: row.letters
        for row in words.groupBy(F.least(length, F.lit(LONG)).alias("length")).agg(F.sum(length).alias("letters")).collect()
    }
    indexes = F.array(*[F.lit(letters.get(size, 0) // INDEX_LETTERS + 1) for size in range(LONG + 1)])

    indexed = words.select("word", "n", F.inline(_halves(length, False)))
    wanted = F.concat(_halves(length, True), _halves(length - 1, True))
    places = ["length", "last", "half"]
    crowded = indexed.groupBy(*places).count().where(F.col("count") > HALF_WORDS).select(
        *places, F.ceil(F.col("count") / HALF_WORDS).cast("int").alias("parts")
    )
    parts = F.coalesce("parts", F.lit(1))
    routed = indexed.union(words.select("word", "n", F.inline(wanted))).join(crowded, places, "left").withColumn(
        "part", F.explode(
            F.when(F.col("looking"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.hash("word"), parts)))
        ),
    )
    number = F.pmod("half", F.get(indexes, F.least("length", F.lit(LONG)))).cast("int").alias("number")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, known, index = None, [], None
        for batch in batches:
            found: list[tuple[str, int, str, int]] = []
            for word, n, looking, last, *now in zip(*[column.to_pylist() for column in batch.columns]):
                if now != place:
                    place, known, index = now, [], None
                if not looking:
                    known.append((word, n))
                elif known:
                    index = index or PositionIndex([word for word, _ in known])
                    half = index.length // 2
                    for near, near_n in map(known.__getitem__, index.one_edit_from(word, last)):
                        if last and near[:half] == word[:half]:
                            continue  # they share the first half too, and meet there
                        found.append((word, n, near, near_n))
                        if len(near) < len(word):
                            found.append((near, near_n, word, n))
            columns = zip(*found) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int64()) * 2)],
                names=["word", "n", "near", "near_n"],
            )

    place = ["length", "last", "number", "part"]
    return (
        routed.select("word", "n", "looking", F.col("last").alias("by_last"), "length", "last", number, "part")
        .repartition(*place).sortWithinPartitions(*place, "looking", "word")
        .mapInArrow(search, "word string, n long, near string, near_n long")
    )


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """One row per word: n, n_near, form, form_n and root.

    The form of a word is the commonest word one letter away, if it occurs
    at least ``times`` as often; of equally common ones the first by code
    point.  The root is where a walk from form to form ends.  Counts grow
    ``times`` with each step, so the walk is short.
    """
    shared_dir(words.sparkSession)
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.minus_n") >= times * F.col("n")
    described = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.minus_n")).alias("form_n"),
    ).checkpoint()

    roots = described.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = stepped.drop("next")
        if stepped.where("next IS NOT NULL").isEmpty():
            break
    return described.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """The spelling variants among the words of all texts that have so many letters and occurrences.

    Null and empty texts have no words.
    """
    shared_dir(docs.sparkSession)
    words = count_words(docs, least_length).where(F.col("n") >= least_count).checkpoint()
    return group_variants(words)
