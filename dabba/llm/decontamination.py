"""Documents that contain benchmark passages, found by spaced seeds.

Both sides hash the words at a few fixed places of every stretch and ignore
those between them, so that a changed word need not hide a copy.  Spark joins
the hashes, and around each hit the words of both sides are compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.rows import BROADCAST_IDS, hash_words, read_corpus_table, spare_name
from dabba.session import shared_dir

# Each seed looks at five words and ignores those in its gaps.  Together they
# hit every overlap of 15 to 20 words of which at least four in five agree.
SEEDS = ((0, 1, 2, 4, 5), (0, 2, 3, 4, 5))
SEED_SPAN = 6
# With these they also hit every such overlap of 6 to 14 words.
SHORT_SEEDS = SEEDS + ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5), (0, 1, 3, 4, 5), (0, 1, 2, 8, 9))
SHORT_WORDS = 14
# A passage too short for these is its own seed.
ALL_SEEDS = SHORT_SEEDS + tuple(tuple(range(length)) for length in range(1, SEED_SPAN - 1))
SIMILARITY = 0.8
# The stretch that must agree: the whole passage, or this much of a longer one.
OVERLAP_WORDS = 20
# A stretch with a seed in it reaches so far to either side of the seed's start.
REACH = OVERLAP_WORDS - 1
# Distinct factors for the words of a seed; odd, so that no bits are lost.
FACTORS = np.random.default_rng(5).integers(1 << 62, size=5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# The benchmark's seeds leave a mark each among 2^FILTER_BITS, kept in bitmaps
# of 2^15.  That makes 4 MB a seed, however large the benchmark is.
FILTER_BITS = 25
BITMAP_BITS = 15
BATCH_ROWS = 20_000


def compared_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words, without letter case and punctuation."""
    return hash_words(re.sub(r"[^\w\s]+", " ", (text or "").lower()).encode().split())


def seeds_for(length: int) -> tuple[tuple[int, ...], ...]:
    """The seeds for a passage of so many words."""
    if length < SEED_SPAN:
        return (tuple(range(length)),) if length else ()
    return SHORT_SEEDS if length <= SHORT_WORDS else SEEDS


def seed_hashes(words: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """A hash for each place where the seed fits, of the words that it looks at."""
    places = max(len(words) - seed[-1], 0)
    mixed = np.zeros(places, np.uint64)
    for offset, factor in zip(seed, FACTORS):
        mixed += words[offset: offset + places] * factor
    return mixed ^ (mixed >> np.uint64(31))


def words_around(words: np.ndarray, places: np.ndarray, outside: int) -> np.ndarray:
    """A row for each place: the words within REACH of it, ``outside`` where the text has none."""
    margin = np.full(REACH, outside, np.uint64)
    padded = np.concatenate([margin, words, margin])
    return np.lib.stride_tricks.sliding_window_view(padded, 2 * REACH + 1)[places]


def shares(around_text: np.ndarray, around_passage: np.ndarray, passage_words: np.ndarray) -> np.ndarray:
    """For each pair of rows, the best share of agreeing words in a stretch around the hit.

    It is 0 if the text is too short to hold the stretch.  Places outside the
    text are marked 0 and those outside the passage 1.
    """
    stretch = np.minimum(passage_words, OVERLAP_WORDS)
    both = ((around_text != 0) & (around_passage != 1)).sum(axis=1)
    agree = np.cumsum(np.pad(around_text == around_passage, ((0, 0), (1, 0))), axis=1)
    best = (agree[:, OVERLAP_WORDS:] - agree[:, :-OVERLAP_WORDS]).max(axis=1, initial=0)
    return np.where(both >= stretch, best / stretch, 0.0)


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.itemsize * rows.shape[1]
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))]
    )


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _hits(find: Callable[[np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]], outside: int):
    """A function over (id, text) giving (seed, hash, id, n_words, around) for the places that ``find`` names."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.schema.field(0).type
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = compared_words(text)
                for seed, hashes, places in find(words):
                    for at in range(0, len(places), BATCH_ROWS):
                        part = places[at: at + BATCH_ROWS]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(part), seed, np.int32)), pa.array(hashes[part].view(np.int64)),
                                pa.array([owner] * len(part), kind), pa.array(np.full(len(part), len(words), np.int32)),
                                _binary(words_around(words, part, outside)),
                            ],
                            names=["seed", "hash", "id", "n_words", "around"],
                        )

    return scan


def _passage_seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for seed in seeds_for(len(words)):
        hashes = seed_hashes(words, seed)
        yield ALL_SEEDS.index(seed), hashes, np.arange(len(hashes))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - FILTER_BITS)


def _seed_filter(seeds: DataFrame) -> dict[int, np.ndarray]:
    """For each seed in use, a bitmap of the hashes that the benchmark has; its size is fixed."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    rows = (
        seeds.groupBy("seed", F.shiftright(slot, BITMAP_BITS).alias("part"))
        .agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << BITMAP_BITS) - 1)).alias("bits"))
        .toLocalIterator()
    )
    size = (1 << BITMAP_BITS) // 8
    found: dict[int, np.ndarray] = {}
    for row in rows:
        bits = found.setdefault(row.seed, np.zeros((1 << FILTER_BITS) // 8, np.uint8))
        bits[row.part * size: (row.part + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_id, item_id, n_words, text, passage = batch.columns
        share = shares(_numbers(text), _numbers(passage), n_words.to_numpy()) if len(text) else np.zeros(0)
        found = pa.array(share >= SIMILARITY)
        yield pa.RecordBatch.from_arrays(
            [text_id.filter(found), item_id.filter(found), pa.array(share).filter(found)],
            names=["text_id", "item_id", "share"],
        )


def passages_in_texts(texts: DataFrame, benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """(text_id, item_ids, overlap) of the texts (text_id string, text) that contain a passage of ``benchmark``."""
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    fields = "seed int, hash long, id {}, n_words int, around binary"
    # Read twice, for the filter and for the join; both get the same rows.
    seeds = items.mapInArrow(_hits(_passage_seeds, outside=1), fields.format("long")).where(F.col("n_words") >= min_words)
    known = texts.sparkSession.sparkContext.broadcast(_seed_filter(seeds))

    def text_seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for seed, bits in known.value.items():
            hashes = seed_hashes(words, ALL_SEEDS[seed])
            slots = _slots(hashes)
            marked = bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
            yield seed, hashes, np.flatnonzero(marked)

    hits = texts.select("text_id", "text").mapInArrow(_hits(text_seeds, outside=0), fields.format("string"))
    return (
        hits.select("seed", "hash", F.col("id").alias("text_id"), F.col("around").alias("text"))
        .join(seeds.withColumnsRenamed({"id": "item_id", "around": "passage"}), ["seed", "hash"])
        .select("text_id", "item_id", "n_words", "text", "passage")
        .mapInArrow(_compared, "text_id string, item_id long, share double")
        .groupBy("text_id")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("overlap"))
    )


def _text_id(text: str) -> Column:
    # Equal texts contain the same passages, so a hash of the text names it.
    return F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """One row per document: doc_id, contaminated, item_ids and overlap.

    A document contains a passage if some stretch of it, of 20 words or the
    whole of a shorter passage, agrees with the document in at least four of
    five words, place by place; letter case and punctuation don't count.
    ``overlap`` is the best share found, 0 if none.  Passages under six words
    must agree in every word, and those under ``min_words`` are left out: a
    passage of one common word would mark every document that has it.  Null and
    empty texts contain nothing and are contained nowhere; repeated rows each
    get their row.
    """
    texts = docs.select("doc_id", "text", _text_id("text").alias("text_id"))
    found = passages_in_texts(texts, benchmark, min_words)
    return texts.select("doc_id", "text_id").join(found, "text_id", "left").select(
        "doc_id",
        F.col("overlap").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """The documents that contain no benchmark passage."""
    text_id = spare_name(docs, "text_id")
    named = docs.withColumn(text_id, _text_id("text"))
    texts = named.select(F.col(text_id).alias("text_id"), "text")
    shared_dir(docs.sparkSession)
    found = passages_in_texts(texts, benchmark, min_words).select(F.col("text_id").alias(text_id)).checkpoint()
    if found.count() <= BROADCAST_IDS:
        found = F.broadcast(found)
    return named.join(found, text_id, "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


def run_contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, held against the benchmark table."""
    return contaminated_documents(
        read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "benchmark")
    )
