"""Removing word passages that occur more than once, found by recompression.

Texts are rewritten in rounds: first every run of one word becomes a symbol,
then, round by round, chosen pairs of neighbouring symbols do.  A symbol's name
is a hash of what it stands for, and whether a pair is joined depends on its two
names alone.  Equal passages therefore get equal symbols everywhere, but for a
few at their ends, without any table of names.  Passages that share a symbol of
a high round are compared; all others differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.rows import hash_words, read_corpus_table, text_bytes

WINDOW = 35
ROUNDS = 5
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Six bytes of a window's hash travel: it only meets windows of equal symbols.
HASH_BYTES = 6


def _mixed(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(29))) * STEP
    return names ^ (names >> np.uint64(32))


def _name_runs(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """One symbol for each run of equal names.  It depends on both neighbours, which end the run."""
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    counts = np.diff(starts, append=len(names)).astype(np.uint64)
    before = np.concatenate([[-1], low[starts[1:] - 1]])
    after = np.concatenate([high[starts[1:]], [len(names)]])
    return _mixed(names[starts] + counts), before, after


def _name_pairs(names: np.ndarray, low: np.ndarray, high: np.ndarray, round_: int, end: int) -> tuple[np.ndarray, ...]:
    """One symbol for each left-hand name that a right-hand one follows; the others stay.

    A name's hash says which hand it is of in this round.  ``low`` and ``high``
    are the first and last word that a symbol depends on; one that stays
    depends on the neighbour that might have joined it.
    """
    right = (_mixed(names + np.uint64(round_)) >> np.uint64(63)).astype(bool)
    joined = ~right[:-1] & right[1:]
    before, after = np.concatenate([[-1], low[:-1]]), np.concatenate([high[1:], [end]])
    low = np.where(right, np.minimum(before, low), low)
    high = np.where(right, high, np.maximum(after, high))
    named = names.copy()
    at = np.flatnonzero(joined)
    named[at] = _mixed(names[at] * STEP + names[at + 1])
    kept = np.concatenate([[True], ~joined])
    return named[kept], low[kept], high[kept]


def _mark(keys: np.ndarray, names: np.ndarray, low: np.ndarray, high: np.ndarray, window: int) -> None:
    """Lower the key of every window to the least name among the symbols that depend on its words alone."""
    first, last = np.maximum(high - window + 1, 0), np.minimum(low, len(keys) - 1)
    inside = (first <= last) & (low >= 0)
    names, first, last = names[inside], first[inside], last[inside]
    # Each range of windows is covered by two of a power of two's length, and
    # those are halved down to single windows.
    power = np.frexp((last - first + 1).astype(float))[1] - 1
    longest = int(power.max(initial=0))
    lowest = np.full(len(keys), np.uint64(2**64 - 1))
    for exponent in range(longest, -1, -1):
        own = power == exponent
        np.minimum.at(lowest, first[own], names[own])
        np.minimum.at(lowest, last[own] - (1 << exponent) + 1, names[own])
        if exponent:
            half = 1 << (exponent - 1)
            lowest[half:] = np.minimum(lowest[half:], lowest[:-half].copy())
    np.minimum(keys, lowest, out=keys)


def window_keys(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window of words, the name of a symbol that every equal window has too.

    It is the least name of the highest round that has a symbol depending on
    nothing outside the window; at worst, of a single word.
    """
    places = np.arange(len(words))
    levels = [(_mixed(words), places, places)]
    levels.append(_name_runs(*levels[0]))
    for round_ in range(ROUNDS):
        levels.append(_name_pairs(*levels[-1], round_, len(words)))
    keys = np.full(len(words) - window + 1, np.uint64(2**64 - 1))
    for level, (names, low, high) in enumerate(reversed(levels)):
        # Four bits for the round, so that a higher one always comes first.
        _mark(keys, (names >> np.uint64(4)) | np.uint64(level << 60), low, high, window)
        if keys.max() < np.uint64((level + 1) << 60):
            break
    return keys


def window_hashes(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """A 64-bit hash of each window of words."""
    powers = np.full(len(words) + 1, STEP)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])])
    back = np.full(len(words) - window + 1, BACK)
    back[0] = 1
    return _mixed((sums[window:] - sums[:-window]) * np.cumprod(back))


def _windows(window: int):
    """A function over (text_id, text) giving (key, text_id, start, hashes) of windows in a row with one key."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows: tuple[list, ...] = ([], [], [], [])
                piece = batch.slice(part, 500)
                for text_id, text in zip(piece.column(0).to_pylist(), text_bytes(piece.column(1))):
                    words = hash_words(text.split())
                    if len(words) < window:
                        continue
                    keys = window_keys(words, window)
                    octets = window_hashes(words, window).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
                    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                    ends = np.append(starts[1:], len(keys)).tolist()
                    rows[0].extend(keys[starts].view(np.int64).tolist())
                    rows[1].extend([text_id] * len(starts))
                    rows[2].extend(starts.tolist())
                    rows[3].extend(octets[a * HASH_BYTES: b * HASH_BYTES] for a, b in zip(starts.tolist(), ends))
                types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(rows, types)],
                    names=["key", "text_id", "start", "hashes"],
                )

    return scan


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, (text_id, start, stop) of windows that occur more than once.

    Of a key that goes on in the next batch, only one of each kind of window
    is carried over, so many copies take no more memory than one.
    """
    none = np.zeros(0, np.int64)
    carried = (none.view(np.uint64), none.view(np.uint64), none, none, none.astype(bool))
    for batch in batches:
        if not batch.num_rows:
            continue
        key, text_id, start = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        blobs = batch.column(3).to_pylist()
        sizes = np.array([len(blob) for blob in blobs]) // HASH_BYTES
        octets = np.zeros((sizes.sum(), 8), np.uint8)
        octets[:, :HASH_BYTES] = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, HASH_BYTES)
        offsets = np.arange(len(octets)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        new = (
            np.repeat(key.view(np.uint64), sizes), octets.view(np.uint64)[:, 0], np.repeat(text_id, sizes),
            np.repeat(start, sizes) + offsets, np.zeros(len(octets), bool),
        )
        keys, hashes, texts, starts, told = (np.concatenate(pair) for pair in zip(carried, new))
        order = np.lexsort((~told, hashes, keys))
        keys, hashes, texts, starts, told = (x[order] for x in (keys, hashes, texts, starts, told))
        same = (keys[1:] == keys[:-1]) & (hashes[1:] == hashes[:-1])
        first = np.concatenate([[True], ~same])
        again = np.concatenate([[False], same]) | np.append(same, False) | told
        last = first & (keys == key.view(np.uint64)[-1])
        carried = tuple(x[last] for x in (keys, hashes, texts, starts, again))
        fresh = again & ~told
        texts, starts = texts[fresh], starts[fresh]
        order = np.lexsort((starts, texts))
        texts, starts = texts[order], starts[order]
        breaks = np.concatenate([[True], (texts[1:] != texts[:-1]) | (starts[1:] > starts[:-1] + 1)])[: len(texts)]
        begin = np.flatnonzero(breaks)
        stop = starts[np.append(begin[1:], len(texts)) - 1] if len(begin) else starts
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts[begin]), pa.array(starts[begin]), pa.array(stop + 1)], names=["text_id", "start", "stop"]
        )


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(text_id, start, stop): the windows of ``window`` words, by their first word, that occur elsewhere too."""
    return (
        texts.select("text_id", "text")
        .mapInArrow(_windows(window), "key long, text_id long, start int, hashes binary")
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(_repeated, "text_id long, start long, stop long")
        .distinct()
    )


def _without(window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                piece = batch.slice(part, 500)
                counts, removed, kept = [], [], []
                for text, spans in zip(text_bytes(piece.column(1)), piece.column(2).to_pylist()):
                    words = text.split()
                    edges = np.zeros(len(words) + 1, np.int64)
                    for span in spans or ():
                        edges[span["start"]] += 1
                        edges[span["stop"] + window - 1] -= 1
                    stays = np.cumsum(edges)[:-1] == 0
                    counts.append(len(words))
                    removed.append(len(words) - int(stays.sum()))
                    kept.append(b" ".join([word for word, stay in zip(words, stays) if stay] if spans else words))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )

    return scan


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept, the words left joined by spaces.

    A word goes if it lies in a window of ``window`` consecutive words that also
    starts somewhere else, in this document or another.  All copies go, and
    windows are judged on the texts as they come.  Null and empty texts, and
    those shorter than a window, lose nothing; a repeated row is a copy.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Equal texts lose the same words, so a hash of the text names it.
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    spans = repeated_windows(texts, window).groupBy("text_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    return texts.join(spans, "text_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _without(window), "doc_id long, n_words long, n_removed long, kept string"
    )


def run_remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as a count and the SHA-256 of the kept words."""
    return remove_repeated_passages(read_corpus_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
