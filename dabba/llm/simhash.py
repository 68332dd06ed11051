"""Near-duplicate documents by SimHash fingerprints and covering hash tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.components import smallest_reachable
from dabba.llm.rows import read_corpus_table, row_hash, spare_name, text_bytes, with_row_identity
from dabba.session import shared_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# BITS[v] holds the eight bits of the byte v, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    A to Z are lower-cased.  A text shorter than one shingle is a single
    shingle; a text without words has fingerprint zero.  A bit is set if
    more than half of the shingles' XXH64 hashes (seed 42) have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    ends = starts[min(shingle_words, len(words)):]
    shingles = (line[start:end - 1] for start, end in zip(starts, ends))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(ends))
    octets = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view(np.uint64)[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one hides any given ``radius`` differing bits.

    Every bit position gets a non-zero vector of radius + 1 bits, and every
    non-zero vector v makes a mask of the positions whose vector has an odd
    product with v.  The vectors of ``radius`` positions never span the whole
    space, so some v is orthogonal to them all: its mask keeps none of them.
    """
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << bit for bit in range(64) if ((1 + bit % vectors) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def near_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that connect whatever such links can connect.

    A value is linked once, when the search first reaches it, so a group of
    n values yields fewer than n links however many pairs are near.
    """
    links = []
    rest = values.view(np.uint64)
    while rest.size:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            value = reached.pop()
            near = np.bitwise_count(rest ^ value) <= radius
            found = rest[near]
            links += [(value.view(np.int64), other) for other in found.view(np.int64)]
            reached.extend(found)
            rest = rest[~near]
    return links


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _link_buckets(radius: int):
    """A function over batches of (bucket, bits) sorted by bucket, giving links (a, b)."""

    def emit(links: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, parts = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            tables, keys, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            changes = np.flatnonzero((keys[1:] != keys[:-1]) | (tables[1:] != tables[:-1])) + 1
            edges = np.concatenate([[0], changes, [len(keys)]])
            links = []
            first = (tables[0], keys[0])
            if first != last and parts:
                links += near_links(np.concatenate(parts), radius)
                parts = []
            parts.append(bits[: edges[1]])
            if len(edges) > 2:
                links += near_links(np.concatenate(parts), radius)
                for i in np.flatnonzero(np.diff(edges[1:-1]) > 1) + 1:
                    links += near_links(bits[edges[i]: edges[i + 1]], radius)
                parts = [bits[edges[-2]:]]
            last = (tables[-1], keys[-1])
            yield emit(links)
        if parts:
            yield emit(near_links(np.concatenate(parts), radius))

    return link


def near_fingerprints(fingerprints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all distinct ``bits`` within ``radius`` of each other.

    Each fingerprint goes into one bucket of each covering table, and only
    buckets are searched, so no pair within the radius is missed.
    """
    masks = covering_masks(radius)
    buckets = F.explode(F.array(*[
        F.struct(F.lit(number).alias("table"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("key"))
        for number, mask in enumerate(masks)
    ]))
    return (
        fingerprints.select(buckets.alias("bucket"), "bits")
        .select("bucket.table", "bucket.key", "bits")
        .repartition("table", "key")
        .sortWithinPartitions("table", "key")
        .mapInArrow(_link_buckets(radius), "a long, b long")
        .distinct()
    )


def group_by_fingerprint(prints: DataFrame, id_column: str, radius: int = MAX_DISTANCE) -> DataFrame:
    """(bits, root, component) of each fingerprint.

    Fingerprints that near links connect share the root, one of their number,
    and the component, the least id that has any of them.
    """
    least = prints.groupBy("bits").agg(F.min(id_column).alias("least"))
    roots = smallest_reachable(near_fingerprints(least.select("bits"), radius))
    linked = least.join(roots.withColumnRenamed("id", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )
    return linked.join(linked.groupBy("root").agg(F.min("least").alias("component")), "root").select(
        "bits", "root", "component"
    )


def fingerprint_documents(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of each document with the fingerprint ``bits`` of its text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(0))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(bits.view(np.int64))], names=[*batch.schema.names[1:], "bits"]
            )

    columns = docs.select(F.col("text").cast("string"), *keep)
    schema = columns.select(*keep, F.lit(0).cast("long").alias("bits")).schema
    return columns.mapInArrow(scan, schema)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and component_id is the smallest doc_id that a document reaches over such
    links, its own included.  Null and empty texts have fingerprint zero and
    are linked like any other; repeated rows each get their row; a null
    doc_id keeps its row and never names a component unless all are null.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprint_documents(docs, ["doc_id"], shingle_words).checkpoint()
    groups = group_by_fingerprint(prints, "doc_id", radius)
    return prints.join(groups, "bits").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """The documents of which no near copy comes first: one of each group stays.

    The one with the smallest doc_id stays; among rows that share it, one is
    chosen by content, so reruns agree.
    """
    shared_dir(docs.sparkSession)
    identity, copy = spare_name(docs, "row_hash"), spare_name(docs, "row_copy")
    hashed = docs.withColumn(identity, row_hash(docs))
    prints = fingerprint_documents(hashed, ["doc_id", identity], shingle_words).checkpoint()
    groups = group_by_fingerprint(prints, "doc_id", radius)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", identity)).alias("first")
    kept = prints.join(groups, "bits").groupBy("root").agg(first).select(f"first.{identity}")
    return (
        with_row_identity(docs, identity, copy).where(F.col(copy) == 1)
        .join(kept, identity, "left_semi").select(*[F.col(f"`{name}`") for name in docs.columns])
    )


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_corpus_table(spark, root, "documents"))
