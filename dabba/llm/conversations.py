"""A prefix trie of conversations: the openings they share, with totals of every subtree.

A node is an opening, the first d turns of one or more conversations; its
parent has one turn less.  Totals go up the trie by time-forward processing:
nodes are sorted by depth, deepest first, and each leaves its totals for its
parent in a priority queue that spills to disk.  Subtrees with few
conversations are shards, each done within one task; their roots then pass
their totals to the few nodes above them in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush, merge
from itertools import count, islice
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.session import shared_dir

# A node with more than this share of all conversations lies above the
# shards.  At each depth there are fewer than SHARDS such nodes, however many
# conversations there are.
SHARDS = 1000

# What a node leaves for its parent, and what is returned for each node.
TOTALS = (
    "depth", "left", "right", "parent_left", "parent_right", "conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
)


class SpillingQueue:
    """A priority queue of tuples of integers that keeps at most ``limit`` of them in memory."""

    MOST_RUNS = 64

    def __init__(self, limit: int = 100_000):
        self.limit = limit
        self.items: list[tuple[int, ...]] = []
        self.runs: list[tuple[tuple[int, ...], int, Iterator[tuple[int, ...]]]] = []
        self.serial = count()

    def push(self, item: tuple[int, ...]) -> None:
        heappush(self.items, item)
        if len(self.items) > self.limit:
            self._add_run(sorted(self.items))
            self.items = []
        if len(self.runs) > self.MOST_RUNS:
            runs, self.runs = self.runs, []
            self._add_run(merge(*([head] for head, *_ in runs), *(rest for *_, rest in runs)))

    def pop_while(self, first: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        """Take out the items that begin with ``first``, given that none is smaller."""
        while self.items and self.items[0][: len(first)] == first:
            yield heappop(self.items)
        while self.runs and self.runs[0][0][: len(first)] == first:
            item, _, rest = heappop(self.runs)
            self._keep(rest)
            yield item

    def _keep(self, run: Iterator[tuple[int, ...]]) -> None:
        for head in islice(run, 1):
            heappush(self.runs, (head, next(self.serial), run))

    def _add_run(self, items) -> None:
        file, items = TemporaryFile(), iter(items)
        while part := list(islice(items, 4096)):
            width = len(part[0])
            file.write(np.array(part, np.int64).tobytes())
        file.seek(0)

        def read() -> Iterator[tuple[int, ...]]:
            with file:
                while stored := file.read(4096 * width * 8):
                    yield from map(tuple, np.frombuffer(stored, np.int64).reshape(-1, width).tolist())

        self._keep(read())


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, number, role, text) with each conversation's turns numbered from 1.

    Turns come in the order of ``turn``, null first; those with the same one
    by role and text.  A null role or text is an empty one.  Rows without a
    conv_id take no part.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")],
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("number"), "role", "text")


def _openings(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Every opening of every conversation: conv_id, depth, chars of its last text, node and parent.

    A node is named by 128 bits: the exclusive or of a hash of each of its
    turns with its number.
    """
    order = Window.partitionBy("conv_id").orderBy("number")

    def running(seed: int, name: str) -> tuple[Column, Column]:
        own = F.xxhash64(F.lit(seed), "number", "role", "text")
        return F.bit_xor(own).over(order).alias(name), own.alias(f"own_{name}")

    steps = turns.select("conv_id", "number", F.length("text").alias("chars"), *running(1, "left"), *running(2, "right"))
    parent = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(name) for name in ("left", "right")]
    nothing = F.lit(0).cast("long")
    starts = conv_ids.select(
        "conv_id", nothing.alias("depth"), nothing.alias("chars"),
        F.struct(nothing.alias("left"), nothing.alias("right")).alias("node"),
        F.struct(nothing.alias("left"), nothing.alias("right")).alias("parent"),
    )
    return starts.union(
        steps.select("conv_id", "number", F.col("chars").cast("long"), F.struct("left", "right"), F.struct(*parent))
    )


def _pass_up(nodes: DataFrame) -> DataFrame:
    """Totals of every node's subtree and its parent's conv_id, for nodes sorted by shard and depth, deepest first.

    ``nodes`` has the columns shard_left, shard_right, TOTALS and chars.  Its
    totals of children, leaves and characters are those that came from other
    shards.  A shard's root has no parent_conv_id yet.
    """
    names = [*TOTALS, "parent_conv_id"]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, ...]]:
        queue = SpillingQueue()
        for batch in batches:
            for *shard, depth, left, right, up_left, up_right, conv_id, n_convs, children, leaves, saved, chars in zip(
                *[column.to_pylist() for column in batch.columns]
            ):
                saved += (n_convs - 1) * chars
                for _, _, _, _, _, *child in queue.pop_while((*shard, -depth, left, right)):
                    children, leaves, saved = children + 1, leaves + child[-2], saved + child[-1]
                    yield (depth + 1, *child[:2], left, right, *child[2:], conv_id)
                row = (left, right, conv_id, n_convs, children, leaves or 1, saved)
                if [left, right] == shard:
                    yield (depth, left, right, up_left, up_right, *row[2:], None)
                else:
                    queue.push((*shard, 1 - depth, up_left, up_right, *row))

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = totals(batches)
        while part := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*part)], names=names)

    columns = ["shard_left", "shard_right", *TOTALS, "chars"]
    ordered = nodes.select(*columns).sortWithinPartitions("shard_left", "shard_right", F.desc("depth"), "left", "right")
    return ordered.mapInArrow(in_batches, ", ".join(f"{name} long" for name in names))


def conversation_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, shards: int = SHARDS
) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends.

    ``turns`` has conv_id, number (from 1 on, without gaps), role and text, as
    ``number_turns`` returns them; ``conv_ids`` also names conversations
    without turns, which end at the root.

    Nodes: left and right (the node's name) and those of its parent, depth,
    conv_id (the smallest with this opening, whose turn number ``depth`` is
    the node's last), parent_conv_id (null for the root), n_convs,
    n_children, n_leaves of the subtree, and saved_chars: the characters that
    need no second look if each shared opening is read once.  Ends: conv_id
    and the left and right of its last node.  No turns give no nodes.
    """
    shared_dir(turns.sparkSession)
    if conv_ids is None:
        conv_ids = turns.select("conv_id")
    openings = _openings(turns, conv_ids.select("conv_id").distinct()).checkpoint()
    nodes = openings.groupBy("node").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        *[F.min(name).alias(name) for name in ("depth", "chars", "parent")],
    ).checkpoint()

    # Along a conversation the counts only fall, so the nodes above the
    # shards are its first ones, and the next one is the root of its shard.
    total = nodes.agg(F.max("n_convs")).first()[0] or 0
    is_top = F.col("n_convs") > max(1, total // shards)
    top = nodes.where(is_top)
    below = F.col("top").isNull()
    paths = openings.join(F.broadcast(top.select("node", F.lit(True).alias("top"))), "node", "left").groupBy("conv_id").agg(
        F.max_by("node", "depth").alias("end"),
        F.min_by(F.when(below, F.col("node")), F.when(below, F.col("depth"))).alias("shard"),
    ).checkpoint()

    zero = F.lit(0).cast("long")
    columns = {
        "shard_left": F.col("shard.left"), "shard_right": F.col("shard.right"), "depth": F.col("depth"),
        "left": F.col("node.left"), "right": F.col("node.right"), "parent_left": F.col("parent.left"),
        "parent_right": F.col("parent.right"), "conv_id": F.col("conv_id"), "n_convs": F.col("n_convs"), "chars": F.col("chars"),
    }
    sharded = nodes.where(~is_top).join(paths.select("conv_id", "shard"), "conv_id").repartition("shard").select(
        *[column.alias(name) for name, column in columns.items()],
        *[zero.alias(name) for name in ("n_children", "n_leaves", "saved_chars")],
    )
    lower = _pass_up(sharded).checkpoint()

    above = ["parent_left", "parent_right"]
    came_up = lower.where("parent_conv_id IS NULL AND depth > 0").groupBy(
        *[F.col(name).alias(f"of_{name}") for name in above]
    ).agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))
    root = F.struct(zero.alias("left"), zero.alias("right"))
    upper = top.withColumn("shard", root).select(*[column.alias(name) for name, column in columns.items()]).join(
        came_up, (F.col("left") == F.col("of_parent_left")) & (F.col("right") == F.col("of_parent_right")), "left"
    ).fillna(0, ["n_children", "n_leaves", "saved_chars"])
    known = F.broadcast(top.select(
        F.col("node.left").alias("parent_left"), F.col("node.right").alias("parent_right"), F.col("conv_id").alias("above"),
    ))
    lower = lower.join(known, above, "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("above")))
    )
    names = [*TOTALS, "parent_conv_id"]
    return lower.select(names).union(_pass_up(upper.coalesce(1)).select(names)), paths.select("conv_id", "end.*")


def hash_ends(ends: DataFrame) -> DataFrame:
    """(left, right, ends_sha256): the SHA-256 of the ids that end at a node, ascending and joined by commas.

    Ids are joined in pieces first, so that a node where very many
    conversations end is hashed piece by piece.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda conv_id: conv_id.cast("string")), ",")
    pieces = ends.groupBy("left", "right", F.shiftright("conv_id", 16).alias("piece")).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for left, right, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if node == (left, right):
                    digest.update(b"," + ids.encode())
                else:
                    found += [(*node, digest.hexdigest())] if node else []
                    node, digest = (left, right), hashlib.sha256(ids.encode())
            yield _digest_rows(found)
        yield _digest_rows([(*node, digest.hexdigest())] if node else [])

    return pieces.repartition("left", "right").sortWithinPartitions("left", "right", "piece").select(
        "left", "right", "ids"
    ).mapInArrow(digests, "left long, right long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
        names=["left", "right", "ends_sha256"],
    )


def describe_nodes(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, with a digest of the conversations that end there."""
    nodes, ends = conversation_trie(turns, conv_ids)
    return nodes.join(hash_ends(ends), ["left", "right"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
