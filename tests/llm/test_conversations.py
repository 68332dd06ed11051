"""The prefix trie of conversations against one built in memory."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from dabba.llm.conversations import SpillingQueue, conversation_trie, describe_nodes, hash_ends, number_turns

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    totals, children = defaultdict(lambda: [0, 0]), defaultdict(int)
    rows = set()
    for node in sorted(members, key=len, reverse=True):
        leaves, saved = totals[node]
        leaves, saved = leaves or 1, saved + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            totals[node[:-1]][0] += leaves
            totals[node[:-1]][1] += saved
            children[node[:-1]] += 1
        ends = ",".join(str(i) for i in sorted(members[node]) if len(conversations[i]) == len(node))
        rows.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), children[node],
            leaves, saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    assert len(rows) == len(members)
    return rows


@pytest.fixture(scope="module")
def made_up():
    """Invented turns: common openings, copies, repeated and null turns, an empty and a long text."""
    rng = np.random.default_rng(3)
    rows = []
    for conv_id in range(300):
        opening = ["be brief", "be kind", None, ""][: int(rng.integers(0, 5))] if conv_id % 3 else ["be brief"]
        texts = [*opening, *(f"text {i}" for i in rng.integers(0, 3, int(rng.integers(0, 6))))] or ["x" * 50_000]
        rows += [(conv_id, turn or None, ["user", None, "system"][turn % 3], text, "n") for turn, text in enumerate(texts)]
    return [*rows, *rows[:7], (None, 1, "user", "nobody's", "n")]


def ordered(rows) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [turn[2:] for turn in sorted(turns)] for conv_id, turns in conversations.items()}


@pytest.mark.parametrize("shards", [1, 5, 1000])
def test_trie_equals_one_built_in_memory(spark, made_up, shards):
    conversations = ordered(made_up) | {-5: [], 900: []}
    turns = number_turns(spark.createDataFrame(made_up, SCHEMA))
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long")
    nodes, ends = conversation_trie(turns, ids, shards)
    got = nodes.join(hash_ends(ends), ["left", "right"], "left").na.fill(
        {"ends_sha256": hashlib.sha256(b"").hexdigest()}
    ).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256")
    got = [tuple(row) for row in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_one_deep_conversation_and_none(spark):
    rows = [(1, turn, "user", "again", "n") for turn in range(2000)]
    got = [tuple(row) for row in describe_nodes(number_turns(spark.createDataFrame(rows, SCHEMA))).collect()]
    assert set(got) == plain_trie(ordered(rows)) and len(got) == 2001
    assert describe_nodes(number_turns(spark.createDataFrame([], SCHEMA))).collect() == []


def test_queue_returns_items_in_order_from_memory_and_disk():
    rng = np.random.default_rng(1)
    items = [tuple(map(int, row)) for row in rng.integers(-50, 50, (5000, 3))]
    queue = SpillingQueue(limit=20)
    for item in items:
        queue.push(item)
    assert len(queue.items) <= 20 and len(queue.runs) <= SpillingQueue.MOST_RUNS + 1
    got = [list(queue.pop_while((first,))) for first in range(-50, 50)]
    assert [len({item[0] for item in part}) for part in got] == [1] * 100
    assert sorted(item for part in got for item in part) == sorted(items)
