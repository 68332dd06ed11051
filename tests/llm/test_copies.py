"""Near-duplicate documents, repeated lines and repeated passages against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from dabba.llm import passages, simhash

SCHEMA = "doc_id long, text string, source string, row_hash int"


def made_up_texts() -> list[str | None]:
    """Invented texts: random words, copies with small edits, shared lines and passages, odd cases."""
    rng = np.random.default_rng(11)
    vocabulary = [f"w{i}" for i in range(300)]

    def words(n):
        return [vocabulary[min(int(i), 299)] for i in rng.exponential(60, n)]

    base = words(400)
    shared = " ".join(words(60))
    texts: list[str | None] = [" ".join(base)] * 3
    for _ in range(12):
        edited = list(base)
        edited[int(rng.integers(400))] = "changed"
        texts.append(" ".join(edited))
    for _ in range(25):
        own = "\n".join(" ".join(words(int(rng.integers(1, 40)))) for _ in range(6))
        texts.append(f"{own}\n{shared}\n{own[:80]}" if rng.random() < 0.5 else own)
    return [*texts, None, "", " \t\n", "one", "One", "one two\tthree", "again " * 90, "again " * 70, "a b " * 40]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    found = [(i, text, None if i % 7 == 0 else f"s{i % 3}", i) for i, text in enumerate(texts)]
    return [*found, found[4], found[20]]


def test_fingerprint_counts_every_shingle():
    text = "The cat sat on THE mat, the cat sat on".encode()
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), seed=42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", seed=42)


def test_some_mask_hides_any_four_bits():
    masks = simhash.covering_masks(4)
    rng = np.random.default_rng(0)
    for _ in range(3000):
        bits = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(mask & bits == 0 for mask in masks)


def test_groups_equal_those_of_all_pairs(spark, rows):
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [simhash.fingerprint((row[1] or "").encode()) for row in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    root[i] = root[j] = min(root[i], root[j])
    expected = [(row[0], f"{p:016x}", min(rows[j][0] for j in range(len(rows)) if root[j] == root[i]))
                for i, (row, p) in enumerate(zip(rows, prints))]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    groups = {row.component_id for row in simhash.near_duplicate_groups(docs).collect()}
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(groups)


def repeated_line_numbers(rows) -> dict[int, list[int]]:
    seen: list[tuple[frozenset, tuple]] = []
    removed: dict[int, list[int]] = {}
    for doc_id, text, *_ in sorted(set(rows)):
        removed[doc_id] = []
        for number, line in enumerate((text or "").split("\n")):
            own = frozenset(line.lower().encode().split())
            if own and any(9 * len(own & other) >= 4 * (len(own) + len(other)) for other in seen):
                removed[doc_id].append(number)
            if own:
                seen.append(own)
    return removed


def test_equal_windows_have_equal_keys_in_any_context():
    rng = np.random.default_rng(5)
    draw = lambda n: rng.integers(0, 5, n).astype(np.uint64) * np.uint64(7919)
    for length in (35, 36, 80, 900):
        words = draw(length)
        keys, hashes = passages.window_keys(words), passages.window_hashes(words)
        for start in {0, (length - 35) // 2, length - 35}:
            other = np.concatenate([draw(21), words[start:start + 35], draw(8)])
            assert passages.window_keys(other)[21] == keys[start]
            assert passages.window_hashes(other)[21] == hashes[start]


def test_kept_words_equal_those_of_counted_windows(spark, rows):
    texts = [(row[0], (row[1] or "").encode().split()) for row in rows]
    windows = Counter(tuple(words[i:i + 35]) for _, words in texts for i in range(len(words) - 34))
    expected = []
    for doc_id, words in texts:
        gone = {i + j for i in range(len(words) - 34) if windows[tuple(words[i:i + 35])] > 1 for j in range(35)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in got) \
        == sorted(expected)
