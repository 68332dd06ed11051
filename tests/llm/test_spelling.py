"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dabba.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    rows = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, counts[word], len(near[word]), form.get(word), counts.get(form.get(word)), root))
    return rows


@pytest.fixture(scope="module")
def texts():
    """Invented words with planted misspellings, runs of one letter, capitals and accents."""
    rng = np.random.default_rng(5)
    letters = list("abcdeé")
    words = ["".join(rng.choice(letters, int(rng.integers(7, 12)))) for _ in range(220)]
    edited = [word[:i] + new + word[i + cut:] for word in words[:60] for i, new, cut in (
        (0, "z", 1), (3, "", 1), (len(word) - 1, "", 1), (len(word), "s", 0), (4, "ß", 0), (len(word) // 2, "q", 1),
    )]
    again = [word[:1] + "y" + word[2:] for word in edited[::5]]
    common = [word for word in words[:60] for _ in range(220)]
    spread = [*common, *[word for word in edited for _ in range(21)], *again, *again, *words, "a" * 9, "a" * 10, "a" * 10, "a" * 9]
    spread += ["x" * 3000, "x" * 3001] * 2 + ["short", "short", "Ünder-stand1ng"] * 2
    rng.shuffle(spread)
    return [" ".join(map(str, part)).replace("ab", "Ab") for part in np.array_split(spread, 40)] + [None, "", " \n12 ×"]


def test_variants_equal_a_comparison_of_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_LETTERS", 500)
    monkeypatch.setattr(spelling, "HALF_WORDS", 3)
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda found: found[0].lower(), run)] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    docs = spark.createDataFrame([(i, text, "w", 1) for i, text in enumerate(texts)], SCHEMA)
    got = [tuple(row) for row in spelling.spelling_variants(docs).select(
        "word", "n", "n_near", "form", "form_n", "root"
    ).collect()]
    expected = plain_variants(counts)
    assert len(got) == len(set(got)) and set(got) == expected
    assert any(row[3] and row[3] != row[5] for row in expected)
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_index_finds_each_word_that_shares_a_half():
    rng = np.random.default_rng(7)
    words = sorted({"".join(rng.choice(list("abc"), 8)) for _ in range(900)})
    index = spelling.PositionIndex(words)
    found = defaultdict(set)
    queries = [*words, *{word[:i] + "b" + word[i:] for word in words[:200] for i in range(9)}]
    for word in queries:
        for last in (False, True):
            found[word] |= {words[number] for number in index.one_edit_from(word, last)}
    assert all(found[word] == {other for other in words if one_edit(word, other)} for word in queries)
