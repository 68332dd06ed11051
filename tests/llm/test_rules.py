"""Quality rules: counts against plain Python, and held-out wording."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from dabba.llm import rules

SCHEMA = "doc_id long, text string, score string, n_words int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_facts(text: str | None) -> tuple[int, ...]:
    words, text = WORD.findall(text or ""), text or ""
    earlier, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in earlier
            earlier.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= set(range(i, i + 5))
    return len(words), sum(map(len, words)), sum(mark in "#*$%&|<>" for mark in text), repeated_lines, len(covered)


def test_counts_equal_plain_python(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(list("abc#é"), int(n))) for n in rng.integers(0, 80, 60)]
    texts += [None, "", " \n\t", "one", "a\n\na\n a\na", "again " * 5000, "   wide　spaces", "a b c d e a b c d e", "1 2 3 4 5 " * 2]
    docs = spark.createDataFrame([(i, text, "s", 1) for i, text in enumerate(texts)] + [(None, "twice", None, 1)] * 2, SCHEMA)
    rows = rules.judge_texts(docs, docs.limit(0).select("text")).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        expected = plain_facts(texts[row.doc_id] if row.doc_id is not None else "twice")
        assert tuple(row[name] for name in rules.FACTS) == expected
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert row.score == 0 and row.kept != row.base_failed
    assert rules.judge_texts(docs.limit(0), docs.limit(0)).collect() == []


def test_score_is_the_mean_log_ratio_of_all_ngrams():
    trusted, corpus = (np.bincount(rules.ngrams(text), minlength=rules.BUCKETS) for text in (b"good plain words", b"good ** words ** **"))
    shares = (corpus + 1) / (corpus.sum() + rules.BUCKETS)
    expected = [
        np.log((trusted[i] + rules.BUCKETS * shares[i]) / (trusted.sum() + rules.BUCKETS) / shares[i])
        for i in rules.ngrams(b"good words")
    ]
    assert np.allclose(rules.log_ratios(trusted, corpus)[rules.ngrams(b"good words")], expected)
    assert len(rules.ngrams(b"good words 17 ???")) == 7


def test_rules_tell_held_out_texts_apart(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    got = rules.judge_texts(docs, rules.trusted_texts(docs, labels.where("doc_id % 2 = 0"))).toPandas()
    held_out = got[~got["base_failed"]].merge(labels.where("doc_id % 2 = 1").toPandas(), on="doc_id")
    assert len(held_out) > 100
    assert held_out[held_out["quality"] == 1]["kept"].mean() > 0.98
    assert held_out[held_out["quality"] == 0]["kept"].mean() < 0.1


def test_trusted_texts_are_good_and_never_marked_otherwise(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "s", 1) for i in range(6)] + [(None, "x", "s", 1)], SCHEMA)
    rows = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, None), (5, 1, 0), (5, 0, 0), (None, 1, 0), (9, 1, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    assert sorted(row.doc_id for row in rules.trusted_texts(docs, labels).collect()) == [1, 4]
