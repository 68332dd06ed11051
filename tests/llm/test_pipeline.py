"""The filtering stages of the corpus pipeline on a few invented documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars long, text_id string, hash int"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, n: int = 60) -> str:
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(0, 10**6, n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made up for the test: labels that call shouted texts bad, and one benchmark passage."""
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, i % 2) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(996))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(spark, folder, stage, texts):
    rows = [(i, text, "web", len(text or ""), "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = STAGES[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    assert STAGES[stage](spark, docs.limit(0), folder).collect() == []
    return kept.collect()


def test_rejected_documents_go(spark, folder):
    texts = [prose(i) if i % 2 else prose(i).upper() + " !!! $$$" for i in range(200)]
    kept = {row.doc_id for row in run(spark, folder, "quality", texts)}
    assert kept == set(range(1, 200, 2))


def test_later_lines_go(spark, folder):
    kept = run(spark, folder, "lines", [f"{prose(1)}\n{prose(2)}", f"{prose(3)}\n{prose(1)}", None, ""])
    assert len(kept) == 4
    assert {row.doc_id: row.text for row in kept}[1] == prose(3)


def test_one_of_each_group_of_copies_stays(spark, folder):
    kept = run(spark, folder, "near duplicates", [prose(1), prose(2), prose(1), prose(1)])
    assert sorted(row.text for row in kept) == sorted([prose(1), prose(2)])


def test_documents_with_benchmark_passages_go(spark, folder):
    kept = run(spark, folder, "benchmark passages", [prose(1), f"{prose(2)} {prose(996)}", None, ""])
    assert sorted(row.doc_id for row in kept) == [0, 2, 3]
