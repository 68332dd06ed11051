"""Quality scores, benchmark passages, token counts and mixing."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from dabba.llm import decontamination, mixing, quality, tokens

SCHEMA = "doc_id long, text string, source string, size int"


def test_classifier_tells_held_out_documents_apart(spark, sf001):
    got = quality.run_score_documents(spark, sf001).toPandas()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas()
    both = got[got["held_out"]].merge(labels, on="doc_id")
    assert len(both) > 50
    assert (both["predicted"] == both["quality"]).mean() > 0.95
    assert both[both["quality"] == 1]["predicted"].mean() > 0.97


def test_odd_texts_get_scores_and_no_labels_give_one_half(spark):
    docs = spark.createDataFrame([(1, None, "a", 1), (1, "", "a", 1), (None, "x" * 100_000, None, 1)], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality.score_documents(docs, labels).collect()
    assert [row.score for row in got] == [0.5] * 3 and all(row.predicted == 1 for row in got)
    assert quality.score_documents(docs.limit(0), labels).collect() == []


def test_classifier_tells_vocabularies_of_equal_forms_apart(spark):
    rng = np.random.default_rng(3)
    vocabularies = [[f"{first}{a}{b}" for a in "aeiou" for b in "lmnrst"] for first in "pk"]
    rows = [(i, " ".join(rng.choice(vocabularies[i % 2], 30)), "s", 1) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    got = quality.score_documents(spark.createDataFrame(rows, SCHEMA), labels).where("held_out").collect()
    assert len(got) > 100 and all(row.predicted == row.doc_id % 2 for row in got)


def test_solver_reaches_the_least_loss_of_a_plain_one():
    rng = np.random.default_rng(5)
    rows = [np.unique(rng.integers(0, 12, 5)) for _ in range(60)]
    good = np.array([3 in row or (7 in row and rng.random() < 0.7) for row in rows])
    scale = np.zeros(quality.BUCKETS)
    scale[:12] = rng.normal(size=12)
    dense = np.zeros((60, 12))
    for row, found in zip(dense, rows):
        row[found] = scale[found] / len(found) ** 0.5
    signs = np.where(good, 1.0, -1.0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 + np.maximum(0, 1 - signs * (dense @ weights)).sum()

    plain, best = np.zeros(12), np.inf
    for step in range(1, 40_000):
        wrong = signs * (dense @ plain) < 1
        plain = plain - (plain - (signs * wrong) @ dense) / (step + 100)
        best = min(best, loss(plain))
    ours = quality.fit_hinge(rows, good, scale, 1.0, 300)[:12] / scale[:12]
    assert loss(ours) < best * 1.001


def test_seeds_hit_every_overlap_of_four_fifths():
    for length in range(15, 21):
        for changed in combinations(range(length), length // 5):
            assert any(
                all(start + offset not in changed for offset in seed)
                for seed in decontamination.SEEDS for start in range(length - decontamination.SEED_SPAN + 1)
            )


def test_short_passages_are_found_wherever_a_fifth_of_their_words_differs(spark):
    around = [f"around{i}" for i in range(20)]
    benchmark, rows, expected = [], [], {}
    for length in range(1, 16):
        passage = [f"word{length}x{i}" for i in range(length)]
        benchmark.append((length, " ".join(passage)))
        allowed = length // 5 if length > 5 else 0
        for n_changed in (allowed, allowed + 1):
            for changed in combinations(range(length), n_changed):
                text = [f"other{i}" if i in changed else word for i, word in enumerate(passage)]
                expected[len(rows)] = ([length], pytest.approx(1 - allowed / length)) if n_changed == allowed else ([], 0)
                rows.append((len(rows), " ".join([*around, *text, *around]), "a", 1))
    got = decontamination.contaminated_documents(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(benchmark, "item_id long, text string")
    ).collect()
    assert {row.doc_id: (row.item_ids, row.overlap) for row in got} == expected


def test_contaminated_documents_equal_those_of_all_alignments(spark):
    rng = np.random.default_rng(9)
    draw = lambda n: [f"w{i}" for i in rng.integers(0, 12, n)]
    items = [draw(n) for n in (3, 5, 6, 8, 11, 14, 15, 19, 20, 21, 45)]
    texts = [draw(n) for n in (0, 1, 6, 19, 300)]
    for _ in range(150):
        own = items[rng.integers(len(items))]
        piece = own[int(rng.integers(0, len(own) // 2 + 1)) * int(rng.integers(0, 2)):]
        piece = [word if rng.random() > 0.15 else "other" for word in piece]
        texts.append([*draw(int(rng.integers(0, 9))), *piece, *draw(int(rng.integers(0, 9)))])

    def overlap(text: list[str], item: list[str]) -> float:
        stretch, best = min(len(item), 20), 0.0
        for a in range(len(text) - stretch + 1):
            for b in range(len(item) - stretch + 1):
                best = max(best, sum(text[a + i] == item[b + i] for i in range(stretch)) / stretch)
        return best if best >= (0.8 if len(item) > 5 else 1) else 0.0

    got = decontamination.contaminated_documents(
        spark.createDataFrame([(i, " ".join(text), "a", 1) for i, text in enumerate(texts)], SCHEMA),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert len(got) == len(texts)
    for row in got:
        shares = [overlap(texts[row.doc_id], item) for item in items]
        assert row.item_ids == [i for i, share in enumerate(shares) if share]
        assert row.overlap == pytest.approx(max(shares))


def test_passages_of_few_words_match_exactly(spark):
    docs = spark.createDataFrame([(1, "Is it: too short?", "a", 1), (2, "too very short", "a", 1), (3, "", "a", 1)], SCHEMA)
    benchmark = spark.createDataFrame([(4, "Too short!"), (5, "..."), (6, None)], "item_id long, text string")
    got = decontamination.contaminated_documents(docs, benchmark).collect()
    assert sorted((row.doc_id, row.item_ids) for row in got) == [(1, [4]), (2, []), (3, [])]
    assert decontamination.drop_contaminated(docs, benchmark, min_words=3).count() == 3
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert decontamination.contaminated_documents(docs.limit(0), benchmark).collect() == []


def test_passages_are_found_with_some_words_changed(spark):
    rng = np.random.default_rng(2)
    words = [f"word{i}" for i in rng.integers(0, 5000, 1000)]
    passage = words[:40]
    near, far = list(passage), list(passage)
    near[5::10] = ["other"] * 4
    far[::3] = ["other"] * 14
    text = lambda middle: " ".join([*words[100:200], *middle, *words[200:300]])
    rows = [
        (1, text(passage), "a", 1), (2, text(near).upper(), "a", 1), (3, text(far), "a", 1), (4, text([]), "a", 1),
        (5, None, None, 1), (6, "", "a", 1), (7, " ".join(passage[10:31]), "a", 1), (7, " ".join(passage), "a", 1),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(
        [(9, " ".join(passage) + "."), (9, " ".join(passage)), (10, "too short"), (11, None), (None, "x " * 30)],
        "item_id long, text string",
    )
    got = decontamination.contaminated_documents(docs, benchmark).collect()
    assert sorted((row.doc_id, row.contaminated) for row in got) == [
        (1, True), (2, True), (3, False), (4, False), (5, False), (6, False), (7, True), (7, True)
    ]
    assert {tuple(row.item_ids) for row in got} == {(9,), ()}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(row.doc_id for row in kept.collect()) == [3, 4, 5, 6] and kept.columns == docs.columns


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_token_counts_equal_the_library_on_whole_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        None, "", " \n\t ", "Don't stop<|endoftext|>now <|startoftext|>", "É́ é x y ́z",
        "ΑΣ ΟΔΟΣ. 12,345 $$$ ...", "word " * 5000, "日本語のテキスト 🙂🙂", "a\x1cb \x85 c\x0bd",
    ]
    rows = [(i, text, "a", 1) for i, text in enumerate(texts)] + [(3, texts[3], "a", 1)]
    expected = [
        (i, len((text or "").encode()), n := len(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False)),
         n > 2048) for i, text, *_ in rows
    ]
    got = tokens.count_tokens(spark.createDataFrame(rows, SCHEMA), path).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert tokens.count_tokens(spark.createDataFrame([], SCHEMA), path).collect() == []


def test_targets_are_capped_and_reshared():
    assert mixing.plan_targets([("b", 100), (None, 100), ("a", 100)]) == [
        ("a", 100, 200.0), (None, 100, pytest.approx(500 / 3)), ("b", 100, pytest.approx(250 / 3))
    ]
    capped = {source: target for source, _, target in mixing.plan_targets([("a", 10), ("b", 1000), ("c", 1000)])}
    assert capped["a"] == 20 and capped["c"] == pytest.approx(2 * capped["b"])


def test_mix_takes_each_source_near_its_target(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(1, 40)), ["a", "b", "c", None][min(int(rng.exponential(1)), 3)], 7)
            for i in range(3000)]
    rows += [rows[0], rows[0], (5000, None, "b", 1), (5001, "", "b", 1), (None, "x y", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_documents(docs).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for row in got:
        assert row.taken in (0, row.size, 2 * row.size)
        taken[row.source_size] += row.taken
        target[row.source_size] = row.target
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.02)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_documents(docs.repartition(5)).collect()))
    mix = mixing.take_mix(docs)
    assert mix.columns == docs.columns
    assert sum(len((row.text or "").split()) for row in mix.collect()) == sum(taken.values())
    assert mixing.mix_documents(docs.limit(0)).collect() == []


def test_mix_is_in_the_order_of_finish_times_and_holds_the_shares_throughout(spark):
    rng = np.random.default_rng(12)
    rows = [(i, "w " * int(rng.integers(1, 30)), "abc"[min(int(rng.exponential(1)), 2)], 1) for i in range(6000)]
    mix = [(row.source, len(row.text.split())) for row in mixing.take_mix(spark.createDataFrame(rows, SCHEMA)).collect()]
    total = sum(size for _, size in mix)
    targets = {row.source_size: row.target for row in mixing.mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert total <= sum(targets.values()) and total == pytest.approx(sum(targets.values()), rel=0.01)
    shares, tenth = defaultdict(lambda: np.zeros(10)), 0
    for source, size in mix:
        shares[source][min(tenth * 10 // total, 9)] += size
        tenth += size
    for words in shares.values():
        assert words == pytest.approx(words.mean(), rel=0.2)


def test_mix_fills_each_source_in_shuffled_order_whatever_the_length(spark):
    rng = np.random.default_rng(6)
    rows = [(["a", "b", None][i % 3], int(size), int(place), i) for i, (size, place) in enumerate(
        zip(rng.choice([0, 1, 7, 30, 200, 3000], 900), rng.integers(-(1 << 63), (1 << 63) - 1, 900))
    )]
    rows += [("a", 50, 17, 1000 + i) for i in range(40)]
    rows += [("last places", 100 + i, (1 << 63) - 90 + i, 2000 + i) for i in range(90)]
    sizes = spark.createDataFrame(rows, "source string, size long, shuffle long, number long")
    got = {row.number: row for row in mixing.mix_sizes(sizes, share=0.9, tolerance=0).collect()}
    assert len(got) == len(rows)
    long_taken = 0
    for source in ("a", "b", "last places", None):
        own = sorted((row for row in got.values() if row.source == source), key=lambda row: (row.shuffle, row.number))
        whole, room = divmod(int(own[0].target), own[0].source_size)
        for row in own:
            fits = row.size <= room
            room -= row.size * fits
            assert len(row.finish_times) == whole + fits
            assert row.finish_times == sorted(row.finish_times) and all(0 <= time <= 1 for time in row.finish_times)
            long_taken += whole == 0 and fits and row.size == 3000
        assert all(row.size > room for row in own if len(row.finish_times) == whole)
    assert long_taken > 0


def test_mix_of_many_sources_equals_that_of_few(spark, monkeypatch):
    rng = np.random.default_rng(8)
    names = [None, *"bdacfegh"]
    rows = [(names[min(int(rng.exponential(2)), 8)], int(rng.integers(0, 90)), int(rng.integers(-(1 << 63), (1 << 63) - 1)), i)
            for i in range(600)]
    sizes = spark.createDataFrame(rows, "source string, size long, shuffle long, number long")
    few = sorted(mixing.mix_sizes(sizes, share=1.23).collect(), key=lambda row: row.number)
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    many = sorted(mixing.mix_sizes(sizes, share=1.23).collect(), key=lambda row: row.number)
    assert len(many) == len(rows) and [len(row.finish_times) for row in many] == [len(row.finish_times) for row in few]
    assert [row.target for row in many] == pytest.approx([row.target for row in few])
