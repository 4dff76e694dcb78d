"""Inputs on which the corpus operators are easily wrong or slow. All rows are made up for these tests."""

from __future__ import annotations

import random
import time

import pytest

from flowsieve.llm import context_tree, licenses, line_rules, main_text, near_duplicates
from flowsieve.llm.license_texts import NOTICES

DOCS = "doc_id long, text string, source string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8))) for _ in range(words))


@pytest.mark.parametrize("texts", [
    [None], [None, "", None], [prose(1, 40_000)], ["a b", None, "", prose(2, 50)]], ids=["null", "empty", "one long text", "mixed"])
@pytest.mark.parametrize("training", ["true", "false"])
def test_scores_of_unusual_training_texts(spark, tmp_path, texts, training):
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    got = context_tree.score_documents(spark.read.parquet(path), training).collect()
    words = [(text or "").split() for text in texts]
    trained = sum(len(w) + 1 for w in words) if training == "true" else 0
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [
        (i, len(w) + 1, len(w) + 1 if trained else 0, trained) for i, w in enumerate(words)]
    assert all(r.base_score <= 0 and r.score < 0 for r in got)


def test_repeated_rows_get_the_scores_of_one(spark):
    rows = [(1, prose(3, 30_000)), (2, "some words"), (3, prose(4, 500))]
    once = {r.doc_id: r for r in context_tree.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id > 1").collect()}
    again = context_tree.score_documents(spark.createDataFrame(rows + rows[:1] * 2, "doc_id long, text string"), "doc_id > 1").collect()
    assert len(again) == 5
    for row in again:
        assert (row.n_tokens, row.n_known) == (once[row.doc_id].n_tokens, once[row.doc_id].n_known)
        assert row.base_score == pytest.approx(once[row.doc_id].base_score)


def test_a_document_that_was_delivered_often_keeps_its_lines(spark):
    rows = [(i, prose(1, 12) + "\n" + prose(2, 12), "site") for i in range(30)]
    assert all(r.kept and r.removed_lines == [] for r in line_rules.judge_documents(spark.createDataFrame(rows, DOCS)).collect())


def test_stray_quotes_and_unclosed_tags_lose_no_text():
    page = "<p title=it's>One here.<p>Two, isn't it?</p><p title=it's>Three.</p><p data-x='a > b' class=\"c\">Four.</p>"
    assert [text for text, _ in main_text.leaf_blocks(page)] == ["One here.", "Two, isn't it?", "Three.", "Four."]
    seconds = []
    for n in (4_000, 16_000):
        begin = time.perf_counter()
        assert len(main_text.leaf_blocks("<div class=box>word</nav>" * n)) == n
        seconds.append(time.perf_counter() - begin)
    assert seconds[1] < 8 * seconds[0]


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_notices_with_changed_words_are_found(spark, number):
    label, notice = NOTICES[number]
    words, draw = notice.split(), random.Random(number)
    texts = []
    for _ in range(20):
        changed = list(words)
        for at in draw.sample(range(len(words)), 2 if len(words) >= 40 else 0):
            changed[at] = "qqq"
        texts.append(" ".join([prose(5, 30), *changed, prose(6, 30)]))
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.doc_id for r in got if label not in r.labels.split(",")] == []


def test_one_row_of_each_repeated_document_stays(spark):
    rows = [(1, prose(1, 50), "a"), (1, prose(1, 50), "a"), (2, prose(1, 50), "b"), (3, prose(2, 50), "c"), (3, prose(2, 50), "c"),
            (None, "x", "d"), (None, "x", "d")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.source for r in kept) == ["a", "c", "d", "d"]


def test_large_group_of_near_copies_is_one_group(spark):
    """Copies of one text with up to one word in twelve changed; none of them is an exact copy."""
    draw, original = random.Random(9), prose(1, 120).split()
    texts = []
    for i in range(1500):
        words = list(original)
        for at in draw.sample(range(0, 120, 6), draw.randint(0, 2)):
            words[at] = f"w{draw.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1
