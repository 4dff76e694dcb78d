"""Ranked search, the similarity join and the manifest against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import manifest, ranked_search, similarity_join
from flowsieve.llm.similarity_join import _multiply

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, rank int, shingle int"
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def made_up(draw: random.Random, words: int) -> list[str]:
    return [draw.choice("abcdefgh") + draw.choice("aeiou") + draw.choice(["", "st", "nd", "É"]) for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, a very long one, and copies of one original with more and more changed words."""
    draw = random.Random(5)
    original = [f"{a}{i}" for i, a in enumerate(made_up(draw, 120))]
    near = []
    for copy in range(150):
        words = list(original)
        for _ in range(draw.randint(0, 8)):
            words[draw.randrange(120)] = f"x{draw.randrange(40)}"
        near.append(" ".join(words[draw.choice([0, 0, 10, 30]):]))
    plain = [" ".join(made_up(draw, draw.randint(1, 60))) for _ in range(200)]
    return [None, "", " \n\t", "one", "One", "two words", "?!", "É É é", *near, *plain, near[3], near[3].upper(), " ".join(made_up(draw, 20_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, [None, "en", "", "ü"][i % 4 if i < 300 else 1], None if i % 5 else "s", i, "x", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(7)


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert ranked_search.best_documents(none, items).collect() == []
    assert ranked_search.best_documents(docs, items.limit(0)).collect() == []
    assert similarity_join.similar_documents(none).collect() == []
    assert manifest.verify_documents(none).collect() == []


def test_ranked_search_equals_scoring_every_document(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 3)
    monkeypatch.setattr(ranked_search, "TRIE_DOCUMENTS", 100)
    draw = random.Random(1)
    items = [("none", None), ("signs", "?! -"), ("twice", "one ONE é"), ("unknown", "zzzz"), ("long", " ".join(made_up(draw, 3000))),
             *[(f"i{n}", " ".join(made_up(draw, n))) for n in (1, 2, 5, 30)], (None, "one")]
    counted = [(i, Counter(map(lower, TERMS.findall(text or "")))) for i, text in enumerate(texts)]
    counted = [(i, terms) for i, terms in counted if terms]
    total, holders = sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    want = []
    for item, text in items:
        scores = []
        for i, terms in counted:
            m = 25 + 75 * sum(terms.values()) * len(counted) // total
            score = sum(n * math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holders[t] + 1))) * (10 ** 9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t, n in Counter(map(lower, TERMS.findall(text or ""))).items() if t in terms)
            scores += [(-score, i)] if score > 0 and item else []
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    found = ranked_search.best_documents(docs.union(docs.limit(0)), spark.createDataFrame(items + items[2:3], "item_id string, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def shingles(text):
    words = [lower(word) for word in WORDS.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(sets: dict, percent: int) -> dict:
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                least, other = sorted((label[a], label[b]))
                label = {i: least if x == other else x for i, x in label.items()}
    return label


@pytest.mark.parametrize("percent", [80, 95])
def test_similarity_join_equals_comparing_all_pairs(docs, texts, percent, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_ENTRIES", 3000)  # several blocks, several slices of columns
    monkeypatch.setattr(similarity_join, "SLICE_COLUMNS", 64)
    sets = {i: shingles(text) for i, text in enumerate(texts)}
    label = brute_components(sets, percent)
    got = similarity_join.similar_documents(docs.union(docs.where("doc_id < 20")), percent).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), label[i]) for i in sorted(sets)]


def test_a_block_links_as_few_rows_as_needed():
    import pyarrow as pa

    rows = [(i, 10, [*range(9), 100 + i % 2], i < 2) for i in range(40)]
    table = pa.table([pa.array(c) for c in zip(*rows)], names=["doc_id", "n_shingles", "columns", "open"])
    links = _multiply(80)(table).to_pylist()
    assert len(links) == 39 and {link["b"] for link in links} == {0}


def test_manifest_finds_what_was_tampered_with(docs):
    """The rows that are changed are chosen and changed by this test."""
    changed = docs.withColumn("found", F.when(F.col("doc_id") % 7 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    got = {r.doc_id: r for r in manifest.verify_documents(changed, "found").collect()}
    rows = {r.doc_id: r for r in changed.collect()}
    assert len(got) == len(rows)

    def digest(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def leaf(row, text):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, text)])

    def climb(nodes, marked):
        """Root of the nodes, and for each marked one the hashes to its left and right on each level."""
        beside = {i: [] for i in marked}
        place = {i: i for i in marked}
        while len(nodes) > 1:
            for i in marked:
                start = place[i] // 8 * 8
                beside[i].append((nodes[start:place[i]], nodes[place[i] + 1:start + 8]))
                place[i] //= 8
            nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        return nodes[0], beside

    languages = sorted({r.lang for r in rows.values()}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted(i for i, r in rows.items() if r.lang == lang) for lang in languages}
    trees = {lang: climb([leaf(rows[i], rows[i].text) for i in ids], range(len(ids))) for lang, ids in members.items()}
    root, above = climb([trees[lang][0] for lang in languages], range(len(languages)))
    for number, lang in enumerate(languages):
        for place, i in enumerate(members[lang]):
            beside = trees[lang][1][place] + above[number]
            folded = leaf(rows[i], rows[i].found)
            for left, right in beside:
                folded = digest(*left, folded, *right)
            row = got[i]
            assert (row.leaf, row.subroot, row.root) == (leaf(rows[i], rows[i].text), trees[lang][0], root)
            assert row.proof_sha256 == digest(*[h for left, right in beside for h in left + right])
            assert row.folded_root == folded and row.verified == (folded == root) == (rows[i].found == rows[i].text)


def test_a_root_that_does_not_follow_from_the_documents_vouches_for_none(spark, monkeypatch):
    """Unchanged documents are folded up to the root too; this test swaps the root for a made-up one."""
    docs = spark.range(20).selectExpr("id AS doc_id", "'en' AS lang", "'web' AS source", "3L AS n_chars", "concat('text ', id) AS text")
    honest = manifest.verify_documents(docs).collect()
    assert len(honest) == 20 and all(r.verified and r.folded_root == r.root for r in honest)
    grow = manifest._grow

    def with_another_root(*args):
        *below, top = grow(*args)
        return [*below, top.withColumn("digest", F.unhex(F.lit("ab" * 32)))]

    monkeypatch.setattr(manifest, "_grow", with_another_root)
    found = manifest.verify_documents(docs).collect()
    assert {r.root for r in found} == {"ab" * 32} and {r.folded_root for r in found} == {honest[0].root}
    assert len(found) == 20 and not any(r.verified for r in found)
