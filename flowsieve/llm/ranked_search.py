"""Ranked lexical search: the documents that match each item's terms best.

Terms are weighted by rarity and damped by how often a document repeats them and
by how long it is (the BM25 family), in whole numbers, so scores don't depend on
the order of additions.

Documents are first reduced to vectors of the terms that any item asks for. Each
task arranges its vectors as a trie: their terms stand from frequent to rare, so
similar documents share a path and lie side by side. For a subtree, the greatest
frequency of every term and the least length factor give a score that no document
in it exceeds. Each item goes down depth first, only into subtrees that can beat
its tenth best document so far. Items search together: a subtree is left as soon
as none of them needs it.

Items are taken in blocks of bounded size, each against all documents; rows that
share an ``item_id`` are one item. Null texts and texts without terms match
nothing, as do items without terms or without an ``item_id``. A ``doc_id`` stands
once in an item's list, with its best row; rows without one aren't found but
count for the statistics. Empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm import words as W
from flowsieve.llm.setup import prepare

#: Items are searched in blocks of at most so many items and words; a longer item is a block of its own.
BLOCK_ITEMS, BLOCK_WORDS = 256, 20_000
#: A trie holds about so many documents or terms of documents.
TRIE_DOCUMENTS, TRIE_TERMS = 8192, 2_000_000
#: Subtrees of so many documents, or so deep, are scored document by document.
LEAF_DOCUMENTS, DEPTH = 64, 12
_WHOLE = 1 << 53  # whole numbers below are exact as floating point


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Blocks of items: their ids, the hashes of their distinct terms, and how often each item has each term."""
    ids, hashes, size = [], [], 0

    def block():
        terms, at = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.zeros((len(terms), len(ids)))
        np.add.at(counts, (at, np.repeat(np.arange(len(ids)), [len(h) for h in hashes])), 1)
        return ids, terms, counts

    texts = (items.select("item_id", F.col("text").cast("string")).where("item_id IS NOT NULL").groupBy("item_id")
             .agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text")))
    for row in texts.toLocalIterator():
        words = W.split_words(*W.text_bytes(pa.array([row["text"]], pa.string())), W.NOT_ALPHANUMERIC).hash
        if len(words) and ids and (len(ids) == BLOCK_ITEMS or size + len(words) > BLOCK_WORDS):
            yield block()
            ids, hashes, size = [], [], 0
        if len(words):
            ids.append(row["item_id"])
            hashes.append(words)
            size += len(words)
    if ids:
        yield block()


def _term_vectors(terms: np.ndarray):
    """Number of terms of each document, and which of ``terms`` it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = W.text_bytes(batch.column(1))
            for lo, hi in W.groups(borders):
                words = W.split_words(data, borders[lo:hi + 1], W.NOT_ALPHANUMERIC)
                at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
                known = terms[at] == words.hash
                keys, counts = np.unique(words.text_of_word[known] * len(terms) + at[known], return_counts=True)
                ends = np.searchsorted(keys, np.arange(hi - lo + 1) * len(terms)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(words.counts.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array((keys % len(terms)).astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int32)))],
                    names=["doc_id", "n", "terms", "counts"])
    return run


class _Search:
    """Best documents of each item of a block among those seen so far."""

    def __init__(self, asked: np.ndarray, weights: np.ndarray, top: int):
        self.asked, self.weights, self.top = asked, weights, top
        self.least = np.ones(asked.shape[1])
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in range(asked.shape[1])]

    def add(self, ids: np.ndarray, factors: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Search documents; terms have numbers from frequent to rare, ascending within a document."""
        sizes = np.diff(ends)
        path = np.full((len(ids), DEPTH), -1, np.int32)
        for depth in range(DEPTH):
            has = sizes > depth
            path[has, depth] = terms[ends[:-1][has] + depth]
        order = np.lexsort(path.T[::-1])
        entries = np.repeat(ends[:-1][order] - np.concatenate(([0], np.cumsum(sizes[order])[:-1])), sizes[order])
        entries += np.arange(len(terms))
        self.ids, self.factors, self.path = ids[order], factors[order], path[order]
        self.ends = np.concatenate(([0], np.cumsum(sizes[order])))
        self.terms, self.counts = terms[entries], counts[entries].astype(np.int64)
        self._visit(0, len(ids), 0, np.arange(self.asked.shape[1]))

    def _gain(self, terms, counts, factors):
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * factors))

    def _visit(self, lo: int, hi: int, depth: int, items: np.ndarray) -> None:
        """Search the subtree of documents ``lo`` to ``hi``, which share their first ``depth`` terms."""
        inner = slice(self.ends[lo], self.ends[hi])
        most = np.zeros(len(self.weights), np.int64)
        np.maximum.at(most, self.terms[inner], self.counts[inner])
        terms = np.flatnonzero(most)
        asked = self.asked[np.ix_(terms, items)]
        bound = self._gain(terms, most[terms], self.factors[lo:hi].min()).astype(asked.dtype) @ asked
        open_items = bound >= self.least[items]
        if not open_items.any():
            return
        items, asked = items[open_items], asked[:, open_items]
        if hi - lo <= LEAF_DOCUMENTS:
            self._score(lo, hi, terms, asked, items)
            return
        if depth == DEPTH:
            borders = np.arange(lo, hi, LEAF_DOCUMENTS)
        else:  # small neighbours are one subtree
            borders = [lo]
            for start in lo + 1 + np.flatnonzero(np.diff(self.path[lo:hi, depth])):
                if start - borders[-1] >= LEAF_DOCUMENTS // 2:
                    borders.append(start)
        for start, stop in zip(borders, [*borders[1:], hi]):
            self._visit(int(start), int(stop), min(depth + 1, DEPTH), items)

    def _score(self, lo: int, hi: int, terms: np.ndarray, asked: np.ndarray, items: np.ndarray) -> None:
        inner = slice(self.ends[lo], self.ends[hi])
        row = np.repeat(np.arange(hi - lo), np.diff(self.ends[lo:hi + 1]))
        gains = np.zeros((hi - lo, len(terms)), asked.dtype)
        gains[row, np.searchsorted(terms, self.terms[inner])] = self._gain(
            self.terms[inner], self.counts[inner], self.factors[lo:hi][row])
        scores = gains @ asked
        for column in np.flatnonzero((scores >= self.least[items]).any(axis=0)):
            item = items[column]
            found = np.flatnonzero(scores[:, column] >= self.least[item])
            score = np.concatenate((self.best[item][0], scores[found, column]))
            ids = np.concatenate((self.best[item][1], self.ids[lo:hi][found]))
            order = np.lexsort((ids, -score))
            first = np.sort(np.unique(ids[order], return_index=True)[1])[:self.top]
            self.best[item] = score[order][first], ids[order][first]
            if len(first) == self.top:
                self.least[item] = self.best[item][0][-1]


def _best_in_task(ids: list, asked: np.ndarray, weights: np.ndarray, order: np.ndarray, documents: int, length: int, top: int):
    """The best documents of each item among a task's vectors; ``order`` numbers the terms from frequent to rare."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, held = _Search(asked, weights, top), []

        def flush() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            terms, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
            ends = terms.offsets.to_numpy().astype(np.int64)
            numbers = order[terms.values.to_numpy()[ends[0]:ends[-1]]]
            amounts = counts.values.to_numpy()[counts.offsets[0].as_py():counts.offsets[-1].as_py()]
            ends -= ends[0]
            sort = np.argsort(np.repeat(np.arange(len(table)), np.diff(ends)) * len(order) + numbers)
            factors = 25 + 75 * table["n"].to_numpy() * documents // length
            search.add(table["doc_id"].to_numpy(), factors, ends, numbers[sort], amounts[sort])

        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= TRIE_DOCUMENTS or sum(len(b.column(2).values) for b in held) >= TRIE_TERMS:
                flush()
        if held:
            flush()
        for item, (scores, found) in zip(ids, search.best):
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(found)), pa.array(found), pa.array(scores.astype(np.int64))],
                                                 names=["item_id", "doc_id", "score"])
    return run


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id (a whole number) and text, ``items`` has item_id and text.
    """
    prepare(docs)
    spark = docs.sparkSession
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item_type}, doc_id long, score long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], schema)
    for ids, terms, counts in _item_blocks(items):
        vectors = texts.mapInArrow(_term_vectors(terms), "doc_id long, n long, terms array<int>, counts array<int>").checkpoint()
        documents, length = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            continue
        holders = np.zeros(len(terms), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row a term of the block
            holders[row["term"]] = row["count"]
        order = np.argsort(-holders, kind="stable")
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders[order]], np.int64)
        if counts.sum(axis=0).max() * float(weights.max()) * 1e6 >= _WHOLE:
            counts = counts.astype(np.int64)
        search = _best_in_task(ids, counts[order], weights, np.argsort(order), documents, length, top)
        found = found.union(vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, schema))
    best = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id")))
    return best.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)
