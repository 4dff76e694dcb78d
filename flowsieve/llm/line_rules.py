"""Quality rules on repeated text: within a document, and across the documents of a host.

Menus, cookie notices and similar lines stand in many documents of one host.
Lines are normalised (case and white space), hashed, and counted per host by
the number of documents that hold them. Lines above the limit are removed, and
documents that lose most of their words are rejected, as are documents that are
too short or mostly repeat themselves. The limit grows with the square root of a
host's documents: ten times the corpus doesn't strip ordinary lines, and menus of
a large host are found although they stand in a small part of it.

Null and empty texts have no words and are rejected as too short. Rows without
a host are treated as one host's. Documents with equal lines count once, so a
document that was delivered often keeps its lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm import words as W
from flowsieve.llm.setup import prepare

#: A document needs this many words, and at most this percentage of them in repeated five-word windows.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: A line is removed if more documents of the host hold it than this, and than half the square root of the host's documents.
LINE_DOCUMENTS = 10
#: A document is depleted if removed lines held more than this share of its words.
MOST_REMOVED = 0.5

WINDOW_WORDS = 5
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_NEWLINE = np.arange(256) == 0x0A
_FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether the same text has it earlier, and whether it has it elsewhere at all."""
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    earlier, shared = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    earlier[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return earlier, shared


def _measure(data: np.ndarray, borders: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, pa.Array]:
    """The figures of each text, borders of its lines, and those lines (ordinal, hash, words)."""
    n = len(borders) - 1
    words = W.split_words(data, borders, W.WHITE_SPACE, fold_case=False)
    text = words.text_of_word

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[words.origin])

    depth = np.zeros(len(words.data) + 1, np.int8)
    depth[words.start] += 1
    depth[words.end[~np.isin(words.end, words.start)]] -= 1
    depth[np.intersect1d(words.end, words.start)] = 0
    characters = per_text((np.cumsum(depth[:-1]) > 0) & (words.data & 0xC0 != 0x80))

    runs, run_borders = W.shingles(words, WINDOW_WORDS)
    per_run = np.diff(run_borders)
    run_text = np.repeat(np.arange(n), per_run)
    _, shared = _repeats(runs, run_text)
    at = (np.arange(len(runs)) + np.repeat(words.first[:-1] - run_borders[:-1], per_run))[shared]
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, np.minimum(at + WINDOW_WORDS, len(text)), -1)
    repeated = np.bincount(text[np.cumsum(edge)[:-1] > 0], minlength=n)

    lines = W.split_words(data, borders, _NEWLINE, fold_case=False)
    first = np.searchsorted(words.start, lines.start)
    held = np.searchsorted(words.start, lines.end) - first
    with_word = held > 0
    line_text = lines.text_of_word[with_word]
    earlier, _ = _repeats(lines.hash[with_word], line_text)
    first, held = first[with_word], held[with_word]
    breaks = np.concatenate(([0], np.cumsum(words.data == 0x0A)))
    ordinal = breaks[lines.start[with_word]] - breaks[words.origin[line_text]]
    # The normalised line is its case-folded words with their places in the line.
    folded = W.split_words(data, borders, W.WHITE_SPACE).hash
    place = np.arange(len(folded)) - np.repeat(first, held)
    spread = W.mix(folded + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    hashes = np.add.reduceat(spread, first) if len(first) else np.zeros(0, np.uint64)
    found = pa.StructArray.from_arrays(
        [pa.array(ordinal.astype(np.int64)), pa.array(hashes.view(np.int64)), pa.array(held.astype(np.int64))],
        names=["ordinal", "hash", "words"])
    figures = [words.counts, characters, per_text(_SYMBOL[words.data]), np.bincount(line_text[earlier], minlength=n), repeated]
    return figures, np.searchsorted(line_text, np.arange(n + 1)), found


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, borders = W.text_bytes(batch.column(2))
        for lo, hi in W.groups(borders):
            figures, spans, lines = _measure(data, borders[lo:hi + 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo)]
                + [pa.array(x.astype(np.int64)) for x in figures]
                + [pa.ListArray.from_arrays(pa.array(spans.astype(np.int32)), lines)],
                names=["doc_id", "host", *_FIGURES, "lines"])


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Figures and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too short or too repetitive by itself),
    removed_words, removed_lines (0-based numbers of the lines that too many
    documents of the host hold) and kept.
    """
    prepare(docs)
    read = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                        F.col("text").cast("string"))
            .mapInArrow(_read, "doc_id long, host string, " + ", ".join(f"{f} long" for f in _FIGURES)
                        + ", lines array<struct<ordinal:long,hash:long,words:long>>")
            .withColumns({"row": F.monotonically_increasing_id(), "content": F.xxhash64("lines")}).checkpoint())
    lines = read.select("row", "host", "content", F.explode("lines").alias("l")).select("row", "host", "content", "l.*")
    hosts = read.select("host", "content").distinct().groupBy("host").agg((F.sqrt(F.count("*")) / 2).alias("limit"))
    frequent = (lines.select("host", "hash", "content").distinct().groupBy("host", "hash").agg(F.count("*").alias("documents"))
                .where(f"documents > {LINE_DOCUMENTS}").join(hosts, "host").where("documents > limit").select("host", "hash"))
    removed = (lines.join(frequent, ["host", "hash"], "left_semi").groupBy("row")
               .agg(F.sum("words").alias("removed_words"), F.array_sort(F.collect_set("ordinal")).alias("removed_lines")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (read.drop("lines", "content").join(removed, "row", "left")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
            .withColumn("removed_lines", F.coalesce("removed_lines", F.expr("CAST(array() AS array<long>)")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") <= MOST_REMOVED * F.col("n_words")))
            .select("doc_id", *_FIGURES, "base_failed", "removed_words", "removed_lines", "kept"))


def clean_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The kept documents without their removed lines; ``doc_id`` must be unique."""
    verdicts = judge_documents(docs, host).where("kept").select("doc_id", "removed_lines")
    text = F.expr("array_join(filter(split(text, '\n'), (l, i) -> NOT array_contains(removed_lines, CAST(i AS long))), '\n')")
    return docs.join(verdicts, "doc_id").withColumn("text", text).select(docs.columns)
