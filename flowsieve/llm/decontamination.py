"""Benchmark passages in training documents, found by winnowing.

Words are hashed in runs of five. Of every six consecutive runs only the least
hash is kept as a fingerprint, for documents and benchmark items alike, so any
ten consecutive words that both hold have a fingerprint in common. Equal
fingerprints are joined and extended word by word; only common spans of ten
words or more count. An item with fewer words is looked up as a whole.

Almost no fingerprint of a training corpus occurs in a benchmark. A bitmap of
fixed size (8 MB) with the benchmark's fingerprints drops the others before the
join, whatever the size of either table.

Null, empty and wordless texts have no words and no hits. Rows of documents
that share a ``doc_id`` are judged together, rows without one are left out, and
so are benchmark items without an ``item_id``. An empty benchmark contaminates
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm import bitmaps
from flowsieve.llm import words as W
from flowsieve.llm.setup import prepare

SPAN_WORDS = 10
RUN_WORDS = 5
WINDOW_RUNS = SPAN_WORDS - RUN_WORDS + 1

_FINGERPRINT = "struct<at:long,size:long,hash:long,around:array<long>>"


def _fingerprints(words: W.Words, whole_sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word position (in the group), size and hash of the winnowed runs, and of all runs of ``whole_sizes`` words."""
    positions, sizes, hashes = [], [], []
    runs, borders = W.shingles(words, RUN_WORDS)
    own = np.diff(borders)
    if len(runs) >= WINDOW_RUNS:
        least = W.sliding(np.minimum, runs, WINDOW_RUNS)
        last = np.repeat(borders[1:], own)[:len(least)]
        least = np.where(np.arange(len(least)) + WINDOW_RUNS <= last, least, np.uint64(0))
        padded = np.concatenate((np.zeros(WINDOW_RUNS - 1, np.uint64), least, np.zeros(WINDOW_RUNS - 1, np.uint64)))
        chosen = np.flatnonzero((W.sliding(np.maximum, padded, WINDOW_RUNS) == runs)
                                & (np.repeat(own, own) >= WINDOW_RUNS))
        positions.append(chosen + np.repeat(words.first[:-1] - borders[:-1], own)[chosen])
        sizes.append(np.full(len(chosen), SPAN_WORDS))
        hashes.append(runs[chosen])
    for size in whole_sizes:
        runs, borders = W.shingles(words, size)
        own = np.diff(borders)
        chosen = np.flatnonzero(np.repeat(words.counts >= size, own))
        positions.append(chosen + np.repeat(words.first[:-1] - borders[:-1], own)[chosen])
        sizes.append(np.full(len(chosen), size))
        hashes.append(W.mix(runs[chosen] + np.uint64(size)))
    if not positions:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(positions), np.concatenate(sizes), np.concatenate(hashes)


def _around(words: W.Words, at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes of the five words before each run, nearest first, and of the five after it; 0 outside the text."""
    reach = SPAN_WORDS - RUN_WORDS
    steps = np.concatenate((-np.arange(1, reach + 1), np.arange(RUN_WORDS, RUN_WORDS + reach)))
    where = at[:, None] + steps
    inside = (where >= words.first[text][:, None]) & (where < words.first[text + 1][:, None])
    return np.where(inside, words.hash[np.where(inside, where, 0)] if len(words.hash) else 0, np.uint64(0))


def _fingerprinted(table: DataFrame, key: str, whole_sizes: list[int] | None, bitmap=None) -> DataFrame:
    """Words and fingerprints of each row; ``whole_sizes`` None looks up short texts as a whole."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = W.text_bytes(batch.column(1))
            for lo, hi in W.groups(borders):
                words = W.split_words(data, borders[lo:hi + 1], W.NOT_ALPHANUMERIC)
                at, size, hashes = _fingerprints(words, range(1, SPAN_WORDS) if whole_sizes is None else whole_sizes)
                text = np.searchsorted(words.first, at, side="right") - 1
                if whole_sizes is None:
                    wanted = (size == SPAN_WORDS) | (words.counts[text] == size)
                else:
                    wanted = bitmaps.contains(bitmap.value, hashes >> np.uint64(64 - bitmaps.SIZE))
                order = np.flatnonzero(wanted)
                order = order[np.argsort(text[order], kind="stable")]
                at, size, hashes, text = at[order], size[order], hashes[order], text[order]
                around = _around(words, at, text)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(at) + 1, dtype=np.int32) * around.shape[1]), pa.array(around.ravel().view(np.int64)))
                found = pa.StructArray.from_arrays(
                    [pa.array(at - words.first[text]), pa.array(size.astype(np.int64)), pa.array(hashes.view(np.int64)), lists],
                    names=["at", "size", "hash", "around"])
                spans = pa.array(np.searchsorted(text, np.arange(hi - lo + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(words.counts.astype(np.int64)),
                     pa.ListArray.from_arrays(spans, found)], names=[key, "n_words", "found"])

    kind = table.schema[key].dataType.simpleString()
    return (table.select(key, F.col("text").cast("string")).where(F.col(key).isNotNull())
            .mapInArrow(find, f"{key} {kind}, n_words long, found array<{_FINGERPRINT}>"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages of every document.

    Returns per doc_id: n_words, n_hit (words inside a common span), hits (the
    merged spans' parts as word positions [start, stop)) and items (ids of the
    benchmark items found, as ascending strings).
    """
    prepare(docs)
    marks = (_fingerprinted(benchmark, "item_id", None).select("item_id", F.explode("found").alias("f"))
             .select("item_id", "f.*").distinct().checkpoint())
    bitmap = bitmaps.bitmap_of(marks, F.shiftrightunsigned("hash", 64 - bitmaps.SIZE))
    # At most nine rows.
    sizes = [r["size"] for r in marks.where(f"size < {SPAN_WORDS}").select("size").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    read = _fingerprinted(docs, "doc_id", sizes, shared).checkpoint()

    reach = SPAN_WORDS - RUN_WORDS

    def common(side: int) -> str:
        """How many words next to the fingerprint agree, up to the first that differs."""
        own = [f"(d.around[{i}] != 0 AND d.around[{i}] = m.around[{i}])" for i in range(side, side + reach)]
        return "CASE " + " ".join(f"WHEN NOT {c} THEN {i}" for i, c in enumerate(own)) + f" ELSE {reach} END"

    found = (read.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*").alias("d")
             .join(marks.alias("m"), ["hash", "size"])
             .select("doc_id", "item_id", "size", "d.at", F.expr(common(0)).alias("before"), F.expr(common(reach)).alias("after"))
             .where(f"size < {SPAN_WORDS} OR before + {RUN_WORDS} + after >= {SPAN_WORDS}")
             .select("doc_id", "item_id",
                     F.expr(f"CASE WHEN size < {SPAN_WORDS} THEN at ELSE at - before END").alias("start"),
                     F.expr(f"CASE WHEN size < {SPAN_WORDS} THEN at + size ELSE at + {RUN_WORDS} + after END").alias("stop"))
             .distinct())
    per_doc = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("hits"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.expr("""aggregate(hits, struct(0L AS n, 0L AS stop), (a, h) -> struct(
        a.n + greatest(0L, h.stop - greatest(a.stop, h.start)) AS n, greatest(a.stop, h.stop) AS stop)).n""")
    rows = read.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    return (rows.join(per_doc.withColumn("n_hit", covered), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("hits", F.expr("CAST(array() AS array<struct<start:long,stop:long>>)")).alias("hits"),
                    F.coalesce("items", F.expr("CAST(array() AS array<string>)")).alias("items")))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no span with the benchmark; rows without a ``doc_id`` stay."""
    found = benchmark_hits(docs, benchmark).where("n_hit > 0").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
