"""Language-model scores by context-tree weighting, beside a word-frequency score.

The model predicts each byte of a text (A-Z lower-cased), and then its end, bit
by bit from the ``DEPTH`` bytes before it. For each context, that is each string
of preceding bytes, and each bit position, the Krichevsky-Trofimov estimate of the
training counts predicts the next bit. Context-tree weighting mixes the estimates
of all depths, by how well each would have coded the training texts. A context
that training texts lack predicts like its longest suffix that they have. The
first ``ALWAYS`` bytes always extend a context; shorter ones serve where the
training texts lack those.

Every context of every training text is counted, so the model grows with the
corpus, and no machine holds it whole. Documents are dealt to chunks of bounded
size. A chunk names each (context, next byte) pair in it once, with its training
count. The counts are summed by pair; contexts with the same ``ALWAYS`` nearest
bytes meet in one task, which weighs their part of the tree. The probabilities go
back to the chunks that named the pairs, by a join in which a pair stands once for
each chunk, however common it is.

The word-frequency score needs the count of every word. Words of a bounded sample
are counted per partition, which covers all common ones. The others are
rare, so their occurrences are shuffled by word without hot keys.

Null and empty texts hold only the end. Repeated rows are scored and counted as
often as they stand there (equal rows share a chunk); rows without a ``doc_id``
are left out. Without training texts all counts are zero.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm import words as W
from flowsieve.llm.setup import prepare, short_lived_shuffles
from flowsieve.session import scratch_path

DEPTH = 6
ALWAYS = 2
#: Bytes of text in a chunk, about, and (context, byte) pairs weighed together.
CHUNK_BYTES = 32_000_000
PART_PAIRS = 1_000_000
#: The sample of common words: texts, bytes, and characters of one text (from a place that depends on the document).
SAMPLE_DOCUMENTS = 2048
SAMPLE_BYTES = 4_000_000
EXCERPT = 100_000

_SPAN = 1 << 19  # bytes handled at once
_TEXTS = 256  # texts handled at once
_END = 0xFF  # never a byte of UTF-8
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _groups(borders: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of bounded number and, but for long texts, size."""
    for lo, hi in W.groups(borders):
        for at in range(lo, hi, _TEXTS):
            yield at, min(at + _TEXTS, hi)


def pairs(data: np.ndarray, borders: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(context, next byte) pairs of the texts and their ends, and the text of each.

    A pair is one number: the nearest preceding byte is the highest, the next byte the lowest."""
    sizes = np.diff(borders)
    padded = np.full(borders[-1] - borders[0] + DEPTH * (len(sizes) + 1), _END, np.uint8)
    text = np.repeat(np.arange(len(sizes)), sizes)
    padded[np.arange(len(text)) + DEPTH * (text + 1)] = _LOWER[data[borders[0]:borders[-1]]]
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    for lo in range(0, len(text), _SPAN):
        own = text[lo:lo + _SPAN]
        at = np.arange(lo, lo + len(own)) + (DEPTH - 1) * own
        window = padded[at[0]:at[-1] + DEPTH + 1].astype(np.int64)
        n = len(window) - DEPTH
        pair = window[DEPTH:].copy()
        for back in range(1, DEPTH + 1):
            pair |= window[DEPTH - back:DEPTH - back + n] << 8 * (DEPTH + 1 - back)
        yield pair[at - at[0]], own


def _summed(found: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in ascending order with the sums of their counts."""
    pair, n = np.concatenate(found), np.concatenate(times)
    order = np.argsort(pair, kind="stable")
    pair = pair[order]
    first = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
    return pair[first], np.add.reduceat(n[order], first)


def count_pairs(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a chunk's texts, and how often each occurs in training texts."""
    found, times, held = [], [], 0
    for batch in texts.select(["text", "training"]).to_batches():
        data, borders = W.text_bytes(batch.column(0))
        training = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for lo, hi in _groups(borders):
            for pair, own in pairs(data, borders[lo:hi + 1]):
                marked, n = np.unique(pair << 1 | training[lo + own], return_counts=True)
                found.append(marked >> 1)
                times.append(n * (marked & 1))
                held += len(marked)
            if held > 4 * _SPAN:
                merged = _summed(found, times)
                found, times, held = [merged[0]], [merged[1]], 0
    return _summed(found, times)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers (Stirling's series from x + 8 on)."""
    shifted = x + 8.0
    lower = x * (x + 1) * (x + 2) * (x + 3)
    upper = (x + 4) * (x + 5) * (x + 6) * (x + 7)
    series = 1 / (12 * shifted) - 1 / (360 * shifted ** 3) + 1 / (1260 * shifted ** 5)
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series - np.log(lower) - np.log(upper)


def _bits(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones at the 255 inner nodes (from index 1) of the binary tree over the next byte."""
    zeros, ones, level = np.zeros(counts.shape), np.zeros(counts.shape), counts
    while level.shape[1] > 1:
        pairs = level.reshape(len(counts), level.shape[1] // 2, 2)
        width = pairs.shape[1]
        zeros[:, width:2 * width], ones[:, width:2 * width] = pairs[:, :, 0], pairs[:, :, 1]
        level = pairs.sum(axis=2)
    return zeros, ones


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def short_contexts(counts: np.ndarray) -> np.ndarray:
    """Probability of a one at each inner node of the next byte's tree after each byte, from their counts."""
    result = np.full(counts.shape, 0.5)
    for level in (counts.sum(axis=0, keepdims=True), counts):
        zeros, ones = _bits(level.astype(np.float64))
        result = np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), result)
    return result


def weigh(pair: np.ndarray, n: np.ndarray, short: np.ndarray) -> np.ndarray:
    """log10 probability of the next byte in its context, for each distinct pair.

    All pairs of training texts whose contexts share their nearest ``ALWAYS`` bytes
    must be there; ``n`` is 0 for pairs that only other texts have."""
    context, byte = pair >> 8, pair & 255
    result = np.zeros(len(pair))
    for bit in range(8):
        spot = byte >> (8 - bit) << 8 * DEPTH | context  # a tree of contexts for each beginning of the next byte
        order = np.argsort(spot)
        spot, is_one = spot[order], byte[order] >> (7 - bit) & 1
        zeros, ones, below = n[order] * (1.0 - is_one), n[order] * 1.0 * is_one, np.zeros(len(pair))
        levels = []
        for depth in range(DEPTH, ALWAYS - 1, -1):
            fresh = np.concatenate(([True], spot[1:] != spot[:-1]))
            first = np.flatnonzero(fresh)
            zeros, ones, below = (np.add.reduceat(x, first) for x in (zeros, ones, below))
            coded = mixed = _estimate(zeros, ones)
            if depth < DEPTH:
                mixed = np.logaddexp(coded, below) - np.log(2)
            stop = np.exp(coded - np.log(2) - mixed) if depth < DEPTH else np.ones(len(first))
            levels.append((np.cumsum(fresh) - 1, zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), stop))
            nearest, below = spot[first], mixed
            spot = nearest >> 8
        sure, left = np.zeros(len(nearest)), np.ones(len(nearest))
        last = short[nearest >> 8 * (ALWAYS - 1) & 255, 1 << bit | nearest >> 8 * ALWAYS]
        for members, seen, one, stop in reversed(levels):
            sure = np.where(seen, sure + left * stop * one, sure)
            left = np.where(seen, left * (1 - stop), left)
            last = np.where(seen, one, last)
            sure, left, last = sure[members], left[members], last[members]
        one = np.clip(sure + left * last, 1e-12, 1 - 1e-12)
        result[order] += np.log10(np.where(is_one == 1, one, 1 - one))
    return result


def _common_words(training: DataFrame) -> np.ndarray:
    """Hashes of the words of a sample."""
    draw = F.xxhash64("doc_id")
    chosen = (training.groupBy(F.pmod(draw, F.lit(SAMPLE_DOCUMENTS)))
              .agg(F.min_by("doc_id", F.struct(draw, "doc_id")).alias("doc_id")))
    # Bounded: so many documents, and no more bytes than the sample may have.
    picked, size = [], 0
    begin = F.pmod(draw, F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    excerpts = training.join(chosen, "doc_id", "left_semi").select("doc_id", F.substr("text", begin, F.lit(EXCERPT)).alias("text"))
    for row in excerpts.orderBy(draw, "doc_id").select("text").toLocalIterator():
        size += len(row["text"].encode())
        if size > SAMPLE_BYTES:
            break
        picked.append(row["text"])
    data, borders = W.text_bytes(pa.array(picked, pa.string()))
    return np.unique(W.split_words(data, borders, W.WHITE_SPACE).hash)


def _places(sorted_hashes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in the sorted ones, and whether it is there."""
    if not len(sorted_hashes):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return at, sorted_hashes[at] == hashes


def pair_scores(texts: DataFrame) -> DataFrame:
    """(chunk, pair, score): log10 probabilities of the pairs in each chunk of ``texts`` (chunk, text, training)."""
    spark = texts.sparkSession

    def gather(chunk: tuple, rows: pa.Table) -> pa.Table:
        pair, n = count_pairs(rows)
        return pa.table({"chunk": pa.repeat(chunk[0], len(pair)), "pair": pair, "n": n})

    # One row for each pair and 64 chunks: its count there, and a bit for each chunk that has it.
    path = scratch_path(spark, f"contexts-{uuid.uuid4().hex}")
    with short_lived_shuffles(spark):
        (texts.groupBy("chunk").applyInArrow(gather, "chunk long, pair long, n long")
         .groupBy("pair", F.expr("chunk div 64").alias("block"))
         .agg(F.sum("n").alias("n"), F.expr("bit_or(shiftleft(1L, cast(chunk % 64 AS int)))").alias("chunks")).write.parquet(path))
    named = spark.read.parquet(path)
    # At most 256 x 256 rows.
    after_one = (named.where("n > 0").groupBy(F.shiftright("pair", 8 * DEPTH).alias("before"), F.expr("pair & 255").alias("next"))
                 .agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((256, 256))
    counts[after_one["before"].to_numpy(), after_one["next"].to_numpy()] = after_one["n"].to_numpy()
    short = spark.sparkContext.broadcast(short_contexts(counts))

    def weighed(rows: pa.Table) -> pa.Table:
        pair = rows["pair"].to_numpy()
        return pa.table({"pair": pair, "score": weigh(pair, rows["n"].to_numpy(), short.value).astype(np.float32)})

    parts = 1 + named.count() // PART_PAIRS
    nearest = F.shiftright("pair", 8 * (DEPTH + 1 - ALWAYS))
    model = (named.groupBy("pair").agg(F.sum("n").alias("n")).groupBy(F.pmod(F.xxhash64(nearest), F.lit(parts)))
             .applyInArrow(weighed, "pair long, score float"))
    of_pair = F.expr("explode(filter(sequence(0, 63), i -> shiftright(chunks, i) % 2 != 0))")
    return (named.select("pair", "block", "chunks").join(model, "pair").select("block", of_pair.alias("i"), "pair", "score")
            .select(F.expr("64 * block + i").alias("chunk"), "pair", "score"))


def score_documents(docs: DataFrame, training: str) -> DataFrame:
    """Score every document with models learned from those for which the SQL condition ``training`` holds.

    Returns doc_id, n_tokens (words and the end), n_known (those that training
    texts hold), train_tokens, base_score (log10, word frequencies with
    add-one smoothing), score (log10 probability by the context tree) and
    bits_per_byte (the tree's code length over the bytes of the text and its end).
    """
    spark = docs.sparkSession
    prepare(docs)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.expr(training), F.lit(False)).alias("training")).where("doc_id IS NOT NULL")
    common = _common_words(texts.where("training"))
    shared = spark.sparkContext.broadcast(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of this partition: common words, then words in all, then texts."""
        common = shared.value
        seen = np.zeros(len(common) + 2, np.int64)
        for batch in batches:
            data, borders = W.text_bytes(batch.column(0))
            for lo, hi in W.groups(borders):
                words = W.split_words(data, borders[lo:hi + 1], W.WHITE_SPACE)
                at, known = _places(common, words.hash)
                seen[:-2] += np.bincount(at[known], minlength=len(common))
                seen[-2:] += len(words.hash), hi - lo
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["key", "n"])

    # As many rows as the sample's vocabulary has entries, at most.
    summed = (texts.where("training").select("text").mapInArrow(count, "key long, n long")
              .groupBy("key").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(common) + 2, np.int64)
    counts[summed["key"].to_numpy()] = summed["n"].to_numpy()
    of_common, trained, ends = counts[:-2], int(counts[-2]), int(counts[-1])
    model = spark.sparkContext.broadcast(of_common)

    def score(texts: pa.Table, known_pairs: pa.Table) -> pa.Table:
        common, of_common = shared.value, model.value
        weights = np.log10(of_common + 1.0)
        of_chunk = known_pairs["pair"].to_numpy()
        order = np.argsort(of_chunk)
        of_chunk, logs = of_chunk[order].view(np.uint64), known_pairs["score"].to_numpy()[order]
        del known_pairs, order
        done = []
        for batch in texts.select(["doc_id", "text"]).to_batches():
            data, borders = W.text_bytes(batch.column(1))
            for lo, hi in _groups(borders):
                total = np.zeros(hi - lo)
                for pair, own in pairs(data, borders[lo:hi + 1]):
                    marked = np.sort(pair.view(np.uint64) << 8 | own.view(np.uint64))  # in order, so that the search stays in the cache
                    total += np.bincount((marked & 255).view(np.int64), logs[np.searchsorted(of_chunk, marked >> 8)], hi - lo)
                words = W.split_words(data, borders[lo:hi + 1], W.WHITE_SPACE)
                at, known = _places(common, words.hash)
                text = words.text_of_word[known]
                done.append(pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(words.counts.astype(np.int64)),
                     pa.array(np.bincount(text, of_common[at[known]] > 0, hi - lo).astype(np.int64)),
                     pa.array(np.bincount(text, weights[at[known]], hi - lo).astype(np.float64)),
                     pa.array(total), pa.array(np.diff(borders[lo:hi + 1]) + 1)],
                    names=["doc_id", "n_words", "n_common", "common", "score", "n_bytes"]))
        return pa.Table.from_batches(done)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words outside the sample: one row for each document and word."""
        common = shared.value
        for batch in batches:
            data, borders = W.text_bytes(batch.column(1))
            for lo, hi in W.groups(borders):
                words = W.split_words(data, borders[lo:hi + 1], W.WHITE_SPACE)
                other = ~_places(common, words.hash)[1]
                text, hashes = words.text_of_word[other], words.hash[other]
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])))[:len(text)])
                n = np.diff(np.append(first, len(text)))
                rows = pa.array(text[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo).take(rows), pa.array(hashes[first].view(np.int64)), pa.array(n.astype(np.int32)),
                     batch.column(2).slice(lo, hi - lo).take(rows)], names=["doc_id", "word", "n", "training"])

    met = texts.mapInArrow(rare, "doc_id long, word long, n int, training boolean")
    by_word = F.expr("sum(IF(training, n, 0)) OVER (PARTITION BY word)")
    vocabulary = F.expr("IF(row_number() OVER (PARTITION BY word ORDER BY training DESC) = 1 AND training, 1, 0)")
    with short_lived_shuffles(spark):
        rare_sums = (met.select("doc_id", "n", by_word.alias("c"), vocabulary.alias("new")).groupBy("doc_id")
                     .agg(F.sum(F.expr("IF(c > 0, n, 0)")).alias("n_rare"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rare"),
                          F.sum("new").alias("new")).checkpoint())
    repeated = texts.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    distinct = int((of_common > 0).sum()) + (ends > 0) + (rare_sums.agg(F.sum("new")).first()[0] or 0)
    tokens = trained + ends
    per_token = float(np.log10(tokens + distinct + 1.0))
    end = float(np.log10(ends + 1.0))
    per_row = rare_sums.join(repeated, "doc_id", "left").select(  # rows that repeat a document have added up
        "doc_id", F.expr("n_rare div coalesce(rows, 1)").alias("n_rare"), (F.col("rare") / F.coalesce("rows", F.lit(1))).alias("rare"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunked = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // CHUNK_BYTES)))
    scored = (chunked.select("chunk", "doc_id", "text").groupBy("chunk").cogroup(pair_scores(chunked).groupBy("chunk"))
              .applyInArrow(score, "doc_id long, n_words long, n_common long, common double, score double, n_bytes long"))
    return (scored
            .join(per_row, "doc_id", "left").na.fill(0, ["n_rare", "rare"])
            .select("doc_id", (F.col("n_words") + 1).alias("n_tokens"),
                    (F.col("n_common") + F.col("n_rare") + int(ends > 0)).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("common") + F.col("rare") + end - (F.col("n_words") + 1) * per_token).alias("base_score"),
                    "score", (-F.col("score") / F.lit(float(np.log10(2))) / F.col("n_bytes")).alias("bits_per_byte")))
