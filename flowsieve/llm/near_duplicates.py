"""Near-duplicate documents by min-max hashing of their word shingles.

A document is the set of its distinct five-word shingles. For every permutation
both the least and the greatest hash of the set are kept, so each hash function
gives two values of the signature. Documents that agree on all values of a band
are candidates, and a link is confirmed on the full sets.

The steps keep large groups apart from the number of pairs:

1. Documents with equal sets form a class; only its least ``doc_id`` goes on.
2. Of the members of band buckets, those with too many shingles that no other
   member has are done: a linked document shares most of its shingles.
3. Documents connected by the buckets of the others form groups, in which full
   sets are compared: all with the one that shares most, and only those that
   this doesn't link with all others, block by block. So pairs are never written
   out, and copies of one original meet in a star.
4. Links give connected components, and each keeps its least ``doc_id``.

With the default bands a pair at the threshold is missed with a probability of
about 3e-6 (similarity 0.8) or 1e-8 (0.85).

Null, empty and wordless texts have an empty set and no links. A text of fewer
than five words has its word sequence as its only shingle. Repeated rows of one
``doc_id`` are equal documents and give one row. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm import words as W
from flowsieve.llm.bitmaps import texts_of
from flowsieve.llm.components import components
from flowsieve.llm.setup import prepare
from flowsieve.llm.similarity_join import link_groups

SHINGLE_WORDS = 5
BANDS = 32
BAND_VALUES = 5
_HASHES = BANDS * BAND_VALUES // 2
_FACTORS = (np.random.default_rng(20240229).integers(1 << 16, 1 << 32, _HASHES, dtype=np.uint64)
            .astype(np.uint32) | np.uint32(1))


def _signatures(hashes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Min-max signatures (texts x values) of non-empty sets."""
    out = np.empty((len(borders) - 1, 2 * _HASHES), np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    for i, factor in enumerate(_FACTORS):
        permuted = low * factor
        permuted ^= permuted >> np.uint32(15)
        out[:, 2 * i] = np.minimum.reduceat(permuted, borders[:-1])
        out[:, 2 * i + 1] = np.maximum.reduceat(permuted, borders[:-1])
    return out


def _each_group(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        data, borders = W.text_bytes(batch.column(1))
        for lo, hi in W.groups(borders):
            words = W.split_words(data, borders[lo:hi + 1], W.WHITE_SPACE)
            yield batch.column(0).slice(lo, hi - lo), *W.distinct_shingles(words, SHINGLE_WORDS)


def _lists(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(values.view(np.int64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, set size, two hashes of the whole set and band keys of each document."""
    for ids, hashes, borders in _each_group(batches):
        sizes = np.diff(borders)
        full = np.flatnonzero(sizes)
        digest = np.zeros((2, len(sizes)), np.uint64)
        keys = np.zeros((len(full), BANDS), np.uint64)
        if len(full):
            starts = borders[:-1][full]
            digest[0, full] = np.add.reduceat(hashes, starts)
            digest[1, full] = np.add.reduceat(W.mix(hashes + np.uint64(1)), starts)
            values = _signatures(hashes, np.append(starts, borders[-1]))
            banded = values.reshape(len(full), BANDS, BAND_VALUES).astype(np.uint64)
            keys += np.arange(1, BANDS + 1, dtype=np.uint64)
            for j in range(BAND_VALUES):
                keys = W.mix(keys * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, j])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes.astype(np.int64)), pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
             _lists(keys.ravel(), np.concatenate(([0], np.cumsum(np.where(sizes > 0, BANDS, 0)))))],
            names=["doc_id", "n_shingles", "digest", "digest2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, hashes, borders in _each_group(batches):
        yield pa.RecordBatch.from_arrays([ids, _lists(hashes, borders)], names=["doc_id", "shingles"])


def _without_loners(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Members, without those that share too few of their shingles with other documents for a link."""
    sets = (texts_of(texts, members.select("doc_id"))
            .mapInArrow(_sets, "doc_id long, shingles array<long>"))
    own = (sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
           .groupBy("doc_id").agg(F.count("*").alias("own")))
    return (members.join(own, "doc_id", "left")
            .where(100 * (F.col("n_shingles") - F.coalesce("own", F.lit(0))) >= percent * F.col("n_shingles")).drop("own"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Component of every document under the links of at least ``percent`` per cent similarity.

    Returns doc_id, n_shingles, component_id (the least doc_id of the
    component), kept (whether the document is that one).
    """
    prepare(docs)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    signed = (texts.mapInArrow(_sign, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>").checkpoint())
    same = ["n_shingles", "digest", "digest2"]
    classes = signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("class_id"))
    heads = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    members = heads.select("doc_id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(crowded.select("bucket"), "bucket").checkpoint()
    rest = _without_loners(heads.select("doc_id", "n_shingles").join(members.select("doc_id").distinct(), "doc_id", "left_semi"), texts, percent)
    members = members.join(rest.select("doc_id"), "doc_id", "left_semi").checkpoint()
    ends = members.groupBy("bucket").agg(F.min("doc_id").alias("least_id"))
    groups = components(members.join(ends, "bucket").select("doc_id", "least_id")).select(F.col("node").alias("doc_id"), F.col("component").alias("group_id"))
    sets = texts_of(texts, groups.select("doc_id")).mapInArrow(_sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])
    matrix = (groups.join(sets, "doc_id")
              .select("group_id", "doc_id", F.size("shingles").cast("long").alias("n_shingles"), F.col("shingles").alias("columns")))
    links = link_groups(matrix.checkpoint(), percent)

    found = components(links).select(F.col("node").alias("class_id"), "component")
    classes = classes.join(found, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    return (signed.select("doc_id", *same).dropDuplicates(["doc_id"]).join(classes, same, "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without those that have a kept near duplicate.

    Of rows that repeat a ``doc_id`` one stays; rows without a ``doc_id`` all do."""
    dropped = near_duplicate_groups(docs, percent).where("not kept").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
