"""Exact similarity join: documents whose sets of word shingles are similar (Jaccard).

Documents and shingles form a sparse incidence matrix; its product with itself
holds the number of shingles that any two documents share. Only entries that can
reach the similarity are worked out. As linked documents share most of their
shingles, the join takes these steps, none of which loses a link:

1. Documents with equal sets are one row of the matrix.
2. Of the shingles in order of their hashes, linked documents have many of the
   first ones in common. Rows whose first shingles are mostly their own are done,
   and so are rows with too many shingles of their own in all.
3. In order of frequency, linked rows share one of the first columns, counted by
   their size. Rows connected by such columns form a group of the matrix.
4. In each group, all rows are compared with one that has the fewest shingles of
   its own. In most groups this connects all rows: copies needn't be multiplied.
5. The other rows of a group are multiplied with all rows, in blocks of bounded
   size, and slice by slice of columns. Overlaps below the bound that follows from
   the two sizes are discarded, and of the others a block gives only as many links
   as connect the same rows.

Null, empty and wordless texts have an empty set and no links. A text of fewer
words than a shingle has its word sequence as its only shingle. Repeated rows of
one ``doc_id`` are one document; if their texts differ, the one with the largest
set counts. Rows without a ``doc_id`` are left out. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm import words as W
from flowsieve.llm.bitmaps import texts_of
from flowsieve.llm.components import components
from flowsieve.llm.setup import prepare

SHINGLE_WORDS = 5
#: Linked documents share at least this part of their shingles among the first ones in order of hashes (step 2).
FIRST_SHARED = 0.1
#: Blocks hold rows with about so many shingles in all, and slices of the product so many columns.
BLOCK_ENTRIES, SLICE_COLUMNS = 200_000, 2048


def _least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set shares with any linked one, at least."""
    return -(-sizes * percent // 100)


def _first_length(sizes, percent: int):
    """How many of a set's shingles are its first ones, for arrays of sizes."""
    return sizes - _least_overlap(sizes, percent) + np.ceil(FIRST_SHARED * sizes).astype(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        data, borders = W.text_bytes(batch.column(1))
        for lo, hi in W.groups(borders):
            words = W.split_words(data, borders[lo:hi + 1], W.WHITE_SPACE)
            yield batch.column(0).slice(lo, hi - lo), *W.distinct_shingles(words, SHINGLE_WORDS)


def _digest(hashes: np.ndarray, borders: np.ndarray) -> list[pa.Array]:
    """Two hashes of each whole set."""
    full = np.flatnonzero(np.diff(borders))
    digest = np.zeros((2, len(borders) - 1), np.uint64)
    if len(full):
        digest[0, full] = np.add.reduceat(hashes, borders[:-1][full])
        digest[1, full] = np.add.reduceat(W.mix(hashes + np.uint64(1)), borders[:-1][full])
    return [pa.array(half.view(np.int64)) for half in digest]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, set size and two hashes of the whole set."""
    for ids, hashes, borders in _sets(batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(borders)), *_digest(hashes, borders)],
                                         names=["doc_id", "n_shingles", "digest", "digest2"])


def _first_shingles(percent: int):
    """The first shingles of each document in order of hashes, a row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, borders in _sets(batches):
            sizes = np.diff(borders)
            first = np.arange(len(hashes)) - np.repeat(borders[:-1], sizes) < np.repeat(_first_length(sizes, percent), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids.to_numpy(), sizes)[first]), pa.array(hashes[first].view(np.int64))],
                                             names=["doc_id", "shingle"])
    return run


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, hashes, borders in _sets(batches):
        shingles = pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([ids, *_digest(hashes, borders), shingles], names=["doc_id", "digest", "digest2", "shingles"])


def _own(entries: DataFrame) -> DataFrame:
    """How many shingles each document has that no other has, from entries (doc_id, shingle): doc_id, own."""
    return (entries.groupBy("shingle")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
            .groupBy("doc_id").agg(F.count("*").alias("own")))


def _similar(common: Column, size: str, other: str, percent: int) -> Column:
    return 100 * common >= percent * (F.col(size) + F.col(other) - common)


def _connected(links: np.ndarray) -> np.ndarray:
    """Least reachable row of every row of a square matrix of links."""
    label = np.arange(len(links))
    while True:
        least = np.where(links, label, len(links)).min(axis=1)
        least = np.minimum(least, label)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _multiply(percent: int):
    """Links between the open rows of a block and all its rows, as few as connect them."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sizes, open_rows = (table[c].to_numpy() for c in ("doc_id", "n_shingles", "open"))
        ids, at = np.unique(ids, return_index=True)  # a row may be on both sides
        left = np.flatnonzero(np.isin(ids, table["doc_id"].to_numpy()[open_rows]))
        lists = table["columns"].combine_chunks().take(pa.array(at))
        sizes, counts = sizes[at], lists.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(ids)), counts)
        columns, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        overlap = np.zeros((len(left), len(ids)), np.float32)
        by_column = np.argsort(column, kind="stable")
        borders = np.searchsorted(column[by_column], np.arange(0, len(columns) + SLICE_COLUMNS, SLICE_COLUMNS))
        for number, (lo, hi) in enumerate(zip(borders, borders[1:])):
            part = by_column[lo:hi]
            present, place = np.unique(row[part], return_inverse=True)
            incidence = np.zeros((len(present), SLICE_COLUMNS), np.float32)
            incidence[place, column[part] - number * SLICE_COLUMNS] = 1
            mine = np.flatnonzero(np.isin(present, left))
            overlap[np.ix_(np.searchsorted(left, present[mine]), present)] += incidence[mine] @ incidence.T
        overlap = overlap.astype(np.int64)
        linked = 100 * overlap >= percent * (sizes[left][:, None] + sizes[None, :] - overlap)
        square = np.zeros((len(ids), len(ids)), bool)
        square[left] = linked
        label = _connected(square | square.T)
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})
    return run


def link_groups(matrix: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar rows of each group; rows of different groups aren't compared.

    ``matrix`` has group_id, doc_id, n_shingles and columns, the shingles that a
    row may share with others."""
    centre = F.struct(F.size("columns") - F.col("n_shingles"), F.size("columns"), -F.col("doc_id"))
    centres = matrix.groupBy("group_id").agg(F.max_by(F.struct("doc_id", "n_shingles", "columns"), centre).alias("c")).select(
        "group_id", F.col("c.doc_id").alias("centre"), F.col("c.n_shingles").alias("centre_size"), F.col("c.columns").alias("centre_columns"))
    common = F.size(F.array_intersect("columns", "centre_columns"))
    matrix = (matrix.join(centres, "group_id")
              .withColumn("open", ~_similar(common, "n_shingles", "centre_size", percent))
              .select("group_id", "centre", "doc_id", "n_shingles", "columns", "open").checkpoint())
    links = matrix.where("NOT open AND doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))

    blocks = matrix.groupBy("group_id").agg(
        F.ceil(F.sum(F.size("columns")) / BLOCK_ENTRIES).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("open"), F.size("columns"))) / BLOCK_ENTRIES).alias("open_blocks")).where("open_blocks > 0")
    cells = matrix.join(blocks, "group_id").select("group_id", "doc_id", "n_shingles", "columns", "open", "blocks", "open_blocks")
    place = F.xxhash64("doc_id")
    across = cells.select("group_id", F.explode(F.sequence(F.lit(0), F.col("open_blocks") - 1)).alias("i"), F.pmod(place, F.col("blocks")).alias("j"),
                          "doc_id", "n_shingles", "columns", F.lit(False).alias("open"))
    down = cells.where("open").select("group_id", F.pmod(place, F.col("open_blocks")).alias("i"),
                                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"),
                                      "doc_id", "n_shingles", "columns", "open")
    cells = across.union(down).repartition("group_id", "i", "j")  # or all blocks of a group would go to one task
    return links.union(cells.groupBy("group_id", "i", "j").applyInArrow(_multiply(percent), "a long, b long"))


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Component of every document under the links of at least ``percent`` per cent similarity.

    Returns doc_id, n_shingles and component_id, the least doc_id of the component.
    """
    prepare(docs)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    same = ["n_shingles", "digest", "digest2"]
    rows = (texts.mapInArrow(_rows, "doc_id long, n_shingles long, digest long, digest2 long").groupBy("doc_id")
            .agg(F.max(F.struct(*same)).alias("set"), (F.count("*") > 1).alias("repeated")).select("doc_id", "set.*", "repeated").checkpoint())
    classes = (rows.where("n_shingles > 0").groupBy(same)
               .agg(F.min("doc_id").alias("class_id"), F.bool_or("repeated").alias("repeated")).checkpoint())

    least = F.ceil(F.col("n_shingles") * percent / 100)
    own = _own(texts.mapInArrow(_first_shingles(percent), "doc_id long, shingle long"))
    shared = F.col("n_shingles") - least + F.ceil(FIRST_SHARED * F.col("n_shingles")) - F.coalesce("own", F.lit(0))
    suspects = (classes.withColumnRenamed("class_id", "doc_id").join(own, "doc_id", "left")
                .where(F.col("repeated") | (shared >= F.ceil(FIRST_SHARED * least))).select("doc_id", "digest", "digest2").checkpoint())
    sets = (texts_of(texts, suspects).mapInArrow(_whole_sets, "doc_id long, digest long, digest2 long, shingles array<long>")
            .join(suspects, ["doc_id", "digest", "digest2"], "left_semi").dropDuplicates(["doc_id"])
            .select("doc_id", F.size("shingles").cast("long").alias("n_shingles"), "shingles").checkpoint())
    suspects = (sets.join(_own(sets.select("doc_id", F.explode("shingles").alias("shingle"))), "doc_id", "left")
                .where(F.col("n_shingles") - F.coalesce("own", F.lit(0)) >= least).drop("own"))

    entries = suspects.select("doc_id", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    matrix = (entries.join(shared, "shingle").groupBy("doc_id", "n_shingles")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("columns"))
              .where(F.size("columns") >= least).checkpoint())
    first = matrix.select("doc_id", F.explode(F.slice("columns.shingle", 1, (F.size("columns") - least + 1).cast("int"))).alias("shingle"))
    ends = first.groupBy("shingle").agg(F.min("doc_id").alias("least_id"))
    groups = components(first.join(ends, "shingle").select("doc_id", "least_id"))
    matrix = (matrix.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group_id")), "doc_id")
              .select("group_id", "doc_id", "n_shingles", F.col("columns.shingle").alias("columns")).checkpoint())

    links = link_groups(matrix, percent)
    found = components(links).select(F.col("node").alias("class_id"), "component")
    classes = classes.join(found, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    return (rows.join(classes, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
