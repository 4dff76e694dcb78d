"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Documents are cut into pieces of at most ``capacity`` tokens and the pieces are
packed best-fit decreasing: longest first, each into the open sequence with the
least room that still holds it. Pieces of equal length are interchangeable, so
the packing is decided on the number of pieces of each length. That histogram
has at most ``capacity`` rows whatever the corpus size; one step places a whole
run of equal pieces, and a segment tree over the remaining capacities finds the
tightest open sequences in logarithmic time. The result is the one that placing
the pieces one by one gives. Spark then ranks the pieces of each length, and
every piece looks up its place by length and rank.

Nulls and empty texts are documents without words: they hold the end token
only. Repeated rows are packed as often as they occur. An empty table gives an
empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm import words as W
from flowsieve.llm.setup import prepare

#: Most words whose ids a Python worker remembers; it starts afresh when full.
REMEMBERED_WORDS = 600_000
#: Words are also cut where an ASCII letter is followed by punctuation. An apostrophe may belong to the letters after it.
CUTS = (np.isin(np.arange(256), list(string.ascii_letters.encode())),
        np.isin(np.arange(256), list(string.punctuation.replace("'", "").encode())))
#: Pieces of one length are ranked in this many independent parts.
RANK_PARTS = 1024

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE_COLUMNS = PIECE_COLUMNS + ", sequence_id long, offset long"


class WordIds:
    """Token ids of the words met so far, by word hash."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.table = W.WordTable(REMEMBERED_WORDS)
        self.forget()

    def forget(self) -> None:
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def of_texts(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts between ``borders``, one after the other, and where each text's begin."""
        # The tokenizer ignores case, but not in the names of its special tokens.
        fold = b"<|" not in data[borders[0]:borders[-1]].tobytes()
        words = W.split_words(data, borders, W.WHITE_SPACE, fold, CUTS if fold else None)
        hashes, first, each = np.unique(words.hash, return_index=True, return_inverse=True)
        if not fold:
            self.table.clear()
            self.forget()
        number, fresh, emptied = self.table.number(hashes)
        if emptied:
            self.forget()
        if fresh.any():
            whole, spans = words.data.tobytes(), zip(words.start[first[fresh]].tolist(), words.end[first[fresh]].tolist())
            found = self.tokenizer.encode_batch_fast([whole[start:end].decode("utf-8", "replace") for start, end in spans],
                                                     add_special_tokens=False)
            ids = [code.ids for code in found]
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum([len(own) for own in ids])))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), "<u4")))
        place = number[each]
        if not fold:
            self.table.clear()
        sizes = self.ends[place + 1] - self.ends[place]
        begins = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(begins[-1]) + np.repeat(self.ends[place] - begins[:-1], sizes)]
        if not fold:
            self.forget()
        return ids, begins[words.first]


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    """Kept by a Python worker from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_str(definition))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut what is longer than ``capacity``.

    A document's ids are those of its text, then ``end_id``. Returns a row per
    piece: its number, start and length in ids, and the CRC-32 of the ids as
    little-endian 32-bit numbers; ``with_ids`` adds the ids themselves.
    ``tokenizer_file`` is read by the driver, so executors need no copy. The
    tokenizer must ignore case and white space and treat letters apart from
    punctuation, which lets a worker encode each distinct word once.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition.value)
        for batch in batches:
            data, borders = W.text_bytes(batch.column(1))
            for lo, hi in W.groups(borders):
                ids, begins = words.of_texts(data, borders[lo:hi + 1])
                rows = []
                for doc_id, first, last in zip(batch.column(0).slice(lo, hi - lo).to_pylist(), begins[:-1], begins[1:]):
                    whole = ids[first:last].tobytes() + end
                    for piece, start in enumerate(range(0, len(whole), 4 * capacity)):
                        own = whole[start:start + 4 * capacity]
                        row = (doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own))
                        rows.append((*row, np.frombuffer(own, "<i4")) if with_ids else row)
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = PIECE_COLUMNS + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


class OpenCapacities:
    """Segment tree over the capacities 0..n that finds the least one in use from a given one on."""

    def __init__(self, n: int):
        self.leaves = 1 << n.bit_length()
        self.used = bytearray(2 * self.leaves)

    def mark(self, capacity: int, used: bool) -> None:
        node = capacity + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] | self.used[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        node = least + self.leaves
        if self.used[node]:
            return least
        while node > 1 and (node & 1 or not self.used[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over the number of pieces of each length.

    Returns rows (length, first rank, first sequence, pieces per sequence,
    offset): the pieces of that length from that rank on fill consecutive
    sequences with so many pieces each, from that offset on.
    """
    tree = OpenCapacities(capacity)
    room: dict[int, list[tuple[int, int]]] = {}  # remaining capacity: runs (first sequence, sequences)
    moves = []
    opened = 0

    def leave(remaining: int, first: int, n: int) -> None:
        if n and remaining:
            room.setdefault(remaining, []).append((first, n))
            tree.mark(remaining, True)

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            remaining = tree.tightest(length)
            if remaining is None:
                remaining = capacity
                first, n = opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = room[remaining].pop()
                if not room[remaining]:
                    tree.mark(remaining, False)
            each = remaining // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            if full:
                moves.append((length, rank, first, each, capacity - remaining))
                leave(remaining - each * length, first, full)
            if rest:
                moves.append((length, rank + full * each, first + full, rest, capacity - remaining))
                leave(remaining - rest * length, first + full, 1)
            leave(remaining, first + full + bool(rest), n - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return moves


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece (doc_id, piece, length, ...) a ``sequence_id`` and its ``offset`` there.

    The pieces are written once to the checkpoint folder: their number per
    length and their ranks must come from the same rows.
    """
    prepare(pieces)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS))
    pieces = pieces.withColumn("_part", part).checkpoint()
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # At most `capacity` rows reach the driver.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    moves = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(moves)
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("_rank", F.row_number().over(order) - 1)
              .join(parts, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        moves = shared.value
        key = length.to_numpy(np.int64) << 48 | rank.to_numpy(np.int64)
        move = moves[np.searchsorted(moves[:, 0] << 48 | moves[:, 1], key, side="right") - 1]
        ahead = rank.to_numpy(np.int64) - move[:, 1]
        return pd.DataFrame({"sequence_id": move[:, 2] + ahead // move[:, 3],
                             "offset": move[:, 4] + ahead % move[:, 3] * move[:, 0]})

    names = [c for c in pieces.columns if c != "_part"]
    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*names, "_place.sequence_id", "_place.offset"))
