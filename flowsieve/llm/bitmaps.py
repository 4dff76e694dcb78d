"""Bitmaps of fixed size that tell which keys a small table may have.

They drop rows of a large table before a join. A key of the small table always
passes; others pass rarely while the small table has fewer keys than the bitmap
has bits, and more often beyond that. The join after it decides, so results
never depend on the size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A bitmap has two to this power bits, 8 MB.
SIZE = 26


def bitmap_of(table: DataFrame, bit: Column) -> bytes:
    """Bitmap of the numbers that ``bit`` takes, from 0 to 2^SIZE - 1; at most 2048 rows of 4 KB reach the driver."""
    filled = (table.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bitmap = bytearray(1 << (SIZE - 3))
    for row in filled:
        bitmap[(row["part"] - 1) * 4096:row["part"] * 4096] = row["bits"]
    return bytes(bitmap)


def contains(bitmap: bytes, bits: np.ndarray) -> np.ndarray:
    """Whether each number is in the bitmap."""
    bits = bits.astype(np.int64)
    return np.frombuffer(bitmap, np.uint8)[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 > 0


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows (doc_id, text) that may have a ``doc_id`` of ``ids``, chosen before any text is shuffled."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap_of(ids, F.pmod("doc_id", F.lit(1 << SIZE))))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(contains(shared.value, batch.column(0).to_numpy() % (1 << SIZE))))

    return texts.select("doc_id", "text").mapInArrow(choose, "doc_id long, text string")
