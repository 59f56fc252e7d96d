"""Bit tables of 64-bit ids, to broadcast: a set that may hold too much, never too little."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29  # 64 MB at most
BITS_PER_ID = 16


def bit_table(ids: DataFrame, count: int) -> np.ndarray:
    """A table of the ids (one long column), which number about ``count``.

    It grows with them up to ``MOST_BITS``; beyond that more other ids are
    taken for members. Only blocks of bits reach the driver.
    """
    bits = max(LEAST_BITS, min(MOST_BITS, 1 << (BITS_PER_ID * max(count, 1) - 1).bit_length()))
    place = F.pmod(F.col(ids.columns[0]), F.lit(bits)) + 1
    blocks = ids.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(bits // 8, dtype=np.uint8)
    # At most bits / 32768 rows. In one partition, as each partition would be fetched by a job of its own.
    for r in blocks.repartition(1).toLocalIterator():
        found = np.frombuffer(r["bits"], dtype=np.uint8)
        table[(r["block"] - 1) * len(found) : r["block"] * len(found)] = found
    return table


def flagged(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the unsigned ids may be in the table."""
    place = ids & np.uint64(8 * len(table) - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
