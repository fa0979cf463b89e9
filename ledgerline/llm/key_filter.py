"""A fixed-size filter of join keys, to leave out rows before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: 4 MB, whatever the number of keys.
BITS = 1 << 25
_PER_ROW = 32_768  # bits that one row of bitmap_construct_agg holds


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """One flag for each remainder of a non-negative bigint key, as packed bits.

    A key in the table always passes ``may_contain``; others pass the more
    often the fuller the filter is, so a join must follow. The driver gets
    1,024 bitmaps of 4 KB at most.
    """
    slot = F.pmod(F.col(column), F.lit(BITS))
    rows = keys.where(F.col(column).isNotNull()).groupBy(F.floor(slot / _PER_ROW).cast("int").alias("row")).agg(F.bitmap_construct_agg(F.pmod(slot, F.lit(_PER_ROW))).alias("bits"))
    packed = np.zeros((BITS // _PER_ROW, _PER_ROW // 8), np.uint8)
    for row, bits in rows.toPandas().itertuples(index=False):
        packed[row] = np.frombuffer(bits, np.uint8)
    return packed.ravel()


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where a key (int64) is surely not in the table."""
    slot = keys % BITS
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
