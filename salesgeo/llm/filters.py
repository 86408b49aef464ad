"""A fixed-size membership filter over the values of a column.

Scans use it to let only values through that may occur in another table, before
an exact join decides.  The filter has the same size for any number of values; a
full one lets more through, but never drops a value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: Bits of a filter; 2 MB.
FILTER_BITS = 1 << 24
_BITS_PER_ROW = 32_768


class MembershipFilter:
    def __init__(self, hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> None:
        """Collects at most ``bits / 32768`` rows of 4 KB, whatever the size of ``hashes``."""
        slot = F.pmod(F.col(column), F.lit(bits)) + 1
        rows = (
            hashes.where(F.col(column).isNotNull())
            .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
            .collect()
        )
        self.bits = np.zeros(bits // 8, np.uint8)
        for row in rows:
            at = (row["bucket"] - 1) * _BITS_PER_ROW // 8
            self.bits[at : at + _BITS_PER_ROW // 8] = np.frombuffer(row["bits"], np.uint8)

    def __contains__(self, value: int) -> bool:
        return bool(self.may_hold(np.array([value], np.int64))[0])

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        """True for every value that is in the column, and for few others."""
        slots = values.view(np.uint64) & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0
