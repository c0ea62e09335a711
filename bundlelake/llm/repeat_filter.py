"""A Bloom filter of the hashes that possibly occur more than once.

The first pass counts, for each bit of the filter, how many hashes set it and
keeps the bits set at least twice. A hash that occurs twice has all its bits
in the filter, so the second pass can let every other row through untouched.
The filter grows with the number of hashes, so that at most a tenth of the
hashes that occur once pass it, up to a size that fits into each task: that is
enough for some 390 million hashes. With more of them more rows count as possibly
repeated, and results stay the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_BITS = 1 << 24
MOST_BITS = 1 << 31
_CHUNK = 32768  # bits in one bitmap of bitmap_construct_agg


def filter_bits(n_hashes: int) -> int:
    """Bits of a filter for so many hashes: a power of two, and 5.5 bits for each hash if it can have them.

    A hash that occurs once passes if others set both its bits; with that size this happens to a tenth at most.
    """
    wanted = max(LEAST_BITS, 11 * n_hashes // 2)
    return min(MOST_BITS, 1 << (wanted - 1).bit_length())


def build_repeat_filter(hashes: DataFrame, column: str, bits: int, least: int = 2) -> Broadcast:
    """First pass over the 64-bit integers in ``column``; the filter takes ``bits / 8`` bytes.

    ``bits`` must be a power of two and at least 32,768. Nulls are ignored. With
    ``least`` 1 the filter holds all hashes.
    """
    h = F.col(column)
    probes = F.array(h.bitwiseAND(F.lit(bits - 1)),
                     F.shiftrightunsigned(h, 32).bitwiseAND(F.lit(bits - 1)))
    slots = (hashes.where(h.isNotNull()).select(F.explode(F.array_distinct(probes)).alias("slot"))
             .groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    chunks = (slots.groupBy(F.shiftright("slot", 15).alias("chunk"))
              .agg(F.bitmap_construct_agg(F.col("slot") % _CHUNK).alias("bitmap")).collect())
    words = np.zeros((bits // _CHUNK, _CHUNK // 8), dtype=np.uint8)
    for row in chunks:
        words[row.chunk] = np.frombuffer(row.bitmap, dtype=np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(words.reshape(-1))


def in_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` have both their bits in the filter."""
    h = hashes.view(np.uint64)
    mask = np.uint64(len(words) * 8 - 1)
    found = np.ones(len(h), dtype=bool)
    for slot in (h & mask, (h >> np.uint64(32)) & mask):
        found &= (words[(slot >> np.uint64(3)).astype(np.int64)]
                  >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def maybe_repeated(hashes: Column | str, repeats: Broadcast) -> Column:
    """True where the 64-bit hash in ``hashes`` possibly occurs more than once."""

    @F.pandas_udf("boolean")
    def test(h: pd.Series) -> pd.Series:
        return pd.Series(in_filter(repeats.value, h.to_numpy(dtype=np.int64)))

    return test(hashes)


def text_bytes(docs: DataFrame) -> int:
    """Size of all texts of ``docs`` in UTF-8."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
