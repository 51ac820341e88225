"""A Bloom filter built with Spark and probed inside tasks using vectorised hash lookups."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MiB. Exceeding the filter's capacity only increases the false positive rate.
MAX_BITS = 1 << 28
_BITS_PER_KEY = 64
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A membership test for 64-bit hashes, with no false negatives and few false positives."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, max_bits: int = MAX_BITS) -> BloomFilter:
        """Build from a single-column DataFrame of any size. ``max_bits`` must be a power of two."""
        n_bits = min(_BITS_PER_KEY << hashes_df.count().bit_length(), max_bits)
        probes = [
            F.shiftright(hashes_df.columns[0], s).bitwiseAND(n_bits - 1)
            for s in _PROBE_SHIFTS
        ]
        cells = (
            hashes_df.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.expr("bit div 64 AS cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(bits)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit = hashes[indices] >> shift & 64 * len(self.bits) - 1
            indices = indices[self.bits[bit >> 6] >> (bit & 63) & 1 == 1]
        return indices
