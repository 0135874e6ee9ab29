"""A Bloom filter of bounded size over a column of hashes, built by Spark and probed by NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, explode, shiftrightunsigned

# The filter has between 2**20 and 2**28 bits, so 32 MiB at most. Beyond tens of millions of hashes
# the false positive rate rises, but there are never false negatives.
SIZE_EXPONENTS = (20, 28)

_BITS_PER_HASH = 256
# Each probe takes its bit position from a different part of the hash.
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose bit array is stored as 64-bit words."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a bigint column, collecting only the filter's words to the driver."""
        exponent = int(
            np.clip((df.count() * _BITS_PER_HASH).bit_length(), *SIZE_EXPONENTS)
        )
        probes = [shiftrightunsigned(column, shift) for shift in _PROBE_SHIFTS]
        positions = array(
            *(probe.bitwiseAND(2**exponent - 1).cast("int") for probe in probes)
        )
        bits_df = df.select(explode(positions).alias("place"))
        bits_df = bits_df.selectExpr(
            "place >> 6 AS word", "shiftleft(1L, place & 63) AS bit"
        )
        nonzero_words = (
            bits_df.groupBy("word").agg(bit_or("bit").alias("bits")).toArrow()
        )
        words = np.zeros(2**exponent // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def possible_members(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed 64-bit hashes that may be in the set."""
        candidates = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            positions = hashes[candidates] >> shift & (64 * len(self.words) - 1)
            candidates = candidates[
                self.words[positions >> 6] >> (positions & 63) & 1 == 1
            ]
        return candidates
