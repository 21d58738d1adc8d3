"""A size-bounded Bloom filter, built in Spark and queried in NumPy. Overfilling only raises the false positive rate."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_PROBES = 8
_BITS_PER_KEY = 32
_LEAST_BITS, _MOST_BITS = 2**20, 2**28


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @staticmethod
    def of(keys: DataFrame, num_keys: int) -> "BloomFilter":
        """Build a filter of at most 32 MiB from the `num_keys` 64-bit hashes in the `key` column."""
        num_bits = min(
            max(2 ** (num_keys * _BITS_PER_KEY).bit_length(), _LEAST_BITS), _MOST_BITS
        )
        start = F.col("key").bitwiseAND(2**32 - 1)
        stride = F.shiftrightunsigned("key", 32)
        bit_positions = keys.select(
            F.explode(
                F.array(*((start + n * stride) % num_bits for n in range(_NUM_PROBES)))
            ).alias("bit")
        )
        bits_by_word = bit_positions.groupBy(F.shiftright("bit", 6).alias("at"))
        table = bits_by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word")
        ).toArrow()
        words = np.zeros(num_bits // 64, np.int64)
        words[table["at"].to_numpy()] = table["word"].to_numpy()
        return BloomFilter(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask for `keys`. False positives are possible, but false negatives are not."""
        candidates = np.arange(len(keys))
        bit_positions = keys.view(np.int64)
        strides = (keys >> np.uint64(32)).view(np.int64)
        for _ in range(_NUM_PROBES):
            bit_positions = bit_positions & (64 * len(self.words) - 1)
            hit_indices = np.flatnonzero(
                self.words[bit_positions >> 6] >> (bit_positions & 63) & 1
            )
            candidates = candidates[hit_indices]
            strides = strides[hit_indices]
            bit_positions = bit_positions[hit_indices] + strides
        mask = np.zeros(len(keys), bool)
        mask[candidates] = True
        return mask
