"""A Bloom filter that lets rows with definitely non-matching keys skip a shuffle, for key sets of any size."""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.sources.storage import materialize

# The false positive rate is about 1 in 200, and rises once the filter size is capped at `MOST_WORDS`.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
MOST_WORDS = 2**21


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit key hashes, materialized as a table of bitmasks small enough to broadcast.

    Use it only to route rows: false positives are possible, so an exact check must follow.
    """

    masks: DataFrame
    words: int

    @classmethod
    def of(cls, hashes: DataFrame, count: int, scratch_dir: str | None = None) -> Self:
        """Build a filter for about `count` values of `_hash`, kept in `scratch_dir` or, by default, until the application ends."""
        words = min(max(math.ceil(count / KEYS_PER_WORD), 1), MOST_WORDS)
        masks = hashes.groupBy(_word(F.col("_hash"), words)).agg(
            F.bit_or(_bits(F.col("_hash"))).alias("_mask")
        )
        return cls(materialize(masks, scratch_dir), words)

    def split(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split materialized `rows` into possible matches and definite non-matches, without a shuffle."""
        with_masks = rows.select(
            "*", _word(key_hash, self.words), _bits(key_hash).alias("_bits")
        )
        with_masks = with_masks.join(F.broadcast(self.masks), "_word", "left")
        might_contain = (
            F.col("_bits").bitwiseAND(F.col("_mask")).eqNullSafe(F.col("_bits"))
        )
        return with_masks.filter(might_contain).select(
            *rows.columns
        ), with_masks.filter(~might_contain).select(*rows.columns)


def _word(key_hash: Column, words: int) -> Column:
    return (F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % words).alias("_word")


def _bits(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
