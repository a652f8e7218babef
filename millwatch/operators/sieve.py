"""Shuffle-free prefiltering of rows that a join or grouping by key would not affect.

The relevant keys are added to a Bloom filter of bounded size, which is safe to broadcast and has
no false negatives. Above roughly ten million keys the false positive rate keeps rising, which
only adds work for the exact step downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    ifnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_WORD_BITS = 20
_BITS_PER_KEY = 3
_CAPACITY = 10_000_000
_HASH = "_key_hash"


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns for :func:`split_by_key_hash`. Null is treated as a regular key."""
    return xxhash64(*keys).alias(_HASH)


def split_by_key_hash(
    df: DataFrame, hashes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose :func:`key_hash` may be in ``hashes_df`` and definite misses.

    Each output re-evaluates ``df``, so it must be deterministic.
    """
    word_index, mask = _position(col(_HASH))
    bloom_df = hashes_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )

    word_index, mask = _position(xxhash64(*keys))
    probed_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = ifnull("_bits", lit(0)).bitwiseAND(mask) == mask
    return (
        probed_df.filter(may_match).drop(*bloom_df.columns),
        probed_df.filter(~may_match).drop(*bloom_df.columns),
    )


def prefilter_join_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join, with most unmatched rows removed from the larger side.

    Both sides are counted, so they should be materialized or cached. They are returned unchanged
    if the key types differ, the smaller side exceeds the Bloom filter's capacity, or the sizes
    are too similar for filtering to pay off.
    """
    left_count = left.count()
    right_count = right.count()
    smaller_count, larger_count = sorted((left_count, right_count))
    key_types_match = left.select(*keys).dtypes == right.select(*keys).dtypes
    if not key_types_match or smaller_count > min(_CAPACITY, larger_count / 2):
        return left, right
    if left_count > right_count:
        return split_by_key_hash(left, right.select(key_hash(keys)), keys)[0], right
    return left, split_by_key_hash(right, left.select(key_hash(keys)), keys)[0]


def _position(digest: Column) -> tuple[Column, Column]:
    """Return a hash's Bloom filter word index (from its high bits) and bit mask (low bits)."""
    mask, one = lit(0), lit(1).cast("bigint")
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    return shiftrightunsigned(digest, 64 - _WORD_BITS), mask
