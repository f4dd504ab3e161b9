"""Bloom filter that finds rows with no matching key without shuffling the large table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum size of the broadcast filter in 64-bit words, regardless of the number of keys.
_FILTER_WORDS = 2**20

_WORD = "_word"
_BITS = "_bits"


def _word_and_bits(key_cols: list[Column]) -> tuple[Column, Column]:
    """Hash a key to a word index in the filter and a bitmask with up to three bits set."""
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    mask1, mask2, mask3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return pmod(key_hash, lit(_FILTER_WORDS)), mask1.bitwiseOR(mask2).bitwiseOR(mask3)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on all columns of ``keys``.

    The Bloom filter has a bounded size, so more keys only increase the false positive rate.
    """
    key_cols = [col(name).cast(df.schema[name].dataType) for name in keys.columns]
    word_index, bitmask = _word_and_bits(key_cols)
    bloom_filter = keys.groupBy(word_index.alias(_WORD)).agg(
        bit_or(bitmask).alias(_BITS)
    )
    joined = df.withColumn(_WORD, word_index).join(
        broadcast(bloom_filter), _WORD, "left"
    )
    may_match = col(_BITS).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        joined.where(condition).select(*df.columns)
        for condition in (may_match, ~may_match)
    )
