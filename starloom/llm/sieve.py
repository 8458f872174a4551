"""A fixed-size Bloom filter for pre-filtering rows so that irrelevant texts are not shuffled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The filter is a table of at most this many 64-bit words, so it is safe to broadcast.
NUM_FILTER_WORDS = 2**20
BITS_PER_KEY = 4


def _word_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % NUM_FILTER_WORDS, reduce(
        Column.bitwiseOR, bits
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    Every row whose ``key`` occurs in ``keys_df`` is in the first result; null counts as a key.
    That result also contains false positives, increasingly so beyond about ten million keys, so
    callers must follow up with an exact match.
    """
    word_index, mask = _word_and_mask(col(key))
    bloom_df = broadcast(
        keys_df.groupBy(word_index).agg(bit_or(mask)).toDF("word", "bits")
    )
    might_contain = (bloom_df["word"] == word_index) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
