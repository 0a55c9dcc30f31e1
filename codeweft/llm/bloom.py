"""Bloom filter pre-filtering, to avoid shuffling wide rows that cannot match in a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.storage.scratch import materialize

MOST_WORDS = 1 << 20
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame, members: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible and definite non-matches of ``members``.

    Each key sets a few bits of one 64-bit word, and the words are broadcast as a table of at most
    ``MOST_WORDS`` rows. The false positive rate therefore grows beyond about ten million members.
    ``members`` should be materialized. All steps are native Spark expressions.
    """
    num_words = min(members.count() // _KEYS_PER_WORD + 1, MOST_WORDS)
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bit_offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = reduce(Column.bitwiseOR, bits)

    bloom_filter = materialize(
        members.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        rows.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("semi", "anti")
    )
