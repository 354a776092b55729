"""A Bloom filter in plain SQL, to keep rows that cannot match out of a shuffle.

It is a table of at most 2 ** 20 words of 64 bits, so it can be broadcast however many keys it has.
Up to five million keys it lets through about one other row in a hundred, and more beyond that.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.llm.columns import temp_column_name

_WORD_BITS = 20


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows whose `key` may be in the only column of `keys`, and those whose key is not.

    Keys are 64-bit hashes.
    """
    word = temp_column_name()
    bits = temp_column_name()
    own_word, own_bits = _word_and_mask(F.col(keys.columns[0]))
    bloom = F.broadcast(
        keys.groupBy(own_word.alias(word)).agg(F.bit_or(own_bits).alias(bits))
    )
    row_word, row_bits = _word_and_mask(key)
    passes = (row_word == F.col(word)) & (F.col(bits).bitwiseAND(row_bits) == row_bits)
    return rows.join(bloom, passes, "left_semi"), rows.join(bloom, passes, "left_anti")


def _word_and_mask(hashed: Column) -> tuple[Column, Column]:
    """The word of a key that is a 64-bit hash, and the three bits that it sets there."""
    first, second, third = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(hashed, _WORD_BITS + 6 * place).bitwiseAND(63).cast("int"),
        )
        for place in range(3)
    )
    return hashed.bitwiseAND((1 << _WORD_BITS) - 1), first.bitwiseOR(second).bitwiseOR(
        third
    )
