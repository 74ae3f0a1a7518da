"""A blocked Bloom filter stored as a table, for sharing instead of a list of sensitive values.

Each value sets a few bits in one 64-bit word (Putze, Sanders and Singler, 2007). Building takes one
aggregation and probing one join on the word index, so the filter never has to fit on one machine.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These settings give a false positive rate of about 0.1%.
BITS_PER_VALUE = 24
NUM_HASHES = 8


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter from a column's non-null values.

    Returns one row per non-empty word: its index (`word`), its `bits` and the filter size (`words`).
    """
    values = df.select(column).dropna()
    num_words = max(1, math.ceil(values.distinct().count() * BITS_PER_VALUE / 64))
    return (
        values.groupBy(_word_index(column, num_words).alias("word"))
        .agg(F.bit_or(_bit_mask(column)).alias("bits"))
        .withColumn("words", F.lit(num_words).cast("long"))
    )


def with_candidate_flag(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Add `candidate`: true for values in the filter and rare false positives, false for nulls."""
    num_words = bloom_filter.agg(F.max("words")).first()[0] or 1
    mask = _bit_mask(column)
    might_contain = F.col(column).isNotNull() & F.col("bits").bitwiseAND(
        mask
    ).eqNullSafe(mask)
    joined_df = df.join(
        bloom_filter, _word_index(column, num_words) == F.col("word"), "left"
    )
    return joined_df.select(*df.columns, might_contain.alias("candidate"))


def _word_index(column: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), column), F.lit(num_words))


def _bit_mask(column: str) -> Column:
    """Return the value's bit mask. Each bit position is a separate six-bit slice of one hash."""
    shifted_hashes = (
        f"shiftrightunsigned(xxhash64('bits', {column}), {6 * n})"
        for n in range(NUM_HASHES)
    )
    bits = (
        F.expr(f"shiftleft(1L, int({shifted_hash} & 63))")
        for shifted_hash in shifted_hashes
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
