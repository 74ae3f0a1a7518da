"""A broadcast Bloom filter that prefilters a large table at the scan, before an exact join.

Each key sets a few bits within one 64-bit word (Putze, Sanders and Singler, 2007). The filter's
size is capped. If there are too many keys for that size, every row passes, so the filter affects
only shuffle volume and never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.frames import unique_column_name

MAX_BYTES_SETTING = "spark.cardwarden.maxFilterBytes"
DEFAULT_MAX_BYTES = 256 * 2**20

BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 3
NUM_HASHES = 4
WORDS_PER_PAGE = 16


@dataclass(frozen=True)
class Prefilter:
    """A Bloom filter stored as `words` per non-empty `page`. Passes all rows if `pages` is None."""

    pages: DataFrame | None
    page_count: int = 1

    def mark(
        self, df: DataFrame, keys: Sequence[Column | str], flag_col: str
    ) -> DataFrame:
        """Add `flag_col`, true for rows whose `keys` are in the filter and a few false positives.

        The key types must match those the filter was built from. Nulls compare as equal.
        """
        if self.pages is None:
            return df.withColumn(flag_col, F.lit(True))
        hash_col, page_col, words_col = (
            unique_column_name(df, name) for name in ("hash", "page", "words")
        )
        match_sql = f"get({words_col}, {_word_index_sql(hash_col)}) & {_bit_mask_sql(hash_col)} <=> {_bit_mask_sql(hash_col)}"
        join_condition = F.expr(
            f"{page_col} = {_page_index_sql(hash_col, self.page_count)}"
        )
        return (
            df.withColumn(hash_col, F.xxhash64(*keys))
            .join(
                F.broadcast(self.pages.toDF(page_col, words_col)),
                join_condition,
                "left",
            )
            .withColumn(flag_col, F.expr(match_sql))
            .drop(hash_col, page_col, words_col)
        )

    def thin(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Keep only the rows whose `keys` might be in the filter."""
        flag_col = unique_column_name(df, "passes")
        return self.mark(df, keys, flag_col).filter(flag_col).drop(flag_col)


def build_prefilter(
    members: DataFrame, keys: Sequence[Column | str], expected_count: int
) -> Prefilter:
    """Build a Bloom filter over the `keys` of `members`, sized for about `expected_count` keys."""
    max_bits = 8 * int(
        members.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))
    )
    if expected_count * MIN_BITS_PER_KEY > max_bits:
        return Prefilter(None)
    page_count = max(
        1,
        math.ceil(min(expected_count * BITS_PER_KEY, max_bits) / (64 * WORDS_PER_PAGE)),
    )
    words_sql = ", ".join(
        f"bit_or(IF(slot = {slot}, mask, 0L))" for slot in range(WORDS_PER_PAGE)
    )
    pages = (
        members.select(F.xxhash64(*keys).alias("hash"))
        .selectExpr(
            _page_index_sql("hash", page_count),
            _word_index_sql("hash"),
            _bit_mask_sql("hash"),
        )
        .toDF("page", "slot", "mask")
        .groupBy("page")
        .agg(F.expr(f"array({words_sql}) AS words"))
    )
    return Prefilter(pages, page_count)


def _page_index_sql(hash_col: str, page_count: int) -> str:
    return f"pmod(shiftrightunsigned({hash_col}, 32), {page_count})"


def _word_index_sql(hash_col: str) -> str:
    return (
        f"int(shiftrightunsigned({hash_col}, {6 * NUM_HASHES}) & {WORDS_PER_PAGE - 1})"
    )


def _bit_mask_sql(hash_col: str) -> str:
    bit_indexes = (
        f"int(shiftrightunsigned({hash_col}, {6 * n}) & 63)" for n in range(NUM_HASHES)
    )
    return (
        "("
        + " | ".join(f"shiftleft(1L, {bit_index})" for bit_index in bit_indexes)
        + ")"
    )
