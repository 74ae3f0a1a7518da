"""An exact similarity self-join for strings at Levenshtein distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.session import get_shuffle_partitions
from cardwarden.storage.scratch import materialize


def find_one_edit_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Find string pairs within a block that differ by one insertion, deletion or substitution.

    `df` must be distinct. Each pair appears once, as `<text_col>_a` and the greater `<text_col>_b`.

    Each string is expanded into patterns with a wildcard at each character and insertion point.
    Two strings are one edit apart if and only if they share a pattern, so joining on it yields
    only matches regardless of block size, and a pattern has at most one string per wildcard value.
    Nearly all patterns are unique; counting their hashes first keeps the strings out of the large
    shuffle.
    """
    patterns = (
        df.repartition(get_shuffle_partitions(df.sparkSession), block_col, text_col)
        .selectExpr(
            block_col,
            text_col,
            f"explode(sequence(0, 2 * length({text_col}))) AS place",
        )
        .selectExpr(
            block_col,
            text_col,
            f"left({text_col}, int(place div 2)) AS head",
            f"substr({text_col}, int((place + 1) div 2) + 1) AS tail",
        )
        .select(
            block_col, text_col, F.xxhash64(block_col, "head", "tail").alias("pattern")
        )
    )
    shared_patterns = materialize(
        patterns.groupBy("pattern").count().filter("count > 1"), "patterns"
    )
    candidates = materialize(
        patterns.join(shared_patterns, "pattern", "left_semi"), "matching"
    )
    left_col = f"{text_col}_a"
    right_col = f"{text_col}_b"
    return (
        candidates.withColumnRenamed(text_col, left_col)
        .join(candidates.withColumnRenamed(text_col, right_col), [block_col, "pattern"])
        .filter(
            f"{left_col} < {right_col} AND levenshtein({left_col}, {right_col}) = 1"
        )
        .select(block_col, left_col, right_col)
        .distinct()
    )
