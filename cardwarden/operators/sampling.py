"""Exact-size stratified sampling."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.storage.scratch import materialize, materialize_measured, release

# Standard deviations by which the expected candidate count exceeds the sample size.
SAFETY = 6


def stratified_sample(
    rows: DataFrame, stratum_col: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per stratum, or all of a smaller one, adding `population` and `weight`.

    The rows with the smallest seeded hashes are selected, so sampling is uniform within a stratum
    and independent of input order. Only a low-hash candidate set, slightly larger than the sample,
    is shuffled and ranked. If any stratum has too few candidates, the hash threshold is doubled.
    """
    rows = materialize(rows.dropna(subset=stratum_col), "population")
    stratum_sample_size = F.least("population", F.lit(size))
    populations, expected_count = materialize_measured(
        rows.groupBy(stratum_col).agg(F.count("*").alias("population")),
        "strata",
        F.sum(stratum_sample_size),
    )
    row_hash = F.xxhash64(F.lit(seed), stratum_col, id_col)
    rank = F.row_number().over(
        Window.partitionBy(stratum_col).orderBy(row_hash, id_col)
    )
    candidate_count = size + SAFETY * (math.sqrt(size) + SAFETY)
    while True:
        is_candidate = row_hash / 2.0**64 + 0.5 <= candidate_count / F.col("population")
        ranked_df = (
            rows.join(populations, stratum_col)
            .filter(is_candidate)
            .withColumn("_place", rank)
        )
        sample_df = ranked_df.filter(F.col("_place") <= size).drop("_place")
        sample_df, actual_count = materialize_measured(sample_df, "drawn", F.count("*"))
        if actual_count == (expected_count or 0):
            return sample_df.withColumn(
                "weight", F.col("population") / stratum_sample_size
            )
        release(sample_df)
        candidate_count *= 2
