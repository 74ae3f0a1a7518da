"""Exact column profiles: nulls, distinct values, skew and padding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.frames import create_literal_df
from cardwarden.schemas import TEXT


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column of `df`, computed in a single scan.

    `top_count` is the frequency of the most common non-null value. `padded_count` counts strings
    with a leading or trailing space, and is null for non-string columns.
    """
    string_values = F.array(*(F.col(name).cast(TEXT) for name in df.columns))
    unpivoted_df = df.select(F.posexplode(string_values).alias("place", "value"))
    counts_df = unpivoted_df.groupBy("place", "value").count()

    # Add a zero-count row per column so that an empty table's columns still appear in the profile.
    placeholder_rows = [
        (column_index, None, 0) for column_index in range(len(df.columns))
    ]
    placeholder_df = create_literal_df(
        df.sparkSession, placeholder_rows, counts_df.schema
    )
    column_index = F.col("place")
    is_text = F.lit([field.dataType == TEXT for field in df.schema])[column_index]
    padded_count = F.expr("sum(IF(value LIKE ' %' OR value LIKE '% ', count, 0))")
    return (
        counts_df.unionByName(placeholder_df)
        .groupBy("place")
        .agg(
            F.lit(df.columns)[column_index].alias("column_name"),
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(IF(value IS NULL, 0, count)) AS top_count"),
            F.when(is_text, padded_count).alias("padded_count"),
        )
        .drop("place")
    )
