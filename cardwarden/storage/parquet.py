"""Shared Parquet writer settings."""

from pyspark.sql import DataFrame, DataFrameWriter

# IDs and card numbers are digit strings, which Snappy compresses poorly as it has no entropy coder.
CODEC = "zstd"


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for `df` configured with the library's compression codec."""
    return df.write.option("compression", CODEC)
