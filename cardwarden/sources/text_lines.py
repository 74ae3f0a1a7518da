"""Read text files as numbered lines, in parallel even within one large file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.storage.scratch import materialize


def tag_with_split(text_df: DataFrame) -> DataFrame:
    """Tag each row of a batch or streaming text source with its file name and split offset."""
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def with_line_numbers(tagged_df: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` per file to the unshuffled output of `tag_with_split`.

    Lines within a split are read in order and so get consecutive ids. The ids are materialized
    once, then offset using the line counts of the file's earlier splits, so no lines are sorted.
    """
    lines = materialize(
        tagged_df.withColumn("read_id", F.monotonically_increasing_id()), "lines"
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = (
        lines.groupBy("file_name", "split_start")
        .agg(F.count("*").alias("lines"), F.max("read_id").alias("last_id"))
        .withColumn("shift", F.sum("lines").over(cumulative_window) - F.col("last_id"))
    )
    return lines.join(
        materialize(offsets_df, "splits"), ["file_name", "split_start"]
    ).selectExpr("file_name", "read_id + shift AS line_no", "line_text")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the UTF-8 files at `paths` as rows of `file_name`, `line_no` and `line_text`."""
    return with_line_numbers(tag_with_split(spark.read.text(list(paths))))
