"""Folder names and partition-pruning filters for tables partitioned by day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import seconds_to_interval

DAY_COLUMN = "day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_folder(day: date | None) -> str:
    """Return the folder name that Spark uses for a day's partition."""
    return f"{DAY_COLUMN}={day or _NULL_PARTITION}"


def partition_folder_column() -> Column:
    """Return each row's partition folder name, in the same format as `day_folder`."""
    return F.concat(
        F.lit(f"{DAY_COLUMN}="),
        F.coalesce(F.col(DAY_COLUMN).cast("string"), F.lit(_NULL_PARTITION)),
    )


def day_partition_filter(days: Collection[date | None]) -> Column:
    """Return a partition filter for `days`; None selects the rows with a null timestamp."""
    return partition_folder_column().isin(sorted(map(day_folder, days)))


def collect_affected_days(
    df: DataFrame, time_col: str, margin_seconds: int = 0
) -> set[date | None]:
    """Collect the distinct days within `margin_seconds` of any value in `time_col`.

    The result size is bounded by the date range rather than the row count.
    """
    margin = seconds_to_interval(margin_seconds)
    first_day, last_day = (
        F.unix_date((F.col(time_col) + offset).cast("date"))
        for offset in (-margin, margin)
    )
    epoch_days_df = df.select(
        F.explode_outer(F.sequence(first_day, last_day)).alias("number")
    ).distinct()
    return {
        day
        for (day,) in epoch_days_df.select(F.date_from_unix_date("number")).collect()
    }


def affected_days_filter(
    df: DataFrame, time_col: str, margin_seconds: int = 0
) -> Column:
    """Return a partition filter for the days found by `collect_affected_days`."""
    return day_partition_filter(collect_affected_days(df, time_col, margin_seconds))
