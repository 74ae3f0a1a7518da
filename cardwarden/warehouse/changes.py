"""Alternative dimension loads (SCD Type 1 and 2) that capture changes the standard loads ignore."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.operators.keys import last_per_key
from cardwarden.schemas import (
    TERMINAL_ATTRIBUTES,
    get_attribute_columns,
    get_key_column,
)


def upsert_dimension(staged: DataFrame, stored: DataFrame, run_dt: date) -> DataFrame:
    """Upsert staged rows into a dimension, setting `action` to inserted, updated or kept.

    Changes are detected by comparing values, because the source does not always set `update_dt`.
    An updated row keeps its `create_dt` and has `update_dt` set to `run_dt`.
    """
    key = get_key_column(stored.schema)
    attributes = get_attribute_columns(stored.schema)
    target = stored.select(
        key, F.struct(*attributes).alias("old"), "create_dt", "update_dt"
    )
    source = staged.select(
        key, F.struct(*attributes).alias("new"), F.col("create_dt").alias("made")
    )
    action = F.expr(
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated' ELSE 'kept' END"
    )
    return (
        target.join(source, key, "full")
        .withColumns(
            {"action": action, "latest": F.coalesce("new", "old"), "run": F.lit(run_dt)}
        )
        .selectExpr(
            key,
            "latest.*",
            "IF(action = 'inserted', made, create_dt) AS create_dt",
            "IF(action = 'updated', run, update_dt) AS update_dt",
            "action",
        )
    )


def deduplicate_daily_snapshots(staged: DataFrame) -> DataFrame:
    """Return one staged row per terminal and date, taken from the file whose name sorts last."""
    return last_per_key(staged, ["terminal_id", "create_dt"], ["file_name"])


def build_terminal_versions(staged: DataFrame) -> DataFrame:
    """Build SCD Type 2 terminal versions, valid from `valid_from` until `valid_to` (exclusive).

    A terminal missing from a snapshot keeps its current version, and reverting to earlier values
    creates a new version. Each terminal's window partition holds at most one row per day.
    """
    terminal_window = Window.partitionBy("terminal_id").orderBy("create_dt")
    attributes = F.struct(*TERMINAL_ATTRIBUTES)
    return (
        deduplicate_daily_snapshots(staged)
        .withColumn(
            "unchanged", F.lag(attributes).over(terminal_window).eqNullSafe(attributes)
        )
        .filter("NOT unchanged")
        .select(
            "terminal_id",
            *TERMINAL_ATTRIBUTES,
            F.row_number().over(terminal_window).alias("version_no"),
            F.col("create_dt").alias("valid_from"),
            F.lead("create_dt").over(terminal_window).alias("valid_to"),
        )
    )
