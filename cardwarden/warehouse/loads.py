"""Merge staged rows into the warehouse. Loads are idempotent and never delete rows.

Files are applied in order of business date, then name. The result depends only on the first and
last row per key, so any number of files can be merged in one aggregation instead of one pass each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.joins import join_null_safe, filter_new_keys
from cardwarden.operators.keys import first_per_key
from cardwarden.operators.prefilter import build_prefilter
from cardwarden.schemas import DATE, TERMINAL_ATTRIBUTES
from cardwarden.storage.scratch import materialize_measured
from cardwarden.warehouse.layout import Warehouse

FILE_ORDER = ("file_dt", "file_name")


def new_transactions(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the earliest staged version of each transaction whose ID is not already stored."""
    return first_per_key(
        filter_new_keys(staged, stored, "trans_id"), ["trans_id"], FILE_ORDER
    )


def new_blacklist_entries(
    staged: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the earliest entry for each passport not already stored, ignoring later entries."""
    earliest = first_per_key(staged, ["passport_num"], FILE_ORDER)
    return (
        earliest
        if stored is None
        else earliest.join(stored, "passport_num", "left_anti")
    )


def new_dimension_rows(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the staged clients, accounts or cards with new keys, setting `update_dt` to null.

    An extract repeats nearly all stored rows, so only keys are compared, and a Bloom filter on the
    new keys keeps the other rows out of the shuffle.
    """
    key_cols = staged.columns[:1]
    unmatched_keys = (
        staged.select(key_cols).join(stored, key_cols, "left_anti").distinct()
    )
    new_keys, key_count = materialize_measured(unmatched_keys, "new-keys", F.count("*"))
    candidates = build_prefilter(new_keys, key_cols, key_count).thin(staged, key_cols)
    new_rows = join_null_safe(candidates, new_keys, key_cols, "inner")
    return new_rows.withColumn("update_dt", F.lit(None).cast(DATE))


def merge_terminals(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the terminal dimension after upserting the staged snapshots (SCD Type 1).

    A new terminal is inserted from its earliest snapshot. The latest snapshot then overwrites any
    terminal created before that snapshot's date, even if no attribute changed. Terminals absent
    from the snapshots are left unchanged.
    """
    snapshot = F.struct("create_dt", "file_name", *TERMINAL_ATTRIBUTES)
    snapshot_bounds = staged.groupBy("terminal_id").agg(
        F.min(snapshot).alias("first"), F.max(snapshot).alias("last")
    )
    existing = stored.select(
        "terminal_id",
        F.struct(*TERMINAL_ATTRIBUTES, "create_dt", "update_dt").alias("known"),
    )
    insert_values = F.struct(
        *(f"first.{name}" for name in (*TERMINAL_ATTRIBUTES, "create_dt")),
        F.lit(None).cast(DATE).alias("update_dt"),
    )
    update_values = F.struct(
        *(f"last.{name}" for name in TERMINAL_ATTRIBUTES),
        "present.create_dt",
        F.col("last.create_dt").alias("update_dt"),
    )
    is_outdated = F.expr("present.create_dt < last.create_dt")
    return (
        existing.join(snapshot_bounds, "terminal_id", "full")
        .withColumn("present", F.coalesce("known", insert_values))
        .withColumn(
            "merged", F.when(is_outdated, update_values).otherwise(F.col("present"))
        )
        .select("terminal_id", "merged.*")
    )


_INSERT_BUILDERS = {
    "transactions": new_transactions,
    "blacklist": new_blacklist_entries,
    "clients": new_dimension_rows,
    "accounts": new_dimension_rows,
    "cards": new_dimension_rows,
}


def load_table(warehouse: Warehouse, name: str) -> None:
    """Merge one staging table into its warehouse table in a single atomic write."""
    staged = warehouse.staging[name].read()
    target = warehouse.tables[name]
    if staged.isEmpty():
        return
    if name == "terminals":
        target.replace(merge_terminals(staged, target.read()))
    else:
        target.append(_INSERT_BUILDERS[name](staged, target.read()))
