"""Fact table maintenance: rolling back a day's files and compacting small files."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.file_names import TRANSACTIONS_FEED
from cardwarden.operators.keys import first_per_key
from cardwarden.operators.prefilter import build_prefilter
from cardwarden.staging.feeds import validate_transactions
from cardwarden.storage.days import collect_affected_days, day_partition_filter
from cardwarden.storage.scratch import materialize, materialize_measured, scratch_scope
from cardwarden.storage.table import ROWS_PER_FILE
from cardwarden.warehouse.layout import Warehouse
from cardwarden.warehouse.loads import FILE_ORDER


def roll_back_files(warehouse: Warehouse, lines: DataFrame, file_dt: date) -> DataFrame:
    """Roll back the transaction files dated `file_dt` from the fact table and return the changes.

    `lines` holds the contents of the loaded files. A transaction from a rolled-back file is
    `replaced` by its earliest version in another accepted file, or `removed` if there is none. Only
    the affected day partitions are rewritten, in a single write. The rollback is idempotent.
    """
    with scratch_scope():
        _apply_rollback(warehouse, lines, file_dt)
    return warehouse.withdrawals.read().filter(_matches_file_date("old_file", file_dt))


def compact_fact(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Compact the small files in each day partition of the fact table without changing its rows.

    Superseded files written by this process are deleted. Superseded folders from earlier runs are
    returned so that the owner can delete them once they have no active readers.
    """
    fact = warehouse.tables["transactions"]
    fact.compact(rows_per_file)
    fact.release_superseded()
    return fact.superseded_folders()


def _matches_file_date(file_name_col: str, file_dt: date) -> Column:
    return F.col(file_name_col).startswith(
        f"{TRANSACTIONS_FEED}_{file_dt:%d%m}{file_dt.year:04d}"
    )


def _apply_rollback(warehouse: Warehouse, lines: DataFrame, file_dt: date) -> None:
    """Write the control tables before the fact table, so a retry completes a partial rollback."""
    fact = warehouse.tables["transactions"].with_origin()
    is_rolled_back = _matches_file_date("file_name", file_dt)
    rollback_rows, row_count = materialize_measured(
        fact.read().filter(is_rolled_back), "gone", F.count("*")
    )
    rollback_files = (
        lines.select("file_name")
        .union(rollback_rows.select("file_name"))
        .filter(is_rolled_back)
    )
    unrecorded_files = rollback_files.subtract(warehouse.withdrawn_files.read())
    if not unrecorded_files.isEmpty():
        warehouse.withdrawn_files.append(unrecorded_files)
    if not row_count:
        return
    remaining_lines = lines.join(
        warehouse.withdrawn_files.read(), "file_name", "left_anti"
    )
    accepted = validate_transactions(remaining_lines).accepted
    candidates = build_prefilter(rollback_rows, ["trans_id"], row_count).thin(
        accepted, ["trans_id"]
    )
    versions = candidates.join(rollback_rows, "trans_id", "left_semi")
    replacements = materialize(
        first_per_key(versions, ["trans_id"], FILE_ORDER), "heirs"
    )
    changes = (
        rollback_rows.alias("old")
        .join(replacements.alias("new"), "trans_id", "left")
        .selectExpr(
            "trans_id",
            "IF(new.file_name IS NULL, 'removed', 'replaced') AS action",
            "old.file_name AS old_file",
            "new.file_name AS new_file",
            "old.amt AS old_amt",
            "new.amt AS new_amt",
        )
    )
    recorded_changes = warehouse.withdrawals.read()
    warehouse.withdrawals.append(
        changes.join(recorded_changes, ["trans_id", "old_file"], "left_anti")
    )
    replacements = replacements.select(fact.schema.names)
    affected_days = collect_affected_days(
        rollback_rows.union(replacements), "trans_date"
    )
    retained_rows = fact.read(days=day_partition_filter(affected_days)).filter(
        ~F.coalesce(is_rolled_back, F.lit(False))
    )
    fact.replace_days(retained_rows.union(replacements), affected_days)
