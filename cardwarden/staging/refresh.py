"""Overwrite the staging tables with one run's accepted inputs, and record the rejections."""

import logging
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.operators.frames import apply_schema_by_position, create_literal_df
from cardwarden.session import run_concurrently
from cardwarden.staging.checks import validate_batches
from cardwarden.staging.feeds import (
    ValidatedFeed,
    validate_blacklist,
    validate_terminals,
    validate_transactions,
)
from cardwarden.staging.transactions import find_bad_lines
from cardwarden.storage import files
from cardwarden.storage.scratch import materialize
from cardwarden.storage.table import Table
from cardwarden.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

TableWrite = tuple[Table, DataFrame]


@dataclass(frozen=True)
class SourceValidationResult:
    """The validation result for one operational table's extract."""

    table_name: str
    source_rows: int
    null_keys: int
    repeated_keys: int
    accepted: bool


def refresh_transactions(lines: DataFrame, warehouse: Warehouse) -> ValidatedFeed:
    """Stage the accepted transaction files, and quarantine the bad lines of rejected files."""
    validated = validate_transactions(lines)
    bad_lines_df = find_bad_lines(validated.rejected).filter(
        F.lit(validated.rejected_files > 0)
    )
    quarantine_write = (warehouse.quarantine, bad_lines_df)
    _replace(
        *_build_feed_writes(validated, warehouse, "transactions"), quarantine_write
    )
    return validated


def refresh_terminals(snapshots: DataFrame, warehouse: Warehouse) -> ValidatedFeed:
    """Stage the accepted terminal snapshots."""
    validated = validate_terminals(snapshots)
    _replace(*_build_feed_writes(validated, warehouse, "terminals"))
    return validated


def refresh_blacklist(lists: DataFrame, warehouse: Warehouse) -> ValidatedFeed:
    """Stage the accepted blacklist files."""
    validated = validate_blacklist(lists)
    _replace(*_build_feed_writes(validated, warehouse, "blacklist"))
    return validated


def _build_feed_writes(
    validated: ValidatedFeed, warehouse: Warehouse, name: str
) -> list[TableWrite]:
    return [
        (warehouse.staging[name], validated.accepted),
        (warehouse.file_checks[name], validated.verdicts),
    ]


def _replace(*writes: TableWrite) -> None:
    run_concurrently(
        writes[0][0].spark, [partial(table.replace, df) for table, df in writes]
    )


def refresh_source_table(
    source_df: DataFrame, warehouse: Warehouse, name: str
) -> SourceValidationResult:
    """Stage an operational table as is, or empty its staging table if any key is null or duplicated.

    The source is read once, so the staged rows match the validated rows even under concurrent
    writes to the database.
    """
    schema = schemas.SOURCE_TABLES[name]
    extract_df = materialize(
        apply_schema_by_position(source_df, schema), f"{name}-extract"
    )
    stats = validate_batches(extract_df, schemas.get_key_column(schema)).first()
    result = SourceValidationResult(
        name, stats.data_rows, stats.null_keys, stats.repeated_keys, stats.accepted
    )
    if not result.accepted:
        log.warning("rejected a source table: %s", result)
    staged_df = extract_df if result.accepted else extract_df.filter("false")
    result_df = create_literal_df(
        warehouse.spark, [astuple(result)], schemas.SOURCE_CHECKS
    )
    _replace(
        (warehouse.staging[name], staged_df), (warehouse.source_checks[name], result_df)
    )
    return result


_FEED_REFRESH_FUNCTIONS = {
    "transactions": refresh_transactions,
    "terminals": refresh_terminals,
    "blacklist": refresh_blacklist,
}


def refresh_table(rows: DataFrame, warehouse: Warehouse, name: str) -> int:
    """Stage the input of any warehouse table, and return the number of rejected batches."""
    if name in _FEED_REFRESH_FUNCTIONS:
        return _FEED_REFRESH_FUNCTIONS[name](rows, warehouse).rejected_files
    return 0 if refresh_source_table(rows, warehouse, name).accepted else 1


def refresh_staging(
    inputs: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, int]:
    """Stage the inputs concurrently, and return the nonzero rejected batch counts by table name."""

    def refresh_input(name: str) -> int:
        if name == "transactions":
            return _stage_transactions_idempotent(inputs[name], warehouse)
        return refresh_table(inputs[name], warehouse, name)

    rejected_counts = zip(
        inputs,
        run_concurrently(
            warehouse.spark, [partial(refresh_input, name) for name in inputs]
        ),
    )
    return {name: count for name, count in rejected_counts if count}


def _stage_transactions_idempotent(lines: DataFrame, warehouse: Warehouse) -> int:
    """Call `refresh_table`, unless an interrupted run already validated and staged the same lines.

    A marker file is written last. Its name holds the output table versions and the input checksum.
    """
    checks_table = warehouse.file_checks["transactions"]
    checksum = _compute_checksum(lines)
    output_tables = (
        warehouse.staging["transactions"],
        checks_table,
        warehouse.quarantine,
    )

    def get_marker_path() -> str:
        versions = "_".join(str(table.version()) for table in output_tables)
        return f"{warehouse.staging_marks}/{versions}_{checksum}"

    if files.exists(warehouse.spark, get_marker_path()):
        return checks_table.read().filter("NOT accepted").count()
    rejected_count = refresh_table(lines, warehouse, "transactions")
    files.write_text(warehouse.spark, get_marker_path(), "")
    return rejected_count


def _compute_checksum(rows: DataFrame) -> str:
    """Compute an order-independent checksum from the row count and two sums of SHA-256 row hashes."""
    hashed_df = rows.select(F.sha2(F.to_json(F.struct("*")), 256).alias("hash"))
    hash_parts = (F.conv(F.substring("hash", start, 15), 16, 10) for start in (1, 16))
    totals_df = hashed_df.agg(
        F.count("*"), *(F.sum(part.cast("decimal(28, 0)")) for part in hash_parts)
    )
    return "_".join(str(int(value or 0)) for value in totals_df.first())
