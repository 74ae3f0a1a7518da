"""Staging jobs that run on a dataset folder. Each returns the data it wrote."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.frames import union_all
from cardwarden.schemas import COUNT, SOURCE_TABLES
from cardwarden.session import run_concurrently
from cardwarden.sources.dataset import read_input
from cardwarden.staging import refresh
from cardwarden.staging.transactions import find_bad_lines, parse_lines
from cardwarden.warehouse.layout import open_warehouse


def _stage_and_read(
    spark: SparkSession, data_dir: str, location: str | None, name: str
) -> DataFrame:
    warehouse = open_warehouse(spark, location)
    refresh.refresh_table(read_input(spark, data_dir, name), warehouse, name)
    return warehouse.staging[name].read()


def stage_transactions(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Parse and validate the landed transaction files, and stage the accepted ones."""
    return _stage_and_read(spark, data_dir, location, "transactions")


def stage_terminals(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Add dates to the landed terminal snapshots, validate them, and stage the accepted ones."""
    return _stage_and_read(spark, data_dir, location, "terminals")


def stage_blacklist(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Validate the landed passport blacklists, and stage the accepted ones."""
    return _stage_and_read(spark, data_dir, location, "blacklist")


def stage_clients(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Validate and stage the operational client table."""
    return _stage_and_read(spark, data_dir, location, "clients")


def stage_accounts(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Validate and stage the operational account table."""
    return _stage_and_read(spark, data_dir, location, "accounts")


def stage_cards(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Validate and stage the operational card table, preserving any padding."""
    return _stage_and_read(spark, data_dir, location, "cards")


def stage_source_tables(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Stage all three operational tables and return each one's validation result and counts."""
    warehouse = open_warehouse(spark, location)

    def stage_table(name: str) -> DataFrame:
        refresh.refresh_source_table(read_input(spark, data_dir, name), warehouse, name)
        staged_count = F.lit(warehouse.staging[name].read().count()).cast(COUNT)
        return (
            warehouse.source_checks[name].read().withColumn("staged_rows", staged_count)
        )

    return union_all(
        run_concurrently(spark, [partial(stage_table, name) for name in SOURCE_TABLES])
    )


def transaction_bad_lines(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Quarantine every transaction line that fails validation, so the sender can correct it."""
    quarantine = open_warehouse(spark, location).quarantine
    lines = read_input(spark, data_dir, "transactions")
    quarantine.replace(find_bad_lines(parse_lines(lines)))
    return quarantine.read()
