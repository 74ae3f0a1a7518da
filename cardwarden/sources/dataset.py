"""Readers for a dataset: a folder of Parquet tables holding a warehouse and its next run's inputs.

`fact_` and `dim_` tables hold the output of earlier runs, `feed_` tables the rows of files landed
since, `src_` tables the operational database, and `archive_workbooks` older files as raw bytes.
"""

from collections.abc import Iterable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from cardwarden import schemas
from cardwarden.operators.frames import apply_schema_by_position
from cardwarden.sources.inputs import BankTables, Feeds, SourceTables

TABLE_SCHEMAS = {
    "fact_transactions": schemas.TRANSACTIONS,
    "dim_cards": schemas.CARDS,
    "dim_accounts": schemas.ACCOUNTS,
    "dim_clients": schemas.CLIENTS,
    "dim_terminals": schemas.TERMINALS,
    "src_cards": schemas.CARDS,
    "src_accounts": schemas.ACCOUNTS,
    "src_clients": schemas.CLIENTS,
    "feed_transaction_lines": schemas.FEED_TRANSACTION_LINES,
    "feed_terminals": schemas.FEED_TERMINALS,
    "feed_blacklist": schemas.FEED_BLACKLIST,
    "archive_workbooks": schemas.WORKBOOKS,
}

# Map each warehouse table to the dataset tables holding its existing rows and its new input.
HISTORY_TABLES = {
    "transactions": "fact_transactions",
    "terminals": "dim_terminals",
    "clients": "dim_clients",
    "accounts": "dim_accounts",
    "cards": "dim_cards",
}
INPUT_TABLES = {
    "transactions": "feed_transaction_lines",
    "terminals": "feed_terminals",
    "blacklist": "feed_blacklist",
    "clients": "src_clients",
    "accounts": "src_accounts",
    "cards": "src_cards",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema, applied by position for operational tables."""
    path = f"{data_dir}/{name}.parquet"
    if name.startswith("src_"):
        return apply_schema_by_position(spark.read.parquet(path), TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the new input for the warehouse table `name`."""
    return read_table(spark, data_dir, INPUT_TABLES[name])


def read_history(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(HISTORY_TABLES)
) -> dict[str, DataFrame]:
    """Read the existing rows of the named warehouse tables. The blacklist starts empty and is skipped."""
    return {
        name: read_table(spark, data_dir, HISTORY_TABLES[name])
        for name in names
        if name in HISTORY_TABLES
    }


def read_bank(spark: SparkSession, data_dir: str) -> BankTables:
    """Read the dataset's warehouse tables, using the unvalidated blacklist feed as the blacklist."""
    return BankTables(
        **read_history(spark, data_dir),
        blacklist=read_input(spark, data_dir, "blacklist"),
    )


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the dataset's feed tables."""
    return Feeds(*(read_input(spark, data_dir, field.name) for field in fields(Feeds)))


def read_source_tables(spark: SparkSession, data_dir: str) -> SourceTables:
    """Read the dataset's copy of the operational tables."""
    return SourceTables(
        *(read_input(spark, data_dir, field.name) for field in fields(SourceTables))
    )
