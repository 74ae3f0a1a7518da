"""Single-table load and maintenance jobs over a dataset directory. Loads return the full table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.business_dates import INTERIM_FILE_DATE, RUN_DATE
from cardwarden.functions.amounts import total
from cardwarden.functions.times import event_day
from cardwarden.operators.joins import join_null_safe
from cardwarden.session import run_concurrently
from cardwarden.sources.dataset import read_history, read_input, read_table
from cardwarden.staging.feeds import validate_terminals
from cardwarden.staging.refresh import refresh_table
from cardwarden.storage.days import DAY_COLUMN
from cardwarden.storage.scratch import materialize
from cardwarden.storage.table import ROWS_PER_FILE, publish
from cardwarden.warehouse.changes import build_terminal_versions, upsert_dimension
from cardwarden.warehouse.layout import Warehouse, open_warehouse
from cardwarden.warehouse.loads import load_table, new_transactions
from cardwarden.warehouse.maintenance import compact_fact, roll_back_files


def _stage_table(
    spark: SparkSession, data_dir: str, location: str | None, name: str
) -> Warehouse:
    """Return a warehouse with one table's history imported and its new input staged."""
    warehouse = open_warehouse(spark, location)
    history = read_history(spark, data_dir, [name])
    stage_input = partial(
        refresh_table, read_input(spark, data_dir, name), warehouse, name
    )
    run_concurrently(spark, [partial(warehouse.import_history, history), stage_input])
    return warehouse


def _load_and_read_table(
    spark: SparkSession, data_dir: str, location: str | None, name: str
) -> DataFrame:
    warehouse = _stage_table(spark, data_dir, location, name)
    load_table(warehouse, name)
    return warehouse.tables[name].read()


def load_transactions(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Append landed transactions to the day-partitioned fact table, keeping each ID's first row."""
    return _load_and_read_table(spark, data_dir, location, "transactions")


def load_terminals(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Upsert terminals from the daily snapshots."""
    return _load_and_read_table(spark, data_dir, location, "terminals")


def load_blacklist(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Merge the cumulative daily lists into one blacklist, keeping each passport's first entry."""
    return _load_and_read_table(spark, data_dir, location, "blacklist")


def load_clients(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Add new clients to the insert-only client dimension."""
    return _load_and_read_table(spark, data_dir, location, "clients")


def load_accounts(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Add new accounts to the insert-only account dimension."""
    return _load_and_read_table(spark, data_dir, location, "accounts")


def load_cards(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Add new cards to the insert-only card dimension."""
    return _load_and_read_table(spark, data_dir, location, "cards")


def upsert_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dt: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Upsert source clients into the dimension, applying updates such as passport renewals."""
    warehouse = _stage_table(spark, data_dir, location, "clients")
    clients = warehouse.tables["clients"]
    merged = upsert_dimension(
        warehouse.staging["clients"].read(), clients.read(), run_dt
    )
    published = publish(merged, "client_upsert", f"{warehouse.location}/control")
    clients.replace(published)
    return published


def terminal_history(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 terminal dimension, preserving history the standard load overwrites."""
    staged = validate_terminals(read_table(spark, data_dir, "feed_terminals")).accepted
    return publish(build_terminal_versions(staged), "terminal_history", location)


def batch_withdrawal(
    spark: SparkSession,
    data_dir: str,
    *,
    file_dt: date = INTERIM_FILE_DATE,
    location: str | None = None,
) -> DataFrame:
    """Load all transaction files, roll back those dated `file_dt`, and return the changes."""
    warehouse = open_warehouse(spark, location)
    if not warehouse.withdrawn_files.version():
        load_transactions(spark, data_dir, location=warehouse.location)
    return roll_back_files(
        warehouse, read_input(spark, data_dir, "transactions"), file_dt
    )


def fact_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_per_file: int = ROWS_PER_FILE,
    location: str | None = None,
) -> DataFrame:
    """Load the fact table by file date, compact it, and return row and file counts per day."""
    warehouse = _stage_table(spark, data_dir, location, "transactions")
    staged = warehouse.staging["transactions"].read()
    fact = warehouse.tables["transactions"]
    for (file_dt,) in sorted(staged.select("file_dt").distinct().collect()):
        fact.append(
            new_transactions(staged.filter(F.col("file_dt") == file_dt), fact.read())
        )
    counts_before = materialize(fact.file_counts(), "file-counts")
    compact_fact(warehouse, rows_per_file)
    by_day = fact.read().groupBy(event_day())
    daily_stats = by_day.agg(
        F.count("*").alias("transactions"), total("amt").alias("total_amt")
    )
    for column_name, counts in (
        ("files_before", counts_before),
        ("files_after", fact.file_counts()),
    ):
        renamed_counts = counts.select(DAY_COLUMN, "files").toDF(
            "event_day", column_name
        )
        daily_stats = join_null_safe(
            daily_stats, renamed_counts, ["event_day"], "inner"
        )
    return daily_stats
