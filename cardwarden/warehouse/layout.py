"""Table definitions and storage layout for a warehouse location."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardwarden import schemas
from cardwarden.session import run_concurrently
from cardwarden.sources.inputs import BankTables
from cardwarden.storage.export import export_table
from cardwarden.storage.scratch import scratch_folder
from cardwarden.storage.table import Table

STAGED_FEEDS = {
    "transactions": schemas.STAGED_TRANSACTIONS,
    "terminals": schemas.STAGED_TERMINALS,
    "blacklist": schemas.STAGED_BLACKLIST,
}
PRIMARY_KEYS = {
    "transactions": "trans_id",
    "terminals": "terminal_id",
    "blacklist": "passport_num",
    "clients": "client_id",
    "accounts": "account_num",
    "cards": "card_num",
}


class Warehouse:
    """Six staging tables, six warehouse tables and the fraud report, plus their control tables.

    `staging` holds the current run's accepted inputs and `tables` holds the data loaded by all
    runs, both keyed by table name. The control tables provide the audit trail: `file_checks`,
    `source_checks` and `quarantine` cover the latest run, `consumed_files` and `run_log` cover all
    runs, and `withdrawn_files` and `withdrawals` record rolled-back files and the resulting changes.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.staging = {
            name: self._table(f"staging/{name}", schema)
            for name, schema in {**STAGED_FEEDS, **schemas.SOURCE_TABLES}.items()
        }
        self.tables = {
            "transactions": self._table(
                "warehouse/transactions",
                schemas.TRANSACTIONS,
                "trans_date",
                origin="file_name",
            ),
            "terminals": self._table("warehouse/terminals", schemas.TERMINALS),
            "blacklist": self._table("warehouse/blacklist", schemas.BLACKLIST),
            "clients": self._table("warehouse/clients", schemas.CLIENTS),
            "accounts": self._table("warehouse/accounts", schemas.ACCOUNTS),
            "cards": self._table("warehouse/cards", schemas.CARDS),
        }
        self.report = self._table(
            "report/fraud_report", schemas.FRAUD_REPORT, "event_dt"
        )
        self.file_checks = {
            name: self._table(f"control/{name}_checks", schemas.FILE_CHECKS)
            for name in STAGED_FEEDS
        }
        self.source_checks = {
            name: self._table(f"control/{name}_checks", schemas.SOURCE_CHECKS)
            for name in schemas.SOURCE_TABLES
        }
        self.quarantine = self._table("control/quarantine", schemas.BAD_LINES)
        self.consumed_files = self._table(
            "control/consumed_files", schemas.CONSUMED_FILES
        )
        self.run_log = self._table("control/run_log", schemas.RUN_LOG)
        self.withdrawn_files = self._table(
            "control/withdrawn_files", schemas.WITHDRAWN_FILES
        )
        self.withdrawals = self._table("control/withdrawals", schemas.WITHDRAWALS)
        self.staging_marks = f"{self.location}/control/staging_marks"
        self.published = f"{self.location}/published"

    def _table(
        self,
        folder: str,
        schema: StructType,
        date_col: str | None = None,
        origin: str | None = None,
    ) -> Table:
        return Table(self.spark, f"{self.location}/{folder}", schema, date_col, origin)

    def data_tables(self) -> dict[tuple[str, str], Table]:
        """Return the thirteen business data tables, keyed by layer and name."""
        return {
            **{("staging", name): table for name, table in self.staging.items()},
            **{("warehouse", name): table for name, table in self.tables.items()},
            ("report", "fraud_report"): self.report,
        }

    def create(self) -> None:
        """Create any missing data tables, leaving existing tables unchanged."""
        run_concurrently(
            self.spark, [table.create for table in self.data_tables().values()]
        )

    def import_history(self, history: Mapping[str, DataFrame]) -> None:
        """Backfill the named warehouse tables with historical rows, skipping existing keys."""

        def import_table(name: str) -> None:
            table = self.tables[name]
            new_rows = history[name].join(table.read(), PRIMARY_KEYS[name], "left_anti")
            table.append(new_rows, tag="imported")

        run_concurrently(self.spark, [partial(import_table, name) for name in history])

    def read(self) -> BankTables:
        """Return a snapshot of the warehouse tables that is unaffected by later writes."""
        return BankTables(**{name: table.read() for name, table in self.tables.items()})

    def publish(self) -> None:
        """Refresh the exports of the six warehouse tables and the report under `published`."""
        tables = {**self.tables, "fraud_report": self.report}
        exports = (
            partial(export_table, table, self.published, name)
            for name, table in tables.items()
        )
        run_concurrently(self.spark, exports)

    def register_views(self) -> None:
        """Register the data tables as temporary views named `<layer>_<table>`."""
        for (layer, name), table in self.data_tables().items():
            table.read().createOrReplaceTempView(f"{layer}_{name}")


def open_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """Open the warehouse at `location`, defaulting to a new warehouse in scratch space."""
    return Warehouse(spark, location or scratch_folder(spark, "warehouse"))
