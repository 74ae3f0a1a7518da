"""Streaming warehouse loads that process complete files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.schemas import COUNT, DATE, TERMINAL_ATTRIBUTES, TEXT, build_schema
from cardwarden.sources.text_lines import with_line_numbers
from cardwarden.staging.feeds import validate_terminals, validate_transactions
from cardwarden.staging.transactions import find_bad_lines
from cardwarden.storage.scratch import materialize
from cardwarden.streaming.job import StreamJob
from cardwarden.warehouse.layout import Warehouse
from cardwarden.warehouse.loads import new_transactions

LEDGER_SCHEMA = build_schema(
    file_name=TEXT, file_dt=DATE, status=TEXT, data_lines=COUNT, inserted=COUNT
)


class TransactionIngest(StreamJob):
    """Appends each landed transaction file to the fact table once and records it in a ledger.

    The input is either numbered lines or raw files from `stream_transaction_files`. Checkpointing
    ensures that a restart reads only new files. The warehouse's `consumed_files` and quarantine
    tables are shared with the daily run, so neither reprocesses files the other has loaded.
    """

    survives_new_checkpoint = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.location}/ingest")
        self.warehouse = warehouse
        self.fact = warehouse.tables["transactions"]
        self.ledger = self.table("ledger", LEDGER_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tag = self.tag(batch_id)
        consumed_files = self.warehouse.consumed_files
        lines = batch if "line_no" in batch.columns else with_line_numbers(batch)
        pending_lines = lines.join(
            consumed_files.read(before=tag), "file_name", "left_anti"
        )
        validation = validate_transactions(pending_lines)
        if validation.rejected_files:
            self.warehouse.quarantine.append(
                find_bad_lines(validation.rejected), tag=tag
            )
        new_rows = materialize(
            new_transactions(validation.accepted, self.fact.read(before=tag)), "fresh"
        )
        self.fact.append(new_rows, tag=tag)
        ledger_entries = validation.verdicts.join(
            new_rows.groupBy("file_name").count(), "file_name", "left"
        )
        self.ledger.append(
            ledger_entries.selectExpr(
                "file_name",
                "file_dt",
                "IF(accepted, 'loaded', 'rejected') AS status",
                "data_rows AS data_lines",
                "coalesce(count, 0) AS inserted",
            ),
            tag=tag,
        )
        loaded_files = validation.verdicts.filter("accepted").withColumn(
            "report_dt", F.lit(None)
        )
        consumed_files.append(loaded_files, tag=tag)

    def result(self) -> DataFrame:
        return self.ledger.read()


class TerminalUpsert(StreamJob):
    """Upserts terminals from snapshot files that may arrive out of order.

    Each stored row records its source file, so a stale or duplicate file never overwrites newer
    data. The stream must use a file source, with complete snapshots in each file. Every delivery
    of a snapshot is validated independently, and the result is written to `file_checks`.
    """

    survives_new_checkpoint = True

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.terminals = self.table("terminals", schemas.STAGED_TERMINALS)
        self.file_checks = self.table("file_checks", schemas.FILE_CHECKS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("delivered_in", F.col("_metadata.file_path"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tag = self.tag(batch_id)
        validation = validate_terminals(batch, ["delivered_in"])
        self.file_checks.append(validation.verdicts, tag=tag)
        last_seen_dt = F.expr("coalesce(update_dt, create_dt) AS seen")
        merged = (
            self.terminals.read(before=tag)
            .unionByName(validation.accepted)
            .groupBy("terminal_id")
            .agg(
                F.min("create_dt").alias("create_dt"),
                F.max(F.struct(last_seen_dt, "file_name", *TERMINAL_ATTRIBUTES)).alias(
                    "newest"
                ),
            )
            .selectExpr("*", "newest.*", "nullif(newest.seen, create_dt) AS update_dt")
        )
        self.terminals.replace(merged, tag=tag)

    def result(self) -> DataFrame:
        return self.terminals.read().select(schemas.TERMINALS.names)
