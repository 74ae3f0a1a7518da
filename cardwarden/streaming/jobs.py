"""Replay streaming jobs over a dataset directory. Each function returns the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.file_names import TRANSACTIONS_FEED, file_date
from cardwarden.sources.dataset import read_bank, read_history, read_table
from cardwarden.storage.scratch import scratch_folder
from cardwarden.streaming import activity, alerts, loads
from cardwarden.streaming.job import StreamJob
from cardwarden.streaming.replay import replay, assign_batch_by_hash
from cardwarden.warehouse.layout import open_warehouse


def _replay_transactions(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job,
        read_table(job.spark, data_dir, "fact_transactions"),
        assign_batch_by_hash("trans_id"),
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files incrementally by file date and return the ingestion ledger."""
    warehouse = open_warehouse(spark)
    warehouse.import_history(read_history(spark, data_dir, ["transactions"]))
    lines = read_table(spark, data_dir, "feed_transaction_lines")
    return replay(
        loads.TransactionIngest(warehouse), lines, file_date(TRANSACTIONS_FEED)
    )


def stream_terminal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshot files that may arrive out of order and return the current terminals."""
    job = loads.TerminalUpsert(spark, scratch_folder(spark, "terminal-upsert"))
    snapshots = read_table(spark, data_dir, "feed_terminals")
    return replay(job, snapshots, assign_batch_by_hash("file_name"), whole="file_name")


def stream_document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passport and expired-contract alerts raised from the transaction stream."""
    job = alerts.DocumentAlerts(
        read_bank(spark, data_dir), scratch_folder(spark, "documents")
    )
    return _replay_transactions(job, data_dir)


def stream_city_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-hop alerts raised from the transaction stream."""
    job = alerts.CityHopAlerts(
        read_bank(spark, data_dir), scratch_folder(spark, "city-hops")
    )
    return _replay_transactions(job, data_dir)


def stream_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount-probing alerts still active after all transactions are processed."""
    job = alerts.ProbingAlerts(
        read_bank(spark, data_dir), scratch_folder(spark, "probing")
    )
    return _replay_transactions(job, data_dir)


def stream_blacklist_rescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescreen stored transactions as passports are blacklisted and return the matches."""
    bank = read_bank(spark, data_dir)
    job = alerts.BlacklistRescreen(bank, scratch_folder(spark, "rescreen"))
    return replay(job, bank.blacklist, assign_batch_by_hash("file_name"))


def stream_city_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly transaction counts, rejections and turnover per city."""
    job = activity.CityHourlyMetrics(
        read_bank(spark, data_dir), scratch_folder(spark, "hourly")
    )
    return _replay_transactions(job, data_dir)


def stream_reject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards with three or more rejections in a 20-minute sliding window."""
    job = activity.RejectBursts(spark, scratch_folder(spark, "reject-bursts"))
    return _replay_transactions(job, data_dir)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's transactions using a 20-minute inactivity gap."""
    job = activity.CardSessions(spark, scratch_folder(spark, "card-sessions"))
    return _replay_transactions(job, data_dir)
