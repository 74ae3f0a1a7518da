"""Connect a streaming job to a warehouse and a directory of incoming Parquet files."""

from pyspark.sql import DataFrame

from cardwarden.schemas import FEED_BLACKLIST, FEED_TERMINALS, TRANSACTIONS
from cardwarden.streaming import activity, alerts, loads
from cardwarden.streaming.job import BankStreamJob, StreamJob
from cardwarden.warehouse.layout import Warehouse

# Maps each job name to its class and input schema.
STREAM_JOBS = {
    "document_alerts": (alerts.DocumentAlerts, TRANSACTIONS),
    "city_hop": (alerts.CityHopAlerts, TRANSACTIONS),
    "amount_probing": (alerts.ProbingAlerts, TRANSACTIONS),
    "blacklist_rescreen": (alerts.BlacklistRescreen, FEED_BLACKLIST),
    "city_hourly": (activity.CityHourlyMetrics, TRANSACTIONS),
    "reject_bursts": (activity.RejectBursts, TRANSACTIONS),
    "card_sessions": (activity.CardSessions, TRANSACTIONS),
    "terminal_upsert": (loads.TerminalUpsert, FEED_TERMINALS),
}


def create_stream_job(
    name: str, warehouse: Warehouse, input_dir: str
) -> tuple[StreamJob, DataFrame]:
    """Create a job and its input stream. Its tables go under the warehouse's `streams/<name>`.

    The job uses a snapshot of the dimensions taken at creation; recreate it to pick up later
    loads. Sequence-based rules also read the current stored transactions on every batch.
    """
    job_class, schema = STREAM_JOBS[name]
    spark = warehouse.spark
    location = f"{warehouse.location}/streams/{name}"
    if issubclass(job_class, alerts.SequenceAlerts):
        job = job_class(
            warehouse.read(), location, history=warehouse.tables["transactions"]
        )
    else:
        job = job_class(
            warehouse.read() if issubclass(job_class, BankStreamJob) else spark,
            location,
        )
    return job, spark.readStream.schema(schema).parquet(input_dir)
