"""Replay historical data through a streaming job to backtest it before deployment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.storage import files
from cardwarden.storage.parquet import create_writer
from cardwarden.storage.scratch import scratch_folder
from cardwarden.streaming.job import StreamJob


def assign_batch_by_hash(key: str, num_batches: int = 3) -> Column:
    """Assign rows to batches by hash, ignoring event time, so that most rows arrive late.

    Rows with the same `key` are assigned to the same batch.
    """
    return F.pmod(F.xxhash64(key), F.lit(num_batches))


def replay(
    job: StreamJob, df: DataFrame, batch_key: Column, whole: str | None = None
) -> DataFrame:
    """Replay `df` unchanged, one batch per `batch_key` value, and return the job's result.

    Batches arrive in lexicographic order of their keys. The job stops after each batch and resumes
    from its checkpoint for the next. Rows with the same value in column `whole` go to one file.
    """
    spark = df.sparkSession
    replay_dir = scratch_folder(spark, "replay")
    pending_dir = f"{replay_dir}/held"
    landing_dir = f"{replay_dir}/landing"
    partitioned = df.repartition(whole) if whole else df
    create_writer(partitioned.withColumn("delivery", batch_key)).partitionBy(
        "delivery"
    ).parquet(pending_dir)
    files.make_folder(spark, landing_dir)
    stream = spark.readStream.schema(df.schema).parquet(
        landing_dir, recursiveFileLookup=True
    )
    for batch_index, partition_name in enumerate(
        files.list_subfolders(spark, pending_dir)
    ):
        files.move(
            spark, f"{pending_dir}/{partition_name}", f"{landing_dir}/{batch_index}"
        )
        job.catch_up(stream)
    return job.result()
