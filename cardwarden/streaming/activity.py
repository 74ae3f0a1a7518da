"""Streaming transaction aggregates: hourly city metrics, rejection bursts and card sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.amounts import (
    activity_totals,
    merge_activity_totals,
    rejected,
    successful_amount,
)
from cardwarden.functions.times import event_day
from cardwarden.operators.sessions import (
    IS_SINGLETON,
    aggregate_sessions,
    merge_by_time_bucket,
    assign_session_ids,
)
from cardwarden.rules.links import with_card, with_terminal
from cardwarden.schemas import AMOUNT, AMOUNT_SUM, COUNT, TEXT, TIME, build_schema
from cardwarden.sources.inputs import BankTables
from cardwarden.storage.days import affected_days_filter
from cardwarden.streaming.job import BankStreamJob, StreamJob
from cardwarden.streaming.state import MergeOnReadTable

METRIC_TYPES = {"transactions": COUNT, "rejections": COUNT, "success_amt": AMOUNT_SUM}
HOURLY_METRICS_SCHEMA = build_schema(
    hour_start=TIME, terminal_city=TEXT, **METRIC_TYPES
)
SESSIONS_SCHEMA = build_schema(
    card=TEXT, first_time=TIME, last_time=TIME, **METRIC_TYPES
)
BURSTS_SCHEMA = build_schema(
    card=TEXT, window_start=TIME, rejections=COUNT, max_amt=AMOUNT, min_amt=AMOUNT
)


class CityHourlyMetrics(BankStreamJob):
    """Aggregate transactions, rejections and turnover by hour and city (null if unknown)."""

    def __init__(self, bank: BankTables, location: str):
        super().__init__(bank, location)
        self.figures = MergeOnReadTable(
            self,
            "figures",
            HOURLY_METRICS_SCHEMA,
            ["hour_start", "terminal_city"],
            day_of="hour_start",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hourly_window = F.window("trans_date", "1 hour")
        return stream_df.filter("trans_date IS NOT NULL").withColumn(
            "hour_start", hourly_window.start
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_terminal(batch_df, self.bank.terminals)
        batch_metrics_df = enriched_df.groupBy(*self.figures.keys).agg(
            *activity_totals()
        )
        self.figures.accumulate(batch_id, batch_metrics_df, merge_activity_totals())

    def result(self) -> DataFrame:
        return self.figures.read()


class RejectBursts(StreamJob):
    """Detect cards with repeated rejections in a sliding window, whether or not a success follows.

    A record can arrive weeks late and still complete a burst, so counts are kept for every window.
    They are partitioned by day, and each batch reads and updates only the ones it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_rejections: int = 3,
        window_duration: str = "20 minutes",
        slide_duration: str = "5 minutes",
    ):
        super().__init__(spark, location)
        self.min_rejections = min_rejections
        self.window = F.window("trans_date", window_duration, slide_duration)
        self.windows = MergeOnReadTable(
            self,
            "windows",
            BURSTS_SCHEMA,
            ["card", "window_start"],
            day_of="window_start",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_card(stream_df)
            .filter(rejected() & F.expr("card IS NOT NULL AND trans_date IS NOT NULL"))
            .withColumn("window_start", self.window.start)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        row_metrics_df = batch_df.selectExpr(
            "*", "1 AS rejections", "amt AS max_amt", "amt AS min_amt"
        )
        agg_exprs = [
            F.sum("rejections").alias("rejections"),
            F.max("max_amt").alias("max_amt"),
            F.min("min_amt").alias("min_amt"),
        ]
        batch_metrics_df = row_metrics_df.groupBy(*self.windows.keys).agg(*agg_exprs)
        self.windows.accumulate(batch_id, batch_metrics_df, agg_exprs)

    def result(self) -> DataFrame:
        return self.windows.read().filter(F.col("rejections") >= self.min_rejections)


class CardSessions(StreamJob):
    """Sessionize each card's transactions by inactivity gap. A late record can merge two sessions.

    Only session aggregates are stored, not their transactions, with one segment per session and
    day. Each batch therefore reads only its own day partitions and updates only the segments
    within the gap of its records.
    """

    def __init__(self, spark: SparkSession, location: str, gap_seconds: int = 1200):
        super().__init__(spark, location)
        self.gap_seconds = gap_seconds
        self.sessions = MergeOnReadTable(
            self,
            "sessions",
            SESSIONS_SCHEMA,
            ["card", "first_time", "last_time"],
            day_of="last_time",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_card(stream_df)
            .filter("card IS NOT NULL AND trans_date IS NOT NULL")
            .select(
                "card",
                F.col("trans_date").alias("first_time"),
                F.col("trans_date").alias("last_time"),
                F.lit(1).alias("transactions"),
                F.when(rejected(), 1).otherwise(0).alias("rejections"),
                successful_amount().alias("success_amt"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["card", "event_day"]
        day_col = event_day("last_time")
        gap_seconds = self.gap_seconds
        agg_exprs = merge_activity_totals()
        new_segments_df = merge_by_time_bucket(
            batch_df.select("*", day_col), keys, gap_seconds, agg_exprs
        )
        stored_segments_df = self.sessions.read(
            days=affected_days_filter(batch_df, "last_time"), before=batch_id
        )
        segments_df = stored_segments_df.select(
            "*", day_col, F.lit(True).alias("stored")
        ).unionByName(new_segments_df.withColumn("stored", F.lit(False)))
        affected_df = assign_session_ids(segments_df, keys, gap_seconds).filter(
            f"NOT (stored AND {IS_SINGLETON})"
        )
        merged_df = aggregate_sessions(affected_df, keys, agg_exprs)
        self.sessions.revise(
            batch_id, merged_df, withdrawn=affected_df.filter("stored")
        )

    def result(self) -> DataFrame:
        segments_df = assign_session_ids(
            self.sessions.read_grouped("card"), ["card"], self.gap_seconds
        )
        return aggregate_sessions(segments_df, ["card"], merge_activity_totals())
