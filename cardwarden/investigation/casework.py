"""Summaries, cases, rankings and review samples of fraud hits for analysts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.amounts import is_successful, successful_amount, total
from cardwarden.functions.times import event_day
from cardwarden.operators.sampling import stratified_sample
from cardwarden.operators.sessions import merge_sessions
from cardwarden.rules.definitions import Rule
from cardwarden.rules.report import PERSON_COLUMNS

CASE_GAP_SECONDS = 24 * 3600


def summarize_daily_hits(events: DataFrame) -> DataFrame:
    """Count report rows, distinct persons and persons new to the rule, per day and rule.

    Rows are pre-aggregated by person and day, so each window partition has at most one row per day.
    """
    person_days = events.groupBy(
        *PERSON_COLUMNS, "event_type", event_day("event_dt")
    ).count()
    first_day = F.min("event_day").over(
        Window.partitionBy(*PERSON_COLUMNS, "event_type")
    )
    return (
        person_days.withColumn("is_first", F.col("event_day") == first_day)
        .groupBy("event_day", "event_type")
        .agg(
            F.sum("count").alias("hits"),
            F.count("*").alias("persons"),
            F.count_if("is_first").alias("new_persons"),
        )
    )


def group_events_into_cases(
    events: DataFrame, gap_seconds: int = CASE_GAP_SECONDS
) -> DataFrame:
    """Sessionize each person's timestamped report rows into cases, across all rules.

    A gap longer than `gap_seconds` starts a new case.
    """
    intervals = events.filter("event_dt IS NOT NULL").selectExpr(
        *PERSON_COLUMNS,
        "event_dt AS first_time",
        "event_dt AS last_time",
        "1 AS hits",
        "shiftleft(1, event_type) AS rules",
    )
    aggregations = [F.sum("hits").alias("hits"), F.bit_or("rules").alias("rules")]
    event_types = [
        F.expr(f"IF(getbit(rules, {rule.value}) = 1, '{rule.value}', NULL)")
        for rule in Rule
    ]
    return merge_sessions(intervals, PERSON_COLUMNS, gap_seconds, aggregations).select(
        *PERSON_COLUMNS,
        F.col("first_time").alias("first_event"),
        F.col("last_time").alias("last_event"),
        "hits",
        F.concat_ws(",", *event_types).alias("event_types"),
    )


def rank_clients(hits: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top clients by number of rules hit, then by successful flagged amount."""
    per_transaction = (
        hits.filter("client_id IS NOT NULL")
        .groupBy("client_id", "trans_id", successful_amount().alias("let_through"))
        .agg(F.expr("bit_or(shiftleft(1, event_type)) AS rules"))
    )
    per_client = per_transaction.groupBy("client_id").agg(
        F.bit_count(F.bit_or("rules")).alias("rule_count"),
        F.count("*").alias("flagged"),
        total("let_through").alias("exposure"),
    )
    sort_order = [F.desc("rule_count"), F.desc("exposure"), "client_id"]
    rank_no = F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no")
    top_clients = per_client.orderBy(*sort_order).limit(top_n)
    return top_clients.select("client_id", rank_no, "rule_count", "flagged", "exposure")


def measure_rule_overlap(flagged: DataFrame) -> DataFrame:
    """Aggregate counts and amounts per combination of rule flags, including unflagged rows."""
    return flagged.groupBy(*(rule.flag for rule in Rule)).agg(
        F.count("*").alias("transactions"),
        F.count_if(is_successful()).alias("successes"),
        total(successful_amount()).alias("success_amt"),
    )


def sample_hits(
    hits: DataFrame, samples_per_rule: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of each rule's hits, weighted to estimate precision."""
    flagged = hits.select("event_type", "trans_id").distinct()
    return stratified_sample(flagged, "event_type", "trans_id", samples_per_rule, seed)
