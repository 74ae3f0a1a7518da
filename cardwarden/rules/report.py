"""The fraud report: events by person, rule and time, with the date each was first detected."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.text import full_name
from cardwarden.operators.joins import join_null_safe
from cardwarden.rules.definitions import (
    ALL_RULES,
    DEFAULT_THRESHOLDS,
    RuleThresholds,
    Rule,
)
from cardwarden.rules.hits import RuleEvaluator
from cardwarden.sources.inputs import BankTables
from cardwarden.storage.table import Table

PERSON_COLUMNS = ("passport_num", "fio", "phone")
EVENT_COLUMNS = ("event_dt", *PERSON_COLUMNS, "event_type")


def find_fraud_events(
    bank: BankTables,
    rules: Collection[Rule] = ALL_RULES,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return rule hits as report events, identified by time and person rather than transaction.

    Events are deduplicated, except that each probing sequence keeps its own row. A hit without a
    client has a null passport and phone, and a name consisting of two spaces.
    """
    evaluator = RuleEvaluator(bank, rules, limits)
    return hits_to_events(evaluator, evaluator.hits(hop_details=()))


def hits_to_events(evaluator: RuleEvaluator, hits: DataFrame) -> DataFrame:
    """Convert a subset of the evaluator's hits to report events, as in `find_fraud_events`."""
    sequence_key = F.lit(None)
    if Rule.AMOUNT_PROBING in evaluator.rules:
        is_probing = F.col("event_type") == Rule.AMOUNT_PROBING.value
        sequence_key = F.when(is_probing, F.struct("trans_id", "client_id"))
    return (
        evaluator.with_clients(hits)
        .withColumns({"event_dt": F.col("trans_date"), "fio": full_name()})
        .select(*EVENT_COLUMNS, sequence_key.alias("sequence"))
        .distinct()
        .drop("sequence")
    )


def with_report_date(events: DataFrame, report_dt: date | None = None) -> DataFrame:
    """Add the `report_dt` column, defaulting to today."""
    return events.withColumn("report_dt", F.lit(report_dt or date.today()))


def filter_unreported_events(events: DataFrame, report: DataFrame) -> DataFrame:
    """Return the events not yet in `report`.

    The anti-join is null-safe; otherwise events with null fields would be appended on every run.
    """
    return join_null_safe(
        events, report.select(*EVENT_COLUMNS), EVENT_COLUMNS, "left_anti"
    )


def update_report(
    bank: BankTables,
    report: Table,
    report_dt: date | None = None,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
    tag: str = "",
) -> None:
    """Evaluate the full history and append new events in one write. Existing rows are unchanged."""
    events = find_fraud_events(bank, limits=limits)
    report.append(
        with_report_date(filter_unreported_events(events, report.read()), report_dt),
        tag=tag,
    )
