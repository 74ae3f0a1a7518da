"""Backfill several business dates, as if each had been processed the following day."""

from datetime import date, timedelta

from cardwarden.plans.daily import RunResult, pending, run_daily
from cardwarden.rules.definitions import DEFAULT_THRESHOLDS, RuleThresholds
from cardwarden.sources.inputs import Feeds, SourceTables
from cardwarden.staging.feeds import validate_transactions
from cardwarden.warehouse.layout import Warehouse


def run_backfill(
    feeds: Feeds,
    sources: SourceTables,
    warehouse: Warehouse,
    *,
    limits: RuleThresholds = DEFAULT_THRESHOLDS
) -> list[RunResult]:
    """Run the daily pipeline once per pending business date, oldest first.

    Each run reads only the files dated up to its business date and uses the next day as its report
    date, so every hit is dated when it was first detectable. Completed dates are skipped. The
    operational tables have no historical snapshots, so they are loaded in the first run only.
    """
    results: list[RunResult] = []
    for day in get_pending_days(feeds, warehouse):
        run_sources = None if results else sources
        report_dt = day + timedelta(days=1)
        results.append(
            run_daily(
                feeds.up_to(day), run_sources, warehouse, report_dt, limits=limits
            )
        )
    return results


def get_pending_days(feeds: Feeds, warehouse: Warehouse) -> list[date]:
    """Return the business dates with valid transactions still to load, in ascending order."""
    file_checks = validate_transactions(pending(feeds, warehouse).transactions).verdicts
    days = file_checks.filter("accepted AND data_rows > 0").select("file_dt").distinct()
    return sorted(row.file_dt for row in days.collect())
