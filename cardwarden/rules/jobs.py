"""Job entry points that run the fraud rules on a dataset directory."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.business_dates import HOLDOUT_START, REPORT_DATE
from cardwarden.functions.times import start_of_day
from cardwarden.rules.definitions import Rule
from cardwarden.rules.hits import find_hits, flag_transactions
from cardwarden.rules.links import enrich
from cardwarden.rules.report import with_report_date, find_fraud_events, update_report
from cardwarden.sources.dataset import read_bank
from cardwarden.warehouse.layout import open_warehouse


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its card, account, client, city and blacklist flag."""
    return enrich(read_bank(spark, data_dir))


def fraud_bad_passport(
    spark: SparkSession, data_dir: str, *, report_dt: date = REPORT_DATE
) -> DataFrame:
    """Rule 1: find transactions made with a blacklisted or expired passport."""
    return with_report_date(
        find_fraud_events(read_bank(spark, data_dir), [Rule.BAD_PASSPORT]), report_dt
    )


def fraud_expired_account(
    spark: SparkSession, data_dir: str, *, report_dt: date = REPORT_DATE
) -> DataFrame:
    """Rule 2: find transactions made on an account whose contract has expired."""
    return with_report_date(
        find_fraud_events(read_bank(spark, data_dir), [Rule.EXPIRED_ACCOUNT]), report_dt
    )


def fraud_city_hop(
    spark: SparkSession, data_dir: str, *, report_dt: date = REPORT_DATE
) -> DataFrame:
    """Rule 3: find transactions on the same card in different cities within an hour."""
    return with_report_date(
        find_fraud_events(read_bank(spark, data_dir), [Rule.CITY_HOP]), report_dt
    )


def fraud_amount_probing(
    spark: SparkSession, data_dir: str, *, report_dt: date = REPORT_DATE
) -> DataFrame:
    """Rule 4: find successes after three rejections with decreasing amounts within 20 minutes."""
    return with_report_date(
        find_fraud_events(read_bank(spark, data_dir), [Rule.AMOUNT_PROBING]), report_dt
    )


def fraud_transaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction ID with flags for the rules that it triggers."""
    bank = read_bank(spark, data_dir)
    return flag_transactions(bank.transactions.select("trans_id"), find_hits(bank))


def fraud_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dt: date = REPORT_DATE,
    location: str | None = None,
) -> DataFrame:
    """Append new hits from all four rules to the stored report and return it."""
    report = open_warehouse(spark, location).report
    update_report(read_bank(spark, data_dir), report, report_dt)
    return report.read()


def fraud_report_append(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_dt: date = HOLDOUT_START,
    report_dt: date = REPORT_DATE,
    location: str | None = None,
) -> DataFrame:
    """Build the report incrementally with runs on `earlier_dt`, `report_dt` and the next day.

    The first run reads only the transactions before `earlier_dt`, so each row is dated when it was
    first detectable. The last run has no new input and is a no-op.
    """
    bank = read_bank(spark, data_dir)
    report = open_warehouse(spark, location).report
    earlier_transactions = bank.transactions.filter(
        F.col("trans_date") < start_of_day(earlier_dt)
    )
    update_report(replace(bank, transactions=earlier_transactions), report, earlier_dt)
    update_report(bank, report, report_dt)
    update_report(bank, report, report_dt + timedelta(days=1))
    return report.read()
