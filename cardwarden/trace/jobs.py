"""Jobs that run each step of the daily pipeline over a dataset directory, in execution order.

Each job calls the same code as the daily run and stops after its step, so its output matches the
next step's input.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.business_dates import REPORT_DATE
from cardwarden.functions.text import normalize_card_num, full_name
from cardwarden.functions.times import (
    TIME_ORDER,
    micros_to_seconds,
    event_day,
    to_micros,
)
from cardwarden.investigation.hop_analysis import count_conflicts
from cardwarden.operators.frames import union_all
from cardwarden.operators.joins import filter_new_keys
from cardwarden.operators.lookups import lookup_from_table
from cardwarden.operators.windows import with_lags_and_running_sums
from cardwarden.plans.census import count_table_rows
from cardwarden.rules import amount_probing, city_hop, documents, links, report
from cardwarden.rules.definitions import DOCUMENT_RULES
from cardwarden.rules.definitions import DEFAULT_THRESHOLDS as LIMITS
from cardwarden.rules.hits import find_hits
from cardwarden.sources import dataset, landing
from cardwarden.sources.dataset import read_bank, read_input, read_table
from cardwarden.staging import feeds
from cardwarden.staging.refresh import refresh_staging
from cardwarden.staging.transactions import parse_lines
from cardwarden.warehouse import loads
from cardwarden.warehouse.layout import PRIMARY_KEYS, Warehouse, open_warehouse


def file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed and business date parsed from each landed or archived file name."""
    tables = [*vars(dataset.read_feeds(spark, data_dir)).values()]
    tables.append(read_table(spark, data_dir, "archive_workbooks"))
    return landing.with_feed_and_date(
        union_all(df.select("file_name") for df in tables).distinct()
    )


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount text and parsed amount for each landed data line."""
    parsed = parse_lines(read_input(spark, data_dir, "transactions")).filter("is_data")
    return parsed.select("file_name", "line_no", "amount_text", "amt")


def stamped_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dated terminal snapshots before key validation, including those it rejects."""
    snapshots = feeds.with_snapshot_dates(read_input(spark, data_dir, "terminals"))
    return snapshots.select(schemas.STAGED_TERMINALS.names)


def landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted transactions in the fact table schema, before deduplication by ID."""
    validation = feeds.validate_transactions(
        read_input(spark, data_dir, "transactions")
    )
    return validation.accepted.select(schemas.TRANSACTIONS.names)


def _stage_all_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = open_warehouse(spark)
    refresh_staging(
        {name: read_input(spark, data_dir, name) for name in dataset.INPUT_TABLES},
        warehouse,
    )
    return warehouse


def staged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the six staging tables after a refresh."""
    return (
        count_table_rows(_stage_all_tables(spark, data_dir))
        .filter("layer = 'staging'")
        .drop("layer")
    )


def unseen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged keys not yet loaded, for each warehouse table with historical data."""
    staging = _stage_all_tables(spark, data_dir).staging
    return union_all(
        filter_new_keys(staging[name].read(), stored, PRIMARY_KEYS[name])
        .select(
            F.lit(name).alias("table_name"),
            F.col(PRIMARY_KEYS[name]).alias("key_value"),
        )
        .distinct()
        for name, stored in dataset.read_history(spark, data_dir).items()
    )


def appended_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the new transactions to a day-partitioned fact table and read them back."""
    staged = feeds.validate_transactions(
        read_input(spark, data_dir, "transactions")
    ).accepted
    fact = open_warehouse(spark).tables["transactions"]
    fact.append(
        loads.new_transactions(staged, read_table(spark, data_dir, "fact_transactions"))
    )
    return fact.read()


def known_terminals_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing terminals after applying updates from the snapshots."""
    stored = read_table(spark, data_dir, "dim_terminals")
    staged = feeds.validate_terminals(read_input(spark, data_dir, "terminals")).accepted
    return loads.merge_terminals(
        staged.join(stored, "terminal_id", "left_semi"), stored
    )


def overwritten_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing terminals changed by the snapshots, even if only `update_dt` changed."""
    updated = known_terminals_after_update(spark, data_dir)
    return updated.subtract(read_table(spark, data_dir, "dim_terminals"))


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction history as the rules read it from the day-partitioned fact table."""
    warehouse = open_warehouse(spark)
    warehouse.import_history(dataset.read_history(spark, data_dir, ["transactions"]))
    return warehouse.tables["transactions"].read()


def transaction_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per calendar day, which is also the fact table's partition key."""
    transactions = read_table(spark, data_dir, "fact_transactions")
    return transactions.groupBy(event_day()).agg(F.count("*").alias("transactions"))


def card_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw card number with its normalized join key and transaction count."""
    transactions = read_table(spark, data_dir, "fact_transactions")
    return transactions.groupBy("card_num", normalize_card_num()).agg(
        F.count("*").alias("transactions")
    )


def client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's full name as formatted in the report."""
    return read_table(spark, data_dir, "dim_clients").select("client_id", full_name())


def client_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client with a flag indicating whether their passport is blacklisted."""
    screened = links.flag_blacklisted_clients(read_bank(spark, data_dir))
    return screened.select("client_id", "passport_num", "blacklisted")


def transaction_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with every matching stored card number, or null if unmatched."""
    bank = read_bank(spark, data_dir)
    card_lookup = lookup_from_table(bank.cards.select(normalize_card_num(), "card_num"))
    joined = links.join_card_holders(bank.transactions, card_lookup)
    return joined.select("trans_id", "card", "card_num")


def transaction_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's card, account and client, with nulls where a join has no match."""
    joined = links.join_client_details(
        read_bank(spark, data_dir), "card_num", "account_num"
    )
    return joined.select("trans_id", "card_num", "account_num", "client_id")


def transaction_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its terminal's current city, or null if unknown."""
    bank = read_bank(spark, data_dir)
    joined = links.with_terminal(bank.transactions, bank.terminals)
    return joined.select("trans_id", "terminal", "terminal_city")


def expired_document_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made after a passport or contract expired, with the expiry dates."""
    bank = read_bank(spark, data_dir)
    joined = links.join_client_details(
        bank, "card_num", "passport_valid_to", "valid_to"
    )
    expired = joined.filter(
        documents.is_expired_passport() | documents.is_expired_account()
    )
    return expired.select(
        "trans_id", "card_num", event_day(), "passport_valid_to", "valid_to"
    )


def hop_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seconds from each use of a known card to its nearest use in another city, or null."""
    bank = read_bank(spark, data_dir)
    with_city, sample = city_hop.locate_with_sample(bank)
    gaps = city_hop.with_hop_gap(with_city, sample=sample)
    gap_seconds = micros_to_seconds(F.col("hop_gap")).alias("gap_seconds")
    return links.filter_known_cards(gaps, bank.cards, sample).select(
        "trans_id", gap_seconds
    )


def hop_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions flagged by the city-hop rule, before they are joined to clients."""
    hops = city_hop.find_known_card_hops(read_bank(spark, data_dir), LIMITS.hop_seconds)
    return hops.select("trans_id", "card", "trans_date", "city")


def conflicts_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicting transaction pairs per card without materializing the pairs."""
    return count_conflicts(read_bank(spark, data_dir))


def _read_timestamped_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.join_client_details(read_bank(spark, data_dir)).filter(
        "trans_date IS NOT NULL"
    )


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = _read_timestamped_links(spark, data_dir)
    return amount_probing.with_previous_attempts(
        transactions, LIMITS.probing_rejections
    )


def attempt_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each client's timestamped transactions in the order the amount-probing rule uses."""
    transactions = _read_timestamped_links(spark, data_dir).withColumn(
        "micros", to_micros()
    )
    numbered = with_lags_and_running_sums(
        transactions, ["client_id"], TIME_ORDER, running_sums={"place": F.lit(1)}
    )
    return numbered.select("client_id", "place", "trans_id")


def earlier_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts of each transaction's preceding attempts, or null where not rejected."""
    attempts = _read_attempts(spark, data_dir)
    return attempts.select(
        "client_id", "trans_id", attempts.colRegex(r"`declined_\d+`")
    )


def attempt_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds elapsed since the client's previous attempt."""
    gap_seconds = micros_to_seconds(F.expr("micros - micros_1")).alias("gap_seconds")
    return _read_attempts(spark, data_dir).select("client_id", "trans_id", gap_seconds)


def attempt_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration in seconds that the amount-probing rule compares with its time limit."""
    span_seconds = micros_to_seconds(
        F.expr(f"micros - micros_{LIMITS.probing_rejections}")
    )
    return _read_attempts(spark, data_dir).select(
        "client_id", "trans_id", span_seconds.alias("span_seconds")
    )


def probing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions flagged by the amount-probing rule."""
    completes_sequence = amount_probing.completes_probing_sequence(
        LIMITS.probing_rejections, LIMITS.probing_seconds
    )
    hits = _read_attempts(spark, data_dir).filter(completes_sequence)
    return hits.select("client_id", "trans_id", "trans_date", "amt")


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits from all four rules, by transaction and client."""
    hits = find_hits(read_bank(spark, data_dir))
    return hits.select("event_type", "trans_id", "trans_date", "client_id")


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document rule's hits, deduplicated by person and timestamp."""
    return report.find_fraud_events(read_bank(spark, data_dir), DOCUMENT_RULES)


def reported_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct persons reported under each rule."""
    events = report.find_fraud_events(read_bank(spark, data_dir))
    return events.select(*report.PERSON_COLUMNS, "event_type").distinct()


def events_from_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that would not be reported without the landed blacklist."""
    bank = read_bank(spark, data_dir)
    without_blacklist = replace(bank, blacklist=bank.blacklist.filter("false"))
    return report.filter_unreported_events(
        *(
            report.find_fraud_events(tables, DOCUMENT_RULES)
            for tables in (bank, without_blacklist)
        )
    )


def detection_delays(
    spark: SparkSession, data_dir: str, *, report_dt: date = REPORT_DATE
) -> DataFrame:
    """Count each rule's hits by the number of days between the event and the report date."""
    events = report.with_report_date(
        report.find_fraud_events(read_bank(spark, data_dir)), report_dt
    )
    delay_days = F.datediff("report_dt", event_day("event_dt")).alias("days_after")
    return events.groupBy("report_dt", "event_type", delay_days).agg(
        F.count("*").alias("hits")
    )
