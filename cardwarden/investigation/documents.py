"""Passport and account contract analyses that supplement the two document rules."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.amounts import successful_amount, total
from cardwarden.functions.times import event_day, is_expired
from cardwarden.operators.frames import union_all
from cardwarden.operators.joins import join_null_safe
from cardwarden.operators.lookups import materialize_lookup
from cardwarden.rules.links import build_card_holders, get_owner_transactions, with_card
from cardwarden.schemas import AMOUNT_SUM
from cardwarden.sources.inputs import BankTables, SourceTables

# Maps each document kind to its holder id column and its expiry date (last valid day) column.
DOCUMENT_COLUMNS = {
    "passport": ("client_id", "passport_valid_to"),
    "account": ("account_num", "valid_to"),
}


def summarize_blacklist_activity(bank: BankTables, entries: DataFrame) -> DataFrame:
    """Summarize each blacklisted client's transactions before and since the blacklist entry date.

    `entries` must have one row per passport. A transaction counts as `undated` if its date or the
    entry date is null.
    """
    blacklisted = bank.clients.join(
        entries.select("passport_num", "entry_dt"), "passport_num"
    )
    holders = build_card_holders(bank.cards, bank.accounts, blacklisted)
    is_since_entry = event_day() >= F.col("entry_dt")
    activity = (
        get_owner_transactions(bank.transactions, holders, "client_id", "entry_dt")
        .groupBy("client_id")
        .agg(
            F.count_if(~is_since_entry).alias("before_count"),
            F.count_if(is_since_entry).alias("after_count"),
            F.count_if(is_since_entry.isNull()).alias("undated_count"),
            total(F.when(is_since_entry, successful_amount())).alias("after_amt"),
        )
    )
    return (
        blacklisted.select("client_id", "passport_num", "entry_dt")
        .join(activity, "client_id", "left")
        .fillna(0, ["before_count", "after_count", "undated_count"])
        .withColumn("after_amt", F.coalesce("after_amt", F.lit(0).cast(AMOUNT_SUM)))
    )


def find_expiry_mismatches(bank: BankTables, sources: SourceTables) -> DataFrame:
    """Find transactions whose expiry status differs between the warehouse and the source tables.

    A card counts as expired once any linked document is, so each side is aggregated to the card's
    earliest expiry date. Only the few cards whose dates differ are joined to the transactions.
    """
    expiry_by_side = {
        "stored": _get_earliest_expiry(bank.cards, bank.accounts, bank.clients),
        "current": _get_earliest_expiry(
            sources.cards, sources.accounts, sources.clients
        ),
    }
    stored, current = (
        df.withColumnRenamed("last_day", side) for side, df in expiry_by_side.items()
    )
    mismatched_cards = stored.join(current, ["card", "reason"], "full").filter(
        "NOT stored <=> current"
    )
    mismatch_type = F.when(is_expired("stored"), "false_alarm").otherwise("missed")
    return (
        materialize_lookup(mismatched_cards, "disputed-cards")
        .join_to(with_card(bank.transactions), "card")
        .filter(is_expired("stored") != is_expired("current"))
        .select("trans_id", "reason", mismatch_type.alias("verdict"))
    )


def _get_earliest_expiry(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return the earliest expiry date (`last_day`) per card and document kind.

    Each table is aggregated to one row per key before the next join, so duplicate keys in a source
    cannot cause join fan-out.
    """
    min_expiry_aggs = [F.min(kind).alias(kind) for kind in DOCUMENT_COLUMNS]
    per_client = (
        clients.dropna(subset="client_id")
        .groupBy(F.col("client_id").alias("client"))
        .agg(F.min("passport_valid_to").alias("passport"))
    )
    per_account = (
        join_null_safe(
            accounts.dropna(subset="account_num"), per_client, ["client"], "left"
        )
        .withColumnRenamed("valid_to", "account")
        .groupBy("account_num")
        .agg(*min_expiry_aggs)
    )
    return (
        join_null_safe(with_card(cards), per_account, ["account_num"], "inner")
        .groupBy("card")
        .agg(*min_expiry_aggs)
        .unpivot("card", list(DOCUMENT_COLUMNS), "reason", "last_day")
    )


def find_expiring_documents(
    bank: BankTables, as_of: date, days_ahead: int = 30
) -> DataFrame:
    """Find passports and contracts expiring within `days_ahead` days, with their card activity."""

    def select_expiring(df: DataFrame, kind: str, *extra_cols: str) -> DataFrame:
        holder_col, expiry_col = DOCUMENT_COLUMNS[kind]
        expires_soon = F.col(expiry_col).between(
            as_of, as_of + timedelta(days=days_ahead)
        )
        return df.filter(expires_soon).selectExpr(
            f"'{kind}' AS kind",
            f"{holder_col} AS holder_id",
            f"{expiry_col} AS valid_to",
            *extra_cols,
        )

    holders = build_card_holders(bank.cards, bank.accounts, bank.clients)
    affected_cards = union_all(
        select_expiring(holders, kind, "card") for kind in DOCUMENT_COLUMNS
    )
    activity = (
        get_owner_transactions(bank.transactions, affected_cards, "holder_id", "kind")
        .groupBy("kind", "holder_id")
        .agg(F.count("*").alias("transactions"), F.max("trans_date").alias("last_used"))
    )
    documents = select_expiring(bank.clients, "passport").unionByName(
        select_expiring(bank.accounts, "account")
    )
    return (
        documents.withColumn("days_left", F.datediff("valid_to", F.lit(as_of)))
        .join(activity, ["kind", "holder_id"], "left")
        .fillna({"transactions": 0})
    )
