"""Join transactions to the card, account, client and terminal dimensions.

Referential integrity is not enforced and null join keys never match. Card numbers are trimmed
before joining, so stored numbers that differ only in padding all match the same transaction.

The card, account and client dimensions are joined first, so the transactions go through one join
instead of three. Small dimensions are broadcast; otherwise, the rows of a hot card or terminal are
spread across many tasks to mitigate skew (see `operators.lookups`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.text import normalize_card_num, full_name
from cardwarden.functions.times import TIME_ORDER, event_day, to_micros
from cardwarden.operators.hot_keys import NO_SAMPLE, Sample, create_sample
from cardwarden.operators.joins import skew_join, with_membership_flag
from cardwarden.operators.lookups import Lookup, materialize_lookup, lookup_from_table
from cardwarden.sources.inputs import BankTables


def with_card(transactions: DataFrame) -> DataFrame:
    """Replace `card_num` with the normalized join key `card`."""
    return transactions.withColumn("card", normalize_card_num()).drop("card_num")


def sample_transactions(transactions: DataFrame) -> Sample:
    """Create a shared sample to detect hot cards and terminals in joins and time-ordered windows."""
    keys_df = transactions.select("trans_id", "trans_date", "card_num", "terminal")
    return create_sample(keys_df.withColumn("micros", to_micros()), TIME_ORDER)


def flag_blacklisted_clients(bank: BankTables) -> DataFrame:
    """Return the clients with a `blacklisted` flag. The blacklist entry date is ignored."""
    return with_membership_flag(
        bank.clients, bank.blacklist, "passport_num", "blacklisted"
    )


def build_card_holders(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return one row per stored card, left joined to its account and client."""
    return (
        cards.select(
            normalize_card_num(), "card_num", F.col("account_num").alias("card_account")
        )
        .join(accounts, F.expr("card_account = account_num"), "left")
        .join(clients, F.expr("client = client_id"), "left")
        .drop("card_account", "client", "create_dt", "update_dt")
    )


def join_card_holders(
    transactions: DataFrame, holders: Lookup, sample: Sample | None = None
) -> DataFrame:
    """Left join transactions to cardholders: one row per matching card, or one if unmatched."""
    sample = sample and sample.through(with_card)
    return holders.join_to(with_card(transactions), "card", "left", sample)


def join_client_details(bank: BankTables, *columns: str) -> DataFrame:
    """Add `client_id` and any extra cardholder `columns` using `join_card_holders`."""
    holders = build_card_holders(bank.cards, bank.accounts, bank.clients)
    lookup = materialize_lookup(
        holders.select("card", "client_id", *columns), "holders"
    )
    return join_card_holders(bank.transactions, lookup)


def get_owner_transactions(
    transactions: DataFrame, holders: DataFrame, *owner_columns: str
) -> DataFrame:
    """Return one row per transaction and matching owner, such as a client or a passport.

    The first of `owner_columns` is the owner key; holders with a null key are dropped.
    """
    owners = (
        holders.select("card", *owner_columns)
        .dropna(subset=owner_columns[0])
        .distinct()
    )
    return materialize_lookup(owners, "owners").join_to(with_card(transactions), "card")


def get_client_transactions(bank: BankTables) -> DataFrame:
    """Return one row per transaction and matching client, with its `client_id`."""
    holders = build_card_holders(bank.cards, bank.accounts, bank.clients)
    return get_owner_transactions(bank.transactions, holders, "client_id")


def with_terminal(
    df: DataFrame, terminals: DataFrame, *columns: str, sample: Sample | None = None
) -> DataFrame:
    """Add `terminal_city` and any extra terminal `columns`; null for unmatched terminals."""
    terminal_attributes = terminals.select(
        F.col("terminal_id").alias("terminal"), "terminal_city", *columns
    )
    return lookup_from_table(terminal_attributes).join_to(
        df, "terminal", "left", sample
    )


def filter_known_cards(
    df: DataFrame, cards: DataFrame, sample: Sample = NO_SAMPLE
) -> DataFrame:
    """Keep the rows whose `card` is in the card dimension, without duplicating them.

    Uses an inner join because Spark would push a semi-join below the rule's window, applying it to
    all transactions instead of the few hits. Hot cards detected in `sample` are salted by
    `trans_id`.
    """
    known_cards = cards.select(normalize_card_num()).dropna().distinct()
    return skew_join(df, known_cards, ["card"], "inner", "trans_id", sample)


def enrich(bank: BankTables) -> DataFrame:
    """Return denormalized transactions with all the attributes used by the rules."""
    holders = build_card_holders(
        bank.cards, bank.accounts, flag_blacklisted_clients(bank)
    )
    sample = create_sample(
        bank.transactions.select("trans_id", "card_num", "terminal"), ["trans_id"]
    )
    with_city_df = with_terminal(bank.transactions, bank.terminals, sample=sample)
    return join_card_holders(
        with_city_df, materialize_lookup(holders, "holders"), sample
    ).select(
        "trans_id",
        "card_num",
        "trans_date",
        event_day(),
        "amt",
        "oper_result",
        "account_num",
        "valid_to",
        "client_id",
        "passport_num",
        "passport_valid_to",
        full_name(),
        "phone",
        "terminal_city",
        F.expr("coalesce(blacklisted, false) AS blacklisted"),
    )
