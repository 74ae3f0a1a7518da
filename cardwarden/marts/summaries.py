"""Aggregate marts: the turnover rollup and per-client summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.amounts import activity_totals, merge_activity_totals
from cardwarden.functions.text import normalize_card_num
from cardwarden.functions.times import event_day
from cardwarden.rules.links import (
    build_card_holders,
    get_owner_transactions,
    with_terminal,
)
from cardwarden.schemas import AMOUNT_SUM
from cardwarden.sources.inputs import BankTables

TURNOVER_LEVELS = ("event_day", "terminal_city", "terminal_type")


def roll_up_turnover(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Roll up turnover by day, city and terminal type; `depth` is the number of grouped levels.

    Distinct cards are counted in two stages: the first aggregation also groups by card and the
    second counts those groups. This keeps the distinct count parallel, even for the grand total.
    """
    enriched_df = with_terminal(transactions, terminals, "terminal_type").withColumns(
        {"event_day": event_day(), "card": normalize_card_num()}
    )
    grouping_sets = [
        [*TURNOVER_LEVELS[:depth], "card"] for depth in range(len(TURNOVER_LEVELS) + 1)
    ]
    depth = sum(1 - F.grouping(level) for level in TURNOVER_LEVELS).cast("int")
    return (
        enriched_df.groupingSets(grouping_sets, *TURNOVER_LEVELS, "card")
        .agg(depth.alias("depth"), *activity_totals())
        .groupBy("depth", *TURNOVER_LEVELS)
        .agg(*merge_activity_totals(), F.count("card").alias("cards"))
    )


def summarize_clients(bank: BankTables) -> DataFrame:
    """Return each client's account and card counts, activity totals and most frequent city."""
    card_holders = build_card_holders(bank.cards, bank.accounts, bank.clients)
    enriched_df = with_terminal(bank.transactions, bank.terminals)
    top_city = F.expr(
        "min(IF(terminal_city IS NULL, NULL, struct(-transactions, terminal_city)))"
    )
    activity = (
        get_owner_transactions(enriched_df, card_holders, "client_id")
        .groupBy("client_id", "terminal_city")
        .agg(
            *activity_totals(),
            F.min("trans_date").alias("first_seen"),
            F.max("trans_date").alias("last_seen"),
        )
        .groupBy("client_id")
        .agg(
            *merge_activity_totals(),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            top_city["terminal_city"].alias("main_city"),
        )
    )
    account_counts = bank.accounts.groupBy(F.col("client").alias("client_id")).agg(
        F.count("*").alias("accounts")
    )
    card_counts = card_holders.groupBy("client_id").agg(
        F.count_distinct("card").alias("cards")
    )
    return (
        bank.clients.select("client_id")
        .join(account_counts, "client_id", "left")
        .join(card_counts, "client_id", "left")
        .join(activity, "client_id", "left")
        .fillna(0, ["accounts", "cards", "transactions", "rejections"])
        .withColumn("success_amt", F.coalesce("success_amt", F.lit(0).cast(AMOUNT_SUM)))
    )
