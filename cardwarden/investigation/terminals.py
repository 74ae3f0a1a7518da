"""Terminal risk scoring and point-of-compromise detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.amounts import rejected
from cardwarden.functions.times import seconds_to_interval
from cardwarden.operators.joins import skew_join
from cardwarden.rules.definitions import BEHAVIOUR_RULES
from cardwarden.rules.hits import find_hits
from cardwarden.rules.links import with_card
from cardwarden.sources.inputs import BankTables
from cardwarden.storage.scratch import materialize

EXPOSURE_SECONDS = 7 * 24 * 3600


def score_terminals(bank: BankTables) -> DataFrame:
    """Count each terminal's transactions, rejections and behavioural hits, and rank it by hits.

    Ranks are per city and are derived from the number of terminals with each hit count. This
    avoids sorting all of a skewed city's terminals in a single task.
    """
    transaction_counts = bank.transactions.groupBy("terminal").agg(
        F.count("*").alias("transactions"), F.count_if(rejected()).alias("rejections")
    )
    hits = find_hits(bank, BEHAVIOUR_RULES)
    flagged_counts = hits.groupBy("terminal").agg(
        F.count_distinct("trans_id").alias("flagged")
    )
    scores = materialize(
        bank.terminals.selectExpr("terminal_id AS terminal", "terminal_city")
        .join(transaction_counts, "terminal", "left")
        .join(flagged_counts, "terminal", "left")
        .fillna(0),
        "terminal-scores",
    )
    rank_window = Window.partitionBy("terminal_city").orderBy(F.desc("flagged"))
    city_rank = (F.sum("count").over(rank_window) - F.col("count") + 1).cast("int")
    ranks = (
        scores.groupBy("terminal_city", "flagged")
        .count()
        .withColumn("city_rank", city_rank)
    )
    return skew_join(
        scores, ranks, ["terminal_city", "flagged"], "inner", "terminal"
    ).selectExpr(
        "terminal AS terminal_id",
        "terminal_city",
        "transactions",
        "rejections",
        "flagged",
        "try_divide(flagged, transactions) AS flagged_share",
        "city_rank",
    )


def points_of_compromise(
    bank: BankTables, lookback_seconds: int = EXPOSURE_SECONDS, min_victims: int = 3
) -> DataFrame:
    """Find terminals used by at least `min_victims` cards shortly before their first behavioural hit."""
    first_hit = F.min("trans_date").alias("first_hit")
    victims = find_hits(bank, BEHAVIOUR_RULES).groupBy("card").agg(first_hit)
    transactions = with_card(bank.transactions).dropna(subset=["card", "terminal"])
    lead_time = F.col("first_hit") - F.col("trans_date")
    in_lookback = (lead_time > seconds_to_interval(0)) & (
        lead_time <= seconds_to_interval(lookback_seconds)
    )
    return (
        skew_join(
            transactions, materialize(victims, "victims"), ["card"], "left", "trans_id"
        )
        .groupBy("terminal", "card")
        .agg(F.bool_or(in_lookback).alias("exposed"))
        .groupBy("terminal")
        .agg(F.count_if("exposed").alias("victims"), F.count("*").alias("cards"))
        .filter(F.col("victims") >= min_victims)
        .withColumn("victim_share", F.col("victims") / F.col("cards"))
    )
