"""Predict which clients will trigger the two-city or falling-amount rule next.

Training uses historical data only: rule hits in the final week are the labels, and features come
from activity before that week. The model then scores features computed over the full history.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.amounts import rejected
from cardwarden.functions.times import is_night, start_of_day
from cardwarden.models.recency import MAX_WEIGHT, recency_weight
from cardwarden.models.scorecard import fit_scorecard, quantize, with_score
from cardwarden.operators.joins import with_membership_flag
from cardwarden.rules.definitions import BEHAVIOUR_RULES
from cardwarden.rules.hits import find_hits
from cardwarden.rules.links import get_client_transactions, with_terminal
from cardwarden.sources.inputs import BankTables
from cardwarden.storage.scratch import materialize

PREDICTION_HORIZON = timedelta(days=7)


def predict_client_risk(bank: BankTables, as_of: date, model_dir: str) -> DataFrame:
    """Return each `client_id` with its `risk` of a rule hit in the week starting at `as_of`.

    Only transactions before `as_of` are read. The model is saved to the new directory `model_dir`.
    """
    past_transactions = bank.transactions.filter(
        F.col("trans_date") < start_of_day(as_of)
    )
    history = replace(bank, transactions=past_transactions)
    raw_hits = find_hits(history, BEHAVIOUR_RULES, hop_details=())
    hits = materialize(raw_hits.select("client_id", "trans_date"), "hits")
    label_start = as_of - PREDICTION_HORIZON
    train_df = with_hit_flag(
        aggregate_client_history(history, hits, label_start), hits, label_start, "hit"
    )
    fit_scorecard(train_df, _build_features(), F.col("hit"), model_dir)
    scored_df = with_score(
        aggregate_client_history(history, hits, as_of),
        _build_features(),
        model_dir,
        "risk",
    )
    return scored_df.select("client_id", "risk")


def with_hit_flag(
    clients: DataFrame, hits: DataFrame, since: date, output_col: str
) -> DataFrame:
    """Add `output_col`, which is true if the client has a rule hit on or after `since`."""
    recent_hits = hits.filter(F.col("trans_date") >= start_of_day(since))
    return with_membership_flag(clients, recent_hits, "client_id", output_col)


def aggregate_client_history(
    bank: BankTables, hits: DataFrame, cutoff: date
) -> DataFrame:
    """Compute each client's recency-weighted activity and hit counts before `cutoff`."""
    weight = recency_weight("trans_date", cutoff)
    before_cutoff = F.col("trans_date") < start_of_day(cutoff)
    city_aggregates = {
        "uses": F.sum(weight),
        "rejections": F.sum(F.when(rejected(), weight)),
        "night_uses": F.sum(F.when(is_night(), weight)),
        "cities": F.max(F.when(F.col("terminal_city").isNotNull(), weight)),
    }
    activity = (
        with_terminal(
            get_client_transactions(bank).filter(before_cutoff), bank.terminals
        )
        .groupBy("client_id", "terminal_city")
        .agg(*(expr.alias(name) for name, expr in city_aggregates.items()))
        .groupBy("client_id")
        .agg(*((F.sum(name) / MAX_WEIGHT).alias(name) for name in city_aggregates))
    )
    hit_count = (F.sum(weight) / MAX_WEIGHT).alias("hits")
    hits_per_client = hits.filter(before_cutoff).groupBy("client_id").agg(hit_count)
    return (
        bank.clients.select("client_id")
        .join(activity, "client_id", "left")
        .join(hits_per_client, "client_id", "left")
        .fillna(0)
    )


def _build_features() -> dict[str, Column]:
    def smoothed_share(count_col: str) -> Column:
        return quantize(0.05, F.col(count_col) / (F.col("uses") + 5))

    return {
        "activity_level": quantize(0.25, F.log1p("uses")),
        "city_level": quantize(0.25, F.log1p("cities")),
        "hit_level": quantize(0.5, F.log1p("hits")),
        "reject_share": smoothed_share("rejections"),
        "night_share": smoothed_share("night_uses"),
    }
