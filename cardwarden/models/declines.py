"""Predict a transaction's decline probability from its amount, type, hour, card and terminal."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.amounts import rejected, is_successful
from cardwarden.models.scorecard import (
    as_categorical,
    fit_scorecard,
    quantize,
    with_score,
)
from cardwarden.operators.hot_keys import create_sample
from cardwarden.operators.lookups import lookup_from_table
from cardwarden.rules.links import with_card
from cardwarden.session import run_concurrently

TARGET_ENCODED_COLUMNS = ("card", "terminal")

# Transaction count at which a card's or terminal's rejection rate weighs as much as the base rate.
SMOOTHING_WEIGHT = 20
OPER_TYPE_HASH_BINS = 64


def rejection_label() -> Column:
    """Return the label: true for a rejection, false for a success and null otherwise."""
    return F.when(rejected() | is_successful(), rejected()).alias("rejected")


def train_decline_model(transactions: DataFrame, model_dir: str) -> None:
    """Train the decline model and save it along with its target encoding statistics."""
    train_df = with_card(transactions).filter(rejection_label().isNotNull())
    rejection_count, total_count = train_df.agg(
        F.count_if(rejected()), F.count("*")
    ).first()
    base_rate = F.lit((rejection_count + 1) / (total_count + 2))

    def write_rejection_stats(key: str) -> None:
        stats = F.struct(
            F.count_if(rejected()).alias("rejections"),
            F.count("*").alias("size"),
            base_rate.alias("usual"),
        )
        stats_df = (
            train_df.dropna(subset=key).groupBy(key).agg(stats.alias(f"{key}_record"))
        )
        stats_df.write.parquet(f"{model_dir}/{key}_records")

    run_concurrently(
        transactions.sparkSession,
        [partial(write_rejection_stats, key) for key in TARGET_ENCODED_COLUMNS],
    )
    features = _build_features(learning=True)
    enriched_df = _join_rejection_stats(train_df, model_dir)
    fit_scorecard(enriched_df, features, rejected(), f"{model_dir}/scorecard")


def with_decline_probability(transactions: DataFrame, model_dir: str) -> DataFrame:
    """Add `p_reject` from the saved model, without using the transactions' actual results."""
    enriched_df = _join_rejection_stats(with_card(transactions), model_dir)
    scored_df = with_score(
        enriched_df,
        _build_features(learning=False),
        f"{model_dir}/scorecard",
        "p_reject",
    )
    return scored_df.drop(*(f"{key}_record" for key in TARGET_ENCODED_COLUMNS))


def _join_rejection_stats(df: DataFrame, model_dir: str) -> DataFrame:
    sample = create_sample(df.select("trans_id", *TARGET_ENCODED_COLUMNS), ["trans_id"])
    for key in TARGET_ENCODED_COLUMNS:
        stats_df = df.sparkSession.read.parquet(f"{model_dir}/{key}_records")
        df = lookup_from_table(stats_df).join_to(df, key, "left", sample)
    return df


def _build_features(*, learning: bool) -> dict[str, Column]:
    log_amount = F.ln(F.when(F.col("amt") > 0, F.col("amt")))
    return {
        "amount_band": as_categorical(quantize(1, log_amount)),
        "amount_level": F.coalesce(quantize(0.5, log_amount), F.lit(0.0)),
        "type_bin": as_categorical(
            F.pmod(F.xxhash64(F.upper(F.trim("oper_type"))), F.lit(OPER_TYPE_HASH_BINS))
        ),
        "quarter_of_day": as_categorical(F.floor(F.hour("trans_date") / 6)),
        **{
            f"{key}_lift": _log_lift(F.col(f"{key}_record"), learning)
            for key in TARGET_ENCODED_COLUMNS
        },
    }


def _log_lift(stats: Column, learning: bool) -> Column:
    """Return the log lift of a card's or terminal's rejection rate over the base rate; 0 if unseen.

    During training, each row's own label is excluded from its statistics (leave-one-out) to
    prevent target leakage.
    """
    rejection_count = stats["rejections"]
    total_count = stats["size"]
    if learning:
        rejection_count = rejection_count - rejected().cast("int")
        total_count = total_count - 1
    lift = (rejection_count / stats["usual"] + SMOOTHING_WEIGHT) / (
        total_count + SMOOTHING_WEIGHT
    )
    return F.coalesce(quantize(0.2, F.ln(lift)), F.lit(0.0))
