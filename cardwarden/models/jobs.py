"""Job entry points that run the models on a dataset directory.

Predictive jobs hold out the last week of data and return the ground truth with each prediction.
`model_dir` must be a new directory; if omitted, the model is saved to scratch storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.business_dates import HOLDOUT_START
from cardwarden.functions.times import start_of_day
from cardwarden.models import anomalies, client_risk, declines, segments, volumes
from cardwarden.rules.definitions import BEHAVIOUR_RULES
from cardwarden.rules.hits import find_hits
from cardwarden.sources.dataset import read_bank, read_table
from cardwarden.storage.scratch import materialize, scratch_folder
from cardwarden.storage.table import publish


def _resolve_model_dir(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or f"{scratch_folder(spark, 'model')}/model"


def decline_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = HOLDOUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the decline model on transactions before `as_of` and score the holdout set."""
    transactions = read_table(spark, data_dir, "fact_transactions")
    is_holdout = F.col("trans_date") >= start_of_day(as_of)
    model_dir = _resolve_model_dir(spark, model_dir)
    declines.train_decline_model(transactions.filter(~is_holdout), model_dir)
    scored_df = declines.with_decline_probability(
        transactions.filter(is_holdout), model_dir
    )
    return scored_df.select("trans_id", declines.rejection_label(), "p_reject")


def client_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = HOLDOUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each client's risk of a behavioural rule hit at `as_of`, with the actual outcome."""
    bank = read_bank(spark, data_dir)
    predictions = client_risk.predict_client_risk(
        bank, as_of, _resolve_model_dir(spark, model_dir)
    )
    hits = find_hits(bank, BEHAVIOUR_RULES, hop_details=(), since=as_of)
    labelled_df = client_risk.with_hit_flag(predictions, hits, as_of, "later_hit")
    return labelled_df.select("client_id", "later_hit", "risk")


def client_segments(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Cluster clients into five segments so alerts can be assessed against similar clients."""
    return segments.segment_clients(
        read_bank(spark, data_dir), _resolve_model_dir(spark, model_dir)
    )


def city_volume_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Return a week of forecast and actual volumes per city, to help detect drops and spikes."""
    bank = read_bank(spark, data_dir)
    daily_volumes = materialize(
        volumes.compute_daily_volumes(bank.transactions, bank.terminals), "volumes"
    )
    return volumes.backtest_week(daily_volumes, as_of)


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Publish per-holder amount, time and city profiles, and score transactions against them."""
    bank = read_bank(spark, data_dir)
    features_df = materialize(anomalies.extract_transaction_features(bank), "described")
    profiles = publish(
        anomalies.build_holder_profiles(features_df), "holder_profiles", location
    )
    return anomalies.score_anomalies(features_df, profiles)
