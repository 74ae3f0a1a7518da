"""Unsupervised anomaly scoring of transactions against per-holder profiles.

A holder is the card's client, or the card itself if no client is linked. A profile models the
holder's amounts (log-normal), times of day and cities. Each transaction is scored leave-one-out,
and sparse profiles are smoothed toward a prior. Scores are surprisals in nats, so they are
additive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.joins import skew_join
from cardwarden.operators.lookups import materialize_lookup
from cardwarden.rules.links import build_card_holders, with_card, with_terminal
from cardwarden.sources.inputs import BankTables
from cardwarden.storage.scratch import materialize

TIME_OF_DAY_BUCKETS = 8

# Weight of the prior in each profile, as a pseudo-count of transactions.
PRIOR_STRENGTH = 3
MIN_VARIANCE = 0.01


def extract_transaction_features(bank: BankTables) -> DataFrame:
    """Return one row per transaction with `holder`, `log_amt`, `day_part` and `terminal_city`."""
    card_holders = build_card_holders(bank.cards, bank.accounts, bank.clients)
    card_owners = card_holders.groupBy("card").agg(
        F.min("client_id").alias("client_id")
    )
    enriched_df = with_card(with_terminal(bank.transactions, bank.terminals))
    joined_df = materialize_lookup(card_owners, "owners").join_to(
        enriched_df, "card", "left"
    )
    return joined_df.selectExpr(
        "trans_id",
        "client_id",
        "coalesce(concat('client:', client_id), concat('card:', card), 'nobody') AS holder",
        "ln(1 + abs(double(amt))) AS log_amt",
        f"int(hour(trans_date) * {TIME_OF_DAY_BUCKETS} div 24) AS day_part",
        "terminal_city",
    )


def build_holder_profiles(features_df: DataFrame) -> DataFrame:
    """Return one row per holder and city, with its transaction count and the holder's totals."""
    aggregates = {
        "amounts": F.count("log_amt"),
        "log_sum": F.sum("log_amt"),
        "log_squares": F.sum(F.col("log_amt") ** 2),
        "placed": F.count("terminal_city"),
        **{
            f"part_{n}": F.count_if(F.col("day_part") == n)
            for n in range(TIME_OF_DAY_BUCKETS)
        },
    }
    per_city = features_df.groupBy("holder", "terminal_city").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    per_city = materialize(per_city, "holder-cities")
    per_holder = per_city.groupBy("holder").agg(
        *(F.sum(name).alias(name) for name in aggregates)
    )
    city_counts = per_city.selectExpr("holder", "terminal_city", "placed AS uses_here")
    return city_counts.join(per_holder, "holder")


def score_anomalies(features_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each transaction's `score`, its three components and the largest as `main_reason`.

    `profiles` must be built from the same transactions. A null amount, timestamp or city
    contributes zero to the score.
    """
    smoothed_total = F.count("day_part") + TIME_OF_DAY_BUCKETS
    share_exprs = [
        (F.count_if(F.col("day_part") == n) + 1) / smoothed_total
        for n in range(TIME_OF_DAY_BUCKETS)
    ]
    mean, variance, bucket_shares = features_df.agg(
        F.avg("log_amt"), F.var_pop("log_amt"), F.array(*share_exprs)
    ).first()
    components = {
        "amount": _amount_anomaly_score(mean or 0.0, variance or 1.0),
        "hour": _hour_anomaly_score(bucket_shares),
        "place": _city_anomaly_score(),
    }
    scores = [
        F.coalesce(expr, F.lit(0.0)).alias(f"{name}_score")
        for name, expr in components.items()
    ]
    reasons = (
        F.struct(F.col(f"{name}_score").alias("size"), F.lit(name).alias("name"))
        for name in components
    )
    return (
        skew_join(
            features_df, profiles, ["holder", "terminal_city"], "left", "trans_id"
        )
        .select("trans_id", "client_id", *scores)
        .withColumn("score", sum(F.col(f"{name}_score") for name in components))
        .withColumn(
            "main_reason", F.when(F.col("score") > 0, F.greatest(*reasons)["name"])
        )
    )


def _amount_anomaly_score(prior_mean: float, prior_variance: float) -> Column:
    log_amt = F.col("log_amt")
    weight = F.col("amounts") - 1 + PRIOR_STRENGTH
    mean = (F.col("log_sum") - log_amt + PRIOR_STRENGTH * prior_mean) / weight
    mean_square = (
        F.col("log_squares")
        - log_amt**2
        + PRIOR_STRENGTH * (prior_variance + prior_mean**2)
    ) / weight
    return (log_amt - mean) ** 2 / (
        2 * F.greatest(mean_square - mean**2, F.lit(MIN_VARIANCE))
    )


def _hour_anomaly_score(prior_shares: list[float]) -> Column:
    """Return the log ratio of the holder's top time-of-day bucket count to this bucket's count."""
    smoothed_counts = F.array(
        *(
            F.col(f"part_{n}")
            - (F.col("day_part") == n).cast("int")
            + PRIOR_STRENGTH * share
            for n, share in enumerate(prior_shares)
        )
    )
    return F.ln(F.array_max(smoothed_counts) / F.get(smoothed_counts, "day_part"))


def _city_anomaly_score() -> Column:
    """Return the city's leave-one-out surprisal, with a pseudo-count of 0.5 for unseen cities."""
    probability = F.expr("try_divide(uses_here - 0.5D, placed - 0.5D)")
    return F.when(F.col("terminal_city").isNotNull(), F.abs(F.ln(probability)))
