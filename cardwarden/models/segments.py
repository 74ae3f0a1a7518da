"""Behavioural client segmentation using k-means clustering."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.amounts import rejected
from cardwarden.functions.times import is_night
from cardwarden.rules.links import get_client_transactions
from cardwarden.session import run_concurrently
from cardwarden.sources.inputs import BankTables
from cardwarden.storage.scratch import materialize_measured

SEGMENT_FEATURES = ("log_count", "mean_log_amt", "reject_share", "night_share")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest cost.
KMEANS_RESTARTS = 4


def build_client_features(bank: BankTables) -> DataFrame:
    """Compute `SEGMENT_FEATURES` per client from timestamped transactions with positive amounts."""
    transaction_count = F.count("*")
    return (
        get_client_transactions(bank)
        .filter("amt > 0 AND trans_date IS NOT NULL")
        .groupBy("client_id")
        .agg(
            F.ln(transaction_count).alias("log_count"),
            F.avg(F.ln("amt")).alias("mean_log_amt"),
            (F.count_if(rejected()) / transaction_count).alias("reject_share"),
            (F.count_if(is_night()) / transaction_count).alias("night_share"),
        )
    )


def segment_clients(
    bank: BankTables, model_dir: str, num_segments: int = 5
) -> DataFrame:
    """Return each active client's features and `segment`, using k-means on standardised features.

    The scaler and cluster centres are saved to the new directory `model_dir`.
    """
    features_df, client_count = materialize_measured(
        build_client_features(bank), "habits", F.count("*")
    )
    if not client_count:
        return features_df.withColumn("segment", F.lit(0))
    scaler_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="habits"),
            StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        ]
    ).fit(features_df)
    scaled_df = scaler_model.transform(features_df)
    # Only the row solver handles having fewer distinct clients than segments.
    make_kmeans = partial(KMeans, k=num_segments, solver="row", maxIter=40, tol=5e-3)
    fit_tasks = [
        partial(make_kmeans(seed=seed, predictionCol="segment").fit, scaled_df)
        for seed in range(KMEANS_RESTARTS)
    ]
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    PipelineModel([*scaler_model.stages, best_model]).save(model_dir)
    return best_model.transform(scaled_df).select(
        "client_id", *SEGMENT_FEATURES, "segment"
    )


def with_segment(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Assign clients to segments using a saved model."""
    return (
        PipelineModel.load(model_dir)
        .transform(features_df)
        .select(*features_df.columns, "segment")
    )
