"""Logistic regression on binned features, the standard form of a banking scorecard.

Because every feature is binned, training rows can be pre-aggregated into counts per combination of
bins. The input is scanned once, and the solver iterates over a table whose size depends on the
number of bins rather than the number of rows.
"""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.storage.scratch import materialize

NUM_HASHED_FEATURES = 4096
L2_REG_PARAM = 1e-3
FIT_PARTITIONS = 8
SCORE_DIGITS = 8


def as_categorical(value: Column) -> Column:
    """Treat a low-cardinality feature as categorical, with null as its own category."""
    return F.coalesce(value.cast("string"), F.lit("missing"))


def quantize(bin_width: float, value: Column) -> Column:
    """Round a numeric feature to the nearest multiple of `bin_width`."""
    return F.rint(value / bin_width) * bin_width


def fit_scorecard(
    train_df: DataFrame, features: Mapping[str, Column], label: Column, path: str
) -> None:
    """Fit a model for the probability of `label` and save it to the new directory `path`.

    The counts are hash-partitioned and sorted before fitting, so the same input yields the same
    model up to rounding error. A pseudo-count of 0.5 per class acts as a prior, which keeps the fit
    well defined when a class is absent.
    """
    binned_df = train_df.select(
        *(feature.alias(name) for name, feature in features.items()),
        label.cast("double").alias("label"),
    )
    counts_df = binned_df.groupBy(binned_df.columns).agg(
        F.count("*").cast("double").alias("weight")
    )
    prior_df = train_df.sparkSession.range(2).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    weighted_df = counts_df.unionByName(prior_df, allowMissingColumns=True)
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=[*features],
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            LogisticRegression(
                weightCol="weight", regParam=L2_REG_PARAM, maxIter=50, tol=1e-5
            ),
        ]
    )
    partitioned_df = weighted_df.repartition(FIT_PARTITIONS, *binned_df.columns)
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(binned_df.columns), "cells"
    )
    pipeline.fit(sorted_df).save(path)


def with_score(
    df: DataFrame, features: Mapping[str, Column], path: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the probability predicted by the model saved at `path`."""
    scored_df = PipelineModel.load(path).transform(df.withColumns(dict(features)))
    probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DIGITS)
    return scored_df.select(*df.columns, probability.alias(output_col))
