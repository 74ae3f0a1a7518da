"""Drill-down analysis of the amount-probing rule: full attempt chains and threshold sweeps."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import MICROS_PER_SECOND, TIME_ORDER, micros_to_seconds
from cardwarden.operators.joins import join_null_safe
from cardwarden.operators.windows import with_lags_and_running_sums
from cardwarden.rules.amount_probing import (
    completes_probing_sequence,
    with_previous_attempts,
)
from cardwarden.rules.definitions import DEFAULT_THRESHOLDS, RuleThresholds
from cardwarden.rules.links import join_client_details
from cardwarden.sources.inputs import BankTables
from cardwarden.storage.scratch import materialize

SWEEP_REJECTION_COUNTS = (2, 3, 4, 5)
SWEEP_TIME_LIMITS = (600, 1200, 3600)


def find_probing_chains(
    bank: BankTables, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize the chain of rejections with decreasing amounts that leads up to each hit.

    Only rejections and hits can be part of a chain. They are grouped into consecutive runs of
    decreasing amounts, and each hit is joined to the rows of its run within the time limit.
    """
    attempts = with_previous_attempts(
        join_client_details(bank), thresholds.probing_rejections
    ).select(
        "client_id",
        *TIME_ORDER,
        "card",
        "amt",
        "declined",
        completes_probing_sequence(
            thresholds.probing_rejections, thresholds.probing_seconds
        ).alias("is_hit"),
        F.expr("IF(declined_1 > amt, 0, 1) AS opens_run"),
    )
    candidates = attempts.filter(
        "is_hit OR (declined IS NOT NULL AND micros IS NOT NULL)"
    )
    runs = with_lags_and_running_sums(
        materialize(candidates, "attempts"),
        ["client_id"],
        [*TIME_ORDER, "opens_run"],
        running_sums={"run": F.col("opens_run")},
    )
    hits = runs.filter("is_hit").select(
        "client_id", "run", F.struct(*TIME_ORDER, "amt").alias("hit")
    )
    return (
        join_null_safe(runs, hits, ["client_id", "run"], "inner")
        .filter(
            f"hit.micros - micros <= {thresholds.probing_seconds * MICROS_PER_SECOND}"
        )
        .groupBy("client_id", "hit")
        .agg(
            F.min(F.struct(*TIME_ORDER, "amt")).alias("first"),
            F.count("declined").cast("int").alias("rejections"),
            F.count_distinct("card").cast("int").alias("cards"),
        )
        .select(
            "client_id",
            "hit.trans_id",
            F.col("first.trans_id").alias("first_trans_id"),
            "rejections",
            F.col("first.amt").alias("first_amt"),
            F.col("hit.amt").alias("final_amt"),
            micros_to_seconds(F.expr("hit.micros - first.micros")).alias(
                "span_seconds"
            ),
            "cards",
        )
    )


def sweep_probing_limits(
    bank: BankTables,
    rejection_counts: Sequence[int] = SWEEP_REJECTION_COUNTS,
    time_limits: Sequence[int] = SWEEP_TIME_LIMITS,
) -> DataFrame:
    """Count hits and clients for each rejection count and time limit pair in a single pass."""
    param_grid = {
        f"hits_{i}": params
        for i, params in enumerate(product(rejection_counts, time_limits))
    }
    hits_per_client = (
        with_previous_attempts(join_client_details(bank), max(rejection_counts))
        .filter(completes_probing_sequence(min(rejection_counts), max(time_limits)))
        .groupBy("client_id")
        .agg(
            *(
                F.count_if(completes_probing_sequence(*params)).alias(name)
                for name, params in param_grid.items()
            )
        )
    )
    result_structs = [
        F.struct(
            F.lit(count).alias("rejections"),
            F.lit(limit).alias("limit_seconds"),
            F.expr(f"coalesce(sum({name}), 0) AS hits"),
            F.expr(f"count_if({name} > 0 AND client_id IS NOT NULL) AS clients"),
        )
        for name, (count, limit) in param_grid.items()
    ]
    return hits_per_client.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
