"""Analyses of the city-hop rule: evidence, routes, threshold sweeps and relocated terminals."""

from collections.abc import Sequence
from operator import methodcaller

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.times import (
    MICROS_PER_SECOND,
    TIME_ORDER,
    micros_to_seconds,
    event_day,
    to_micros,
)
from cardwarden.operators.frames import union_all
from cardwarden.operators.hot_keys import NO_SAMPLE, Sample, create_sample
from cardwarden.operators.joins import skew_join
from cardwarden.operators.windows import (
    Lag,
    RangeSum,
    with_range_sums,
    with_lags_and_running_sums,
)
from cardwarden.rules.city_hop import (
    is_hop_within,
    find_known_card_hops,
    locate_with_sample,
    with_hop_gap,
)
from cardwarden.rules.definitions import DEFAULT_THRESHOLDS
from cardwarden.rules.links import filter_known_cards, sample_transactions, with_card
from cardwarden.sources.inputs import BankTables
from cardwarden.storage.scratch import materialize
from cardwarden.warehouse.changes import deduplicate_daily_snapshots
from cardwarden.warehouse.loads import merge_terminals

SWEEP_TIME_LIMITS = (300, 900, 1800, 3600, 7200, 14400)


def _materialize_hop_hits(bank: BankTables, seconds: int) -> DataFrame:
    """Materialize the city-hop hits.

    Conflicts are symmetric, so every transaction that conflicts with a hit is itself a hit.
    """
    hops = find_known_card_hops(bank, seconds)
    return materialize(
        hops.select("trans_id", "card", "city", "micros", "hop_gap"), "hops"
    )


def _with_conflict_count(hits: DataFrame, seconds: int) -> DataFrame:
    """Add `partner_count`: the card's hits within the time window minus those in the same city.

    Using two range sums avoids generating pairs with a self-join.
    """
    window_micros = seconds * MICROS_PER_SECOND
    range_count = RangeSum(F.lit(1), window_micros, window_micros)
    with_counts = with_range_sums(
        hits, ["card"], "micros", "trans_id", {"in_reach": range_count}
    )
    with_counts = with_range_sums(
        materialize(with_counts, "hops"),
        ["card", "city"],
        "micros",
        "trans_id",
        {"same_city": range_count},
    )
    return with_counts.withColumn("partner_count", F.expr("in_reach - same_city"))


def count_conflicts(
    bank: BankTables, seconds: int = DEFAULT_THRESHOLDS.hop_seconds
) -> DataFrame:
    """Count the conflicting transaction pairs per card."""
    hits = _with_conflict_count(_materialize_hop_hits(bank, seconds), seconds)
    return hits.groupBy("card").agg(F.expr("sum(partner_count) div 2 AS conflicts"))


def build_hop_evidence(
    bank: BankTables, seconds: int = DEFAULT_THRESHOLDS.hop_seconds
) -> DataFrame:
    """Return each hit with its number of conflicting transactions and the one nearest in time.

    The nearest is exactly `hop_gap` before or after the hit, so it is found by joining on those two
    timestamps. Ties are broken by the smallest transaction id.
    """
    hits = _materialize_hop_hits(bank, seconds)
    evidence = _with_conflict_count(hits, seconds)
    first_hits = _get_first_hits_per_timestamp(hits)
    join_keys = ["card", "instant"]
    sample = create_sample(hits, ["trans_id"])
    for direction, timestamp_expr in (
        ("earlier", "micros - hop_gap"),
        ("later", "micros + hop_gap"),
    ):
        add_join_key = methodcaller("withColumn", "instant", F.expr(timestamp_expr))
        evidence = (
            skew_join(
                add_join_key(evidence),
                first_hits,
                join_keys,
                "left",
                "trans_id",
                sample.through(add_join_key),
            )
            .withColumn(direction, F.expr("IF(leader.city != city, leader, runner_up)"))
            .drop("leader", "runner_up")
        )
    return evidence.withColumn("partner", F.least("earlier", "later")).select(
        "trans_id",
        "card",
        "city",
        "partner_count",
        F.col("partner.trans_id").alias("partner_id"),
        F.col("partner.city").alias("partner_city"),
        micros_to_seconds(F.col("hop_gap")).alias("gap_seconds"),
    )


def _get_first_hits_per_timestamp(hits: DataFrame) -> DataFrame:
    """Return the lowest-id hit per card and timestamp, and the lowest-id hit in any other city."""
    window = Window.partitionBy("card", "instant").orderBy("leader")
    return (
        hits.groupBy("card", F.col("micros").alias("instant"), "city")
        .agg(F.struct(F.min("trans_id").alias("trans_id"), "city").alias("leader"))
        .withColumn("runner_up", F.lead("leader").over(window))
        .withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .select("card", "instant", "leader", "runner_up")
    )


def hop_routes(
    bank: BankTables, seconds: int = DEFAULT_THRESHOLDS.hop_seconds
) -> DataFrame:
    """Count card movements per origin and destination city, and how many were implausibly fast."""
    lags = {"from_city": Lag("city"), "left_at": Lag("micros")}
    located, sample = locate_with_sample(bank)
    lagged = with_lags_and_running_sums(
        located, ["card"], TIME_ORDER, lags=lags, sample=sample
    )
    moves = lagged.filter("from_city != city").withColumn(
        "hop_gap", F.expr("micros - left_at")
    )
    return (
        filter_known_cards(moves, bank.cards, sample)
        .groupBy("from_city", F.col("city").alias("to_city"))
        .agg(
            F.count("*").alias("moves"),
            F.count_if(is_hop_within(seconds)).alias("fast_moves"),
            F.count_distinct("card").alias("cards"),
            micros_to_seconds(F.min("hop_gap")).alias("min_gap_seconds"),
        )
    )


def sweep_hop_limits(
    bank: BankTables, limits: Sequence[int] = SWEEP_TIME_LIMITS
) -> DataFrame:
    """Count the transactions and cards that each time limit would flag, in a single pass."""
    located, sample = locate_with_sample(bank)
    gaps = with_hop_gap(located, carry=(), sample=sample).filter(
        is_hop_within(max(limits))
    )
    per_card = gaps.groupBy("card").agg(
        *(F.count_if(is_hop_within(limit)).alias(f"within_{limit}") for limit in limits)
    )
    counts_per_limit = [
        F.struct(
            F.lit(limit).alias("limit_seconds"),
            F.expr(f"coalesce(sum(within_{limit}), 0) AS transactions"),
            F.expr(f"count_if(within_{limit} > 0) AS cards"),
        )
        for limit in limits
    ]
    summary = filter_known_cards(per_card, bank.cards).agg(
        F.array(*counts_per_limit).alias("outcomes")
    )
    return summary.select(F.inline("outcomes"))


def compare_as_of_and_current_hops(
    bank: BankTables,
    snapshots: DataFrame,
    seconds: int = DEFAULT_THRESHOLDS.hop_seconds,
) -> DataFrame:
    """Compare hits using each terminal's city as of the transaction date and its current city.

    `bank.terminals` is the dimension before the staged `snapshots` are applied. A hit that appears
    in only one variant was caused or masked by a relocated terminal.
    """
    variants = ("then", "now")
    stack_args = ", ".join(f"'{variant}', city_{variant}" for variant in variants)
    city_history = materialize(
        _build_terminal_city_history(bank.terminals, snapshots), "stays"
    )

    def join_city_variants(
        transactions: DataFrame, sample: Sample = NO_SAMPLE
    ) -> DataFrame:
        valid_transactions = with_card(transactions).dropna(
            subset=["card", "terminal", "trans_date"]
        )
        timestamped = valid_transactions.select(
            "trans_id", "card", "terminal", to_micros(), event_day()
        )
        return (
            skew_join(
                timestamped, city_history, ["terminal"], "inner", "trans_id", sample
            )
            .filter(
                "coalesce(since <= event_day, true) AND coalesce(event_day < until, true)"
            )
            .selectExpr("*", f"stack(2, {stack_args}) AS (reading, city)")
            .dropna(subset="city")
        )

    sample = sample_transactions(bank.transactions)
    gaps = with_hop_gap(
        join_city_variants(bank.transactions, sample),
        ["trans_id", "city_then", "city_now"],
        sample.through(join_city_variants),
        keys=["card", "reading"],
    )
    return (
        filter_known_cards(
            gaps.filter(is_hop_within(seconds)), bank.cards, sample.through(with_card)
        )
        .groupBy("trans_id", "city_then", "city_now")
        .agg(
            *(
                F.expr(f"bool_or(reading = '{variant}') AS hit_{variant}")
                for variant in variants
            )
        )
    )


def _build_terminal_city_history(
    stored_terminals: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of each terminal's city, with the current city as `city_now`.

    `city_then` is valid over [`since`, `until`). The first version has a null `since` and holds the
    stored city, or null for a new terminal.
    """
    current = merge_terminals(snapshots, stored_terminals).selectExpr(
        "terminal_id", "terminal_city AS city_now"
    )
    initial = current.join(stored_terminals, "terminal_id", "left").withColumn(
        "create_dt", F.lit(None)
    )
    versions = union_all(
        df.selectExpr("terminal_id", "create_dt AS since", "terminal_city AS city_then")
        for df in (deduplicate_daily_snapshots(snapshots), initial)
    )
    city = F.struct("city_then")
    window = Window.partitionBy("terminal_id").orderBy("since")
    return (
        versions.withColumn("unmoved", F.lag(city).over(window).eqNullSafe(city))
        .filter("NOT unmoved")
        .withColumn("until", F.lead("since").over(window))
        .join(current, "terminal_id")
        .withColumnRenamed("terminal_id", "terminal")
    )
