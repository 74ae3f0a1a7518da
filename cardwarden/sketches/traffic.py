"""Approximate distinct cards, amount quantiles and heavy hitters from fixed-size, mergeable sketches.

Each task pre-aggregates its rows into one sketch per group, so only sketches are shuffled, however
skewed the data is by card or city. A large input has many tasks, so their sketches are merged in
two stages: first within each salt bucket, then across buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.amounts import is_successful
from cardwarden.functions.text import normalize_card_num
from cardwarden.functions.times import event_day
from cardwarden.rules.links import with_terminal
from cardwarden.schemas import AMOUNT

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
HLL_PRECISION = 15

# A KLL sketch of this size has a normalized rank error of at most about 0.1%.
KLL_SIZE = 3000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

NUM_SALT_BUCKETS = 256


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "lane", F.pmod(F.spark_partition_id(), F.lit(NUM_SALT_BUCKETS))
    )


def build_daily_card_sketches(
    transactions: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Return the transaction count and a HyperLogLog `sketch` of card numbers per city and day."""
    return (
        _with_salt(
            with_terminal(
                transactions.dropna(subset=["trans_date", "card_num"]), terminals
            )
        )
        .groupBy("terminal_city", event_day(), "lane")
        .agg(
            F.count("*").alias("size"),
            F.hll_sketch_agg(F.xxhash64(normalize_card_num()), HLL_PRECISION).alias(
                "sketch"
            ),
        )
        .groupBy("terminal_city", "event_day")
        .agg(
            F.sum("size").alias("transactions"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards by city and day (`depth` 2), by city (1) and overall (0)."""
    depth = (2 - F.grouping("terminal_city") - F.grouping("event_day")).cast("int")
    return (
        sketches.rollup("terminal_city", "event_day")
        .agg(
            depth.alias("depth"),
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cards_estimate"),
        )
        .select("depth", "terminal_city", "event_day", "transactions", "cards_estimate")
    )


def estimate_amount_quantiles(
    transactions: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Estimate quantiles of successful transaction amounts per city and operation type.

    The sketch stores integer cents, so every estimate is an amount present in the input.
    """
    sketches = (
        _with_salt(
            with_terminal(
                transactions.filter(is_successful()).dropna(subset="amt"), terminals
            )
        )
        .groupBy("terminal_city", "oper_type", "lane")
        .agg(
            F.count("*").alias("size"),
            F.kll_sketch_agg_bigint((F.col("amt") * 100).cast("long"), KLL_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("terminal_city", "oper_type")
        .agg(
            F.sum("size").alias("transactions"),
            F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
            "decimal(18,0)"
        )
        / 100
        for name, rank in QUANTILES.items()
    }
    amount_cols = {name: estimate.cast(AMOUNT) for name, estimate in estimates.items()}
    return sketches.withColumns(amount_cols).drop("sketch")


def find_heavy_hitters(transactions: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return every card and terminal that accounts for at least 1/`one_in` of the transactions.

    Nothing below half that threshold is returned. A frequent-items sketch with `16 * one_in`
    counters overestimates by less than a quarter of the threshold, and never underestimates a
    value that it reports.
    """
    keys_df = transactions.select(normalize_card_num(), "terminal")
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch), {2 * one_in})"
    return (
        _with_salt(keys_df.unpivot([], keys_df.columns, "kind", "key").dropna())
        .groupBy("kind", "lane")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"approx_top_k_accumulate(key, {16 * one_in}) AS sketch"),
        )
        .groupBy("kind")
        .agg(F.sum("size").alias("size"), F.expr(f"{top_k_expr} AS top"))
        .selectExpr("kind", "size", "inline(top) AS (key_value, count_estimate)")
        .filter(f"count_estimate * {one_in} >= size")
        .drop("size")
    )
