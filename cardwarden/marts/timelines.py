"""Per-transaction window features computed from card or client history.

Cards are keyed by the transaction's trimmed card number, whether or not it exists in `dim_cards`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.amounts import rejected, successful_amount
from cardwarden.functions.times import (
    MICROS_PER_SECOND,
    TIME_ORDER,
    micros_to_seconds,
    to_micros,
)
from cardwarden.operators.medians import with_median_and_mad
from cardwarden.operators.windows import (
    Lag,
    RangeSum,
    with_range_sums,
    with_lags_and_running_sums,
)
from cardwarden.rules.links import with_card
from cardwarden.schemas import AMOUNT, AMOUNT_SUM

MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _get_timed_card_transactions(transactions: DataFrame) -> DataFrame:
    valid_df = with_card(transactions).filter(
        "card IS NOT NULL AND trans_date IS NOT NULL"
    )
    return valid_df.withColumn("micros", to_micros())


def number_card_transactions(transactions: DataFrame) -> DataFrame:
    """Number each card's transactions chronologically and add the time since the previous one."""
    return with_lags_and_running_sums(
        _get_timed_card_transactions(transactions),
        ["card"],
        TIME_ORDER,
        lags={"prev_trans_id": Lag("trans_id"), "prev_micros": Lag("micros")},
        running_sums={"seq_no": F.lit(1)},
    ).select(
        "trans_id",
        "card",
        "seq_no",
        "prev_trans_id",
        micros_to_seconds(F.expr("micros - prev_micros")).alias("gap_seconds"),
    )


def build_lag_features(client_transactions: DataFrame, num_lags: int = 3) -> DataFrame:
    """Return each transaction with the client's previous `num_lags` amounts and results.

    Null timestamps sort last, and rows with a null `client_id` form a single window partition.
    """
    feature_lags = {
        f"{prefix}_{offset}": Lag(column, offset)
        for prefix, column in (("amt", "amt"), ("result", "oper_result"))
        for offset in range(1, num_lags + 1)
    }
    span_seconds = micros_to_seconds(F.expr("micros - began")).alias("span_seconds")
    return with_lags_and_running_sums(
        client_transactions.withColumns(
            {"micros": to_micros(), "undated": F.col("trans_date").isNull()}
        ),
        ["client_id"],
        ["undated", *TIME_ORDER],
        lags={**feature_lags, "began": Lag("micros", num_lags)},
        running_sums={"seq_no": F.lit(1)},
    ).select("client_id", "seq_no", "trans_id", *feature_lags, span_seconds)


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute card activity over trailing 1-hour and 24-hour windows, including timestamp ties."""
    range_sums = {
        "count_1h": RangeSum(F.lit(1), MICROS_PER_HOUR),
        "rejections_1h": RangeSum(rejected().cast("int"), MICROS_PER_HOUR),
        "count_24h": RangeSum(F.lit(1), MICROS_PER_DAY),
        "success_amt_24h": RangeSum(successful_amount(), MICROS_PER_DAY),
    }
    valid_df = _get_timed_card_transactions(transactions).select(
        "trans_id", "card", "micros", "amt", "oper_result"
    )
    return (
        with_range_sums(valid_df, ["card"], "micros", "trans_id", range_sums)
        .select("trans_id", "card", *range_sums)
        .withColumn("success_amt_24h", F.col("success_amt_24h").cast(AMOUNT_SUM))
    )


def find_amount_outliers(
    transactions: DataFrame, threshold: int = 10, min_count: int = 10
) -> DataFrame:
    """Find positive amounts more than `threshold` MADs above their card's median.

    Unlike the mean and standard deviation, the median and MAD (median absolute deviation) are
    robust to outliers.
    """
    charges = with_card(transactions).filter("amt > 0 AND card IS NOT NULL")
    return (
        with_median_and_mad(
            charges.select("trans_id", "card", "amt"), ["card"], "amt", "trans_id"
        )
        .filter(f"size >= {min_count} AND mad > 0 AND amt - median > {threshold} * mad")
        .select(
            "trans_id",
            "card",
            "amt",
            F.col("median").alias("median_amt"),
            F.col("mad").cast(AMOUNT),
            F.expr("double(amt - median) / double(mad) AS score"),
        )
    )
