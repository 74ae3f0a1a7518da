"""Rule 4: a successful transaction after consecutive rejections with decreasing amounts.

Attempts are partitioned by client, across cards. Transactions with a null client share one window
partition, which is split like any other hot key if it is too large.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.amounts import rejected, successful_amount
from cardwarden.functions.times import (
    MICROS_PER_SECOND,
    TIME_ORDER,
    to_micros,
    time_from_micros,
)
from cardwarden.operators.hot_keys import Sample
from cardwarden.operators.windows import Lag, with_lags_and_running_sums


def with_previous_attempts(
    transactions: DataFrame, num_lags: int, sample: Sample | None = None
) -> DataFrame:
    """Add lag columns for the client's previous `num_lags` attempts to holder-joined transactions.

    The amount goes in `paid` for a success and `declined` for a rejection; both are null for any
    other result. The immediately preceding attempt gives `declined_1` and `micros_1`, and so on.

    Null timestamps sort first. Those rows never fall between two timestamped rows or satisfy a
    time limit, so they can be retained for the other rules without affecting this one.
    """
    attempts = transactions.withColumns(
        {
            "micros": to_micros(),
            "paid": successful_amount(),
            "declined": F.when(rejected(), F.col("amt")),
        }
    )
    lags = {
        f"{column}_{offset}": Lag(column, offset)
        for column in ("declined", "micros")
        for offset in range(1, num_lags + 1)
    }
    lagged_df = with_lags_and_running_sums(
        attempts, ["client_id"], TIME_ORDER, lags=lags, sample=sample
    )
    return lagged_df.withColumn("trans_date", time_from_micros())


def completes_probing_sequence(num_rejections: int, max_seconds: int) -> Column:
    """Return whether a `with_previous_attempts` row is the success ending a probing sequence."""
    amount_columns = [
        "paid",
        *(f"declined_{offset}" for offset in range(1, num_rejections + 1)),
    ]
    is_decreasing = " AND ".join(
        f"{earlier} > {later}" for later, earlier in pairwise(amount_columns)
    )
    within_time_limit = (
        f"micros - micros_{num_rejections} <= {max_seconds * MICROS_PER_SECOND}"
    )
    return F.expr(f"coalesce({is_decreasing} AND {within_time_limit}, false)")
