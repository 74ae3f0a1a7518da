"""Time-decay weighting that favours recent days while keeping a nonzero weight for all history."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_WEIGHT = 10_000
# The weight decays to 1/4 at this age and to 1/16 at three times this age.
DECAY_DAYS = 21


def recency_weight(
    time_col: str, cutoff: date, decay_days: float = DECAY_DAYS
) -> Column:
    """Return a weight that decays from `MAX_WEIGHT` on the day before `cutoff` down to 1.

    Weights are integers so that their sums are deterministic.
    """
    age_days = F.greatest(
        F.datediff(F.lit(cutoff), F.col(time_col).cast("date")) - 1, F.lit(0)
    )
    return F.ceil(MAX_WEIGHT / F.pow(1 + age_days / decay_days, 2))
