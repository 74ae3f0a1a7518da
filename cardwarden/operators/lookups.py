"""Dimension lookups: a broadcast join for small dimensions, otherwise a skew join."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField

from cardwarden.operators.frames import largest_input_bytes
from cardwarden.operators.hot_keys import NO_SAMPLE, Sample
from cardwarden.operators.joins import skew_join
from cardwarden.storage.scratch import materialize_measured

FIELD_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A dimension's `rows`, and whether they are `small` enough to be broadcast."""

    rows: DataFrame
    small: bool

    def join_to(
        self,
        df: DataFrame,
        key: str,
        how: str = "inner",
        sample: Sample | None = None,
        salt_by: str = "trans_id",
    ) -> DataFrame:
        """Inner- or left-join `df` to the dimension on `key`.

        Null keys never match. If the join needs a shuffle, `skew_join` salts the hot keys.
        """
        sample = NO_SAMPLE if self.small else sample
        return skew_join(df, self.rows, [key], how, salt_by, sample, DataFrame.join)


def materialize_lookup(df: DataFrame, label: str) -> Lookup:
    """Materialize a derived dimension and choose a join strategy from its measured in-memory size.

    Neither the size of its inputs nor its own compressed size bounds the in-memory size.
    """
    row_bytes = sum(
        map(_estimate_field_bytes, df.schema), F.lit(FIELD_OVERHEAD_BYTES).cast("long")
    )
    materialized_df, size_bytes = materialize_measured(
        df, label, F.coalesce(F.sum(row_bytes), F.lit(0))
    )
    can_broadcast = size_bytes <= _get_broadcast_threshold(df)
    return Lookup(
        materialized_df.hint("broadcast" if can_broadcast else "merge"), can_broadcast
    )


def lookup_from_table(df: DataFrame) -> Lookup:
    """Create a lookup from columns of one stored table. Spark decides whether to broadcast it."""
    return Lookup(df, largest_input_bytes(df) <= _get_broadcast_threshold(df))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return F.lit(FIELD_OVERHEAD_BYTES)
    return FIELD_OVERHEAD_BYTES + F.coalesce(
        F.octet_length(F.col(field.name).cast("string")), F.lit(0)
    )
