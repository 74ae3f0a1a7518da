"""Exact medians and median absolute deviations over groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.operators.slicing import SLICE_ID, plan_slices
from cardwarden.operators.windows import add_running_sums
from cardwarden.storage.scratch import materialize


def with_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add each group's `size`, `median` of `value_col`, and median absolute deviation (`mad`).

    An even number of values uses the lower median. `value_col` must not contain nulls.
    Non-skewed groups get both medians from one shuffle; skewed groups are ranked in slices.
    """
    plan = plan_slices(df, keys, [value_col, id_col])

    def add_window_median(
        subset_df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(input_col)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked_df = subset_df.withColumns(
            {
                "_place": F.row_number().over(window),
                "size": F.count("*").over(full_window),
            }
        )
        median = F.expr(f"max(IF(_place = (size + 1) div 2, {input_col}, NULL))")
        return ranked_df.withColumn(output_col, median.over(full_window)).drop("_place")

    def add_sliced_median(
        subset_df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        subset_df = subset_df.drop("size")
        rank_plan = (
            plan
            if input_col == value_col
            else plan_slices(subset_df, keys, [input_col, id_col])
        )
        group_sizes = subset_df.groupBy(*keys).agg(F.count("*").alias("size"))
        ranked_df = add_running_sums(
            rank_plan.label(subset_df), rank_plan, {"_place": F.lit(1)}
        ).drop(SLICE_ID)
        median_rows = plan.attach(ranked_df, group_sizes).filter(
            "_place = (size + 1) div 2"
        )
        medians = materialize(
            median_rows.select(*keys, "size", F.col(input_col).alias(output_col)),
            "medians",
        )
        return plan.attach(subset_df, medians)

    def add_stats(
        subset_df: DataFrame, add_median: Callable[[DataFrame, str, str], DataFrame]
    ) -> DataFrame:
        median_df = add_median(subset_df, value_col, "median")
        deviation_df = median_df.withColumn(
            "_distance", F.abs(F.col(value_col) - F.col("median"))
        )
        return add_median(deviation_df, "_distance", "mad").drop("_distance")

    if not plan.cuts:
        return add_stats(df, add_window_median)
    non_skewed_df = add_stats(df.filter(~plan.in_cut_group()), add_window_median)
    skewed_df = materialize(df.filter(plan.in_cut_group()), "oversized-groups")
    return non_skewed_df.unionByName(add_stats(skewed_df, add_sliced_median))
