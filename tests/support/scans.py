"""Helpers for counting scanned and shuffled rows from Spark SQL metrics."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def count_scanned_rows(
    spark: SparkSession, table_name: str, job: Callable[[], DataFrame]
) -> int:
    """Count the rows output by all scans of `table_name` while building and executing `job`."""

    def is_table_scan(node) -> bool:
        return (
            node.name().startswith("Scan") and f"/{table_name}.parquet" in node.desc()
        )

    return _sum_plan_metric(spark, job, is_table_scan, "number of output rows")


def count_shuffled_rows(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Count the rows written by all shuffles while building and executing `job`."""
    return _sum_plan_metric(
        spark, job, lambda node: node.name() == "Exchange", "shuffle records written"
    )


def _sum_plan_metric(
    spark: SparkSession,
    job: Callable[[], DataFrame],
    node_filter: Callable,
    metric_name: str,
) -> int:
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in _scala_seq_to_list(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    matched_values = {}
    job().write.format("noop").mode("append").save()
    for execution_id in get_execution_ids() - previous_ids:
        metrics_text = (
            status_store.executionMetrics(execution_id).mkString("\n").replace(",", "")
        )
        metric_values = {
            int(key): int(value)
            for key, value in re.findall(r"(?m)^(\d+) -> (\d+)$", metrics_text)
        }
        for node in _scala_seq_to_list(status_store.planGraph(execution_id).allNodes()):
            if node_filter(node):
                accumulator_ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in _scala_seq_to_list(node.metrics())
                }
                accumulator_id = accumulator_ids[metric_name]
                matched_values[accumulator_id] = metric_values.get(accumulator_id, 0)
    return sum(matched_values.values())


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
