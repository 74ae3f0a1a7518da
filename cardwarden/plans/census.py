"""Row and key counts for verifying a warehouse after a load or recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.frames import union_all
from cardwarden.rules.report import EVENT_COLUMNS
from cardwarden.warehouse.layout import PRIMARY_KEYS, Warehouse

# The date expression used to group row counts for each published table.
_ROW_DATE_EXPRS = {
    **dict.fromkeys(PRIMARY_KEYS, "coalesce(update_dt, create_dt)"),
    "transactions": "CAST(trans_date AS DATE)",
    "blacklist": "entry_dt",
    "fraud_report": "report_dt",
}


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the `row_count` of each of the thirteen data tables, by `layer` and `table_name`."""
    return union_all(
        table.read().select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for (layer, name), table in warehouse.data_tables().items()
    )


def count_table_keys(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct keys in each warehouse table and the report to detect duplicates."""
    tables_with_keys = {
        name: (table, [PRIMARY_KEYS[name]]) for name, table in warehouse.tables.items()
    }
    tables_with_keys["fraud_report"] = (warehouse.report, EVENT_COLUMNS)
    return union_all(
        table.read().select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*key_columns)).alias("distinct_keys"),
        )
        for name, (table, key_columns) in tables_with_keys.items()
    )


def count_published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count published rows per table and day, reading plain Parquet as a downstream tool would."""
    return union_all(
        spark.read.parquet(f"{folder}/{name}")
        .groupBy(F.lit(name).alias("table_name"), F.expr(date_expr).alias("row_dt"))
        .agg(F.count("*").alias("row_count"))
        for name, date_expr in _ROW_DATE_EXPRS.items()
    )
