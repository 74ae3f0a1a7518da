"""DataFrame utility functions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def apply_schema_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match `schema`, ignoring the source column names."""
    if len(df.columns) != len(schema):
        raise ValueError(f"expected the columns {schema.names}, found {df.columns}")
    return df.toDF(*schema.names).select(
        [F.col(field.name).cast(field.dataType) for field in schema]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting a Python worker."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, schema)
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def literal_map(mapping: Mapping) -> Column:
    """Convert a small dictionary to a literal map column."""
    return F.create_map(
        *(F.lit(element) for entry in mapping.items() for element in entry)
    )


def largest_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest input to `df` from plan statistics, without running a job.

    A source of unknown size is treated as very large.
    """
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )
