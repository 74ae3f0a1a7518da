"""Parallel JDBC extraction of the operational tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cardwarden.schemas import SOURCE_TABLES
from cardwarden.sources.inputs import SourceTables

# SQL templates that hash a string key to an integer, by JDBC dialect. Keys are strings, so Spark's
# numeric range partitioning does not apply.
KEY_HASH_TEMPLATES = {
    "postgresql": "hashtext({key}::text)",
    "mysql": "CRC32({key})",
    "mariadb": "CRC32({key})",
    "oracle": "ORA_HASH({key})",
}


@dataclass(frozen=True)
class JdbcSource:
    """An operational database. `properties` holds the user, password and other JDBC settings.

    `key_hash` is an SQL template like those in `KEY_HASH_TEMPLATES`, for dialects not listed there.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "info"
    connections: int = 8
    key_hash: str | None = None

    def shares(self, key_col: str) -> list[str]:
        """Return one predicate per connection. Each row matches exactly one, even with a null key."""
        if self.connections == 1:
            return ["1 = 1"]
        template = self.key_hash or KEY_HASH_TEMPLATES.get(self.url.split(":")[1])
        if template is None:
            raise ValueError(
                "give a key_hash for this kind of database, or use one connection"
            )
        bucket_expr = (
            f"COALESCE(ABS(MOD({template.format(key=key_col)}, {self.connections})), 0)"
        )
        return [f"{bucket_expr} = {bucket}" for bucket in range(self.connections)]

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a full table, hash-partitioned on its first column."""
        table = f"{self.schema}.{name}"
        properties = {"fetchsize": "10000", **self.properties}
        key_col = spark.read.jdbc(self.url, table, properties=properties).columns[0]
        return spark.read.jdbc(
            self.url, table, predicates=self.shares(key_col), properties=properties
        )

    def read_source_tables(self, spark: SparkSession) -> SourceTables:
        """Read full extracts of the clients, accounts and cards tables."""
        return SourceTables(
            **{name: self.read_table(spark, name) for name in SOURCE_TABLES}
        )
