"""Helpers for comparing results regardless of row order."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from cardwarden.sources.dataset import TABLE_SCHEMAS


def collect_multiset(df, *columns) -> Counter:
    """Collect a DataFrame into a multiset of row tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a relative tolerance of 1e-9.
    """

    def get_column_types(table):
        return [(field.name, field.type) for field in table.schema]

    def get_sorted_rows(table):
        return sorted(
            to_tuples(table),
            key=lambda row: [(value is not None, value) for value in row],
        )

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        get_sorted_rows(actual), get_sorted_rows(expected)
    ):
        approx_values = (
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == tuple(approx_values)


def compute_roc_auc(scores, labels) -> float:
    """Compute ROC AUC from pandas Series of scores and boolean labels. Ties count as half."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / num_negatives
    )
