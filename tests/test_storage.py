"""Tests for atomic table writes and scratch space."""

from collections import Counter
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardwarden.schemas import COUNT, TEXT, TIME, build_schema
from cardwarden.session import run_concurrently
from cardwarden.storage import files
from cardwarden.storage.days import DAY_COLUMN
from cardwarden.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from cardwarden.storage.table import Table
from tests.support.builders import day, make_df
from tests.support.compare import collect_multiset


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), build_schema(id=COUNT))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_can_be_replaced_by_plan_that_reads_it(spark, table):
    assert table.read().schema == table.schema and ids(table.read()) == []
    table.append(spark.range(2))
    table.append(spark.range(5, 6))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id * 10 AS id"))
    assert ids(table.read()) == [0, 10, 50]
    assert ids(snapshot_df) == [0, 1, 5]
    assert len(table.superseded_folders()) == 2


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_preserves_existing_rows(spark, table, write):
    table.append(spark.range(2))
    failing_df = spark.range(0, 1000, 1, 4).selectExpr(
        "IF(id < 999, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]


def test_tagged_write_is_idempotent_after_compaction(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2), tag="second")
    table.compact()
    table.append(spark.range(1, 2), tag="second")
    assert ids(table.read()) == [0, 1]
    assert ids(table.read(before="second")) == [0]
    assert ids(table.read_tagged("second")) == [1]


def test_create_on_existing_table_preserves_rows_and_validates_schema(spark, table):
    table.create()
    table.append(spark.range(1))
    table.create()
    assert ids(table.read()) == [0]
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, table.path, build_schema(id=TEXT)).create()


def test_rows_are_partitioned_and_filtered_by_day(spark, tmp_path):
    table = Table(spark, str(tmp_path), build_schema(time=TIME), day_of="time")
    rows = [
        (datetime(2024, 1, 1, 23, 59),),
        (datetime(2024, 1, 2),),
        (datetime.min,),
        (None,),
    ]
    table.append(make_df(spark, table.schema, []))
    table.append(make_df(spark, table.schema, rows))
    assert collect_multiset(table.read()) == Counter(rows)
    assert collect_multiset(table.read(days=F.col(DAY_COLUMN) == day(2))) == Counter(
        rows[1:2]
    )
    assert len(list(tmp_path.glob("*/day=2024-01-01/*.parquet"))) == 1


def test_materialize_writes_to_session_checkpoint_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    materialized_df = materialize(session.range(3), "numbers")
    assert ids(materialized_df) == [0, 1, 2]
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_scratch_scope_removes_only_directories_created_inside_it(spark):
    outer_dir = scratch_folder(spark, "outer")
    with scratch_scope():
        inner_dirs = run_concurrently(
            spark, [partial(scratch_folder, spark, "inner")] * 2
        )
        assert all(files.exists(spark, path) for path in inner_dirs)
    later_dir = scratch_folder(spark, "later")
    assert not any(files.exists(spark, path) for path in inner_dirs)
    assert files.exists(spark, outer_dir) and files.exists(spark, later_dir)
