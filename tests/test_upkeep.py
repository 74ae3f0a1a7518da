"""Tests for fact table file rollback, compaction, and publishing tables for external readers."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.staging.refresh import refresh_transactions
from cardwarden.storage import files, table
from cardwarden.storage.export import export_table
from cardwarden.warehouse import jobs
from cardwarden.warehouse.layout import Warehouse
from cardwarden.warehouse.loads import load_table
from cardwarden.warehouse.maintenance import compact_fact, roll_back_files
from cardwarden.warehouse.sql import LOAD_TRANSACTIONS
from tests.support.builders import (
    day,
    make_df,
    make_transaction_line,
    make_file_rows,
    make_transaction,
)
from tests.support.compare import assert_same_table, collect_multiset, run_sql


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def fact(warehouse):
    return warehouse.tables["transactions"]


def append(fact, *rows):
    fact.append(make_df(fact.spark, fact.schema, rows))


def test_rollback_restores_fact_as_if_files_were_never_loaded(spark, warehouse, fact):
    append(fact, make_transaction("stored", 0, amt=1))
    incorrect_lines = [
        make_transaction_line(trans_id, amt="3")
        for trans_id in ("stored", "earlier", "again")
    ]
    file_rows = [
        *make_file_rows(
            "transactions_02012024", make_transaction_line("earlier", amt="2")
        ),
        *make_file_rows(
            "transactions_03012024",
            *incorrect_lines,
            make_transaction_line("alone", "2023-05-05 10:00:00", ""),
        ),
        *make_file_rows(
            "transactions_03012024_b", make_transaction_line("undated", "", "3")
        ),
        *make_file_rows(
            "transactions_04012024_bad",
            make_transaction_line("alone"),
            make_transaction_line("x", amt="five"),
        ),
        *make_file_rows(
            "transactions_04012024",
            make_transaction_line("again", "2024-01-09 10:00:00", "4"),
        ),
        *make_file_rows(
            "transactions_05012024", make_transaction_line("again", amt="5")
        ),
    ]
    lines_df = make_df(spark, schemas.FEED_TRANSACTION_LINES, file_rows)
    refresh_transactions(lines_df, warehouse)
    load_table(warehouse, "transactions")
    compact_fact(warehouse)
    for _ in range(2):
        assert collect_multiset(roll_back_files(warehouse, lines_df, day(3))) == {
            (
                "again",
                "replaced",
                "transactions_03012024",
                "transactions_04012024",
                3,
                4,
            ): 1,
            ("alone", "removed", "transactions_03012024", None, None, None): 1,
            ("undated", "removed", "transactions_03012024_b", None, 3, None): 1,
        }
        amounts_by_id = dict(
            collect_multiset(fact.read(), "trans_id", "amt").elements()
        )
        assert (
            amounts_by_id == {"stored": 1, "earlier": 2, "again": 4}
            and fact.read().count() == 3
        )
    assert collect_multiset(
        roll_back_files(warehouse, lines_df, day(4)), "trans_id", "new_amt"
    ) == {("again", 5): 1}


def test_compaction_rewrites_only_fragmented_partitions_and_deletes_old_files(
    warehouse, fact
):
    append(fact, make_transaction("alone", -86_400))
    for i in range(4):
        append(fact, make_transaction(i, 0), make_transaction(f"undated {i}", None))
    expected_rows, (untouched_file,) = collect_multiset(fact.read()), Path(
        fact.path
    ).glob("*/day=2024-01-01/*.parquet")
    with pytest.raises(PySparkException):
        fact.compact(condense=lambda df: df.filter(F.raise_error("lost").isNull()))
    assert collect_multiset(fact.read()) == expected_rows

    assert compact_fact(warehouse, rows_per_file=3) == []
    file_counts = {row.day: row.files for row in fact.file_counts().collect()}
    assert (
        collect_multiset(fact.read()) == expected_rows
        and max(file_counts.values()) <= 2
        and untouched_file.exists()
    )
    assert len(list(Path(fact.path).rglob("*.parquet"))) == sum(file_counts.values())
    version = fact.version()
    compact_fact(warehouse, rows_per_file=3)
    assert fact.version() == version


def test_compaction_lists_but_does_not_delete_directories_from_other_runs(
    warehouse, fact, monkeypatch
):
    append(fact, make_transaction(1, 0))
    append(fact, make_transaction(2, 0))
    monkeypatch.setattr(table, "_own_writes", set())
    superseded_dirs = compact_fact(warehouse)
    assert len(superseded_dirs) == 2 and all(
        Path(path).exists() for path in superseded_dirs
    )


def test_compaction_job_totals_match_loaded_transactions(spark, rough_dir):
    daily_stats_df = jobs.fact_compaction(spark, rough_dir)
    expected_sql = f"""SELECT trans_date::DATE AS event_day, count(*) AS transactions,
                          coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt
                   FROM ({LOAD_TRANSACTIONS}) GROUP BY 1"""
    assert_same_table(
        daily_stats_df.select(daily_stats_df.columns[:3]).toArrow(),
        run_sql(rough_dir, expected_sql),
    )
    assert daily_stats_df.agg(
        F.max("files_before") > 1, F.max("files_after")
    ).first() == (True, 1)


def test_publish_exposes_exactly_the_current_rows_to_external_readers(
    spark, warehouse, fact
):
    def read_published(name):
        return pq.read_table(f"{warehouse.published}/{name}")

    def list_published_files():
        return set(Path(warehouse.published).glob("[a-z]*/*"))

    terminals = warehouse.tables["terminals"]
    file_snapshots = []
    for i, city in enumerate(["Ayr", "Bath"]):
        terminals.replace(make_df(spark, terminals.schema, [("T1", None, city)]))
        append(fact, make_transaction(i, 0))
        warehouse.publish()
        file_snapshots.append(list_published_files())
    assert read_published("terminals")["terminal_city"].to_pylist() == ["Bath"]
    assert_same_table(read_published("transactions"), fact.read().toArrow())
    assert read_published("fraud_report").column_names == schemas.FRAUD_REPORT.names
    assert {path.parent.name for path in file_snapshots[0] - file_snapshots[1]} == {
        "terminals"
    }
    warehouse.publish()
    assert list_published_files() == file_snapshots[1]


@pytest.mark.parametrize("write", [table.Table.append, table.Table.replace])
def test_failed_export_preserves_existing_rows_and_can_be_retried(
    spark, tmp_path, monkeypatch, write
):
    source_table = table.Table(
        spark, str(tmp_path / "numbers"), schemas.build_schema(id=schemas.COUNT)
    )
    export_dir = str(tmp_path / "published")
    original_move = files.move
    move_calls = Counter()

    def read_exported_ids():
        return sorted(pq.read_table(f"{export_dir}/numbers")["id"].to_pylist())

    def fail_on_second_move(*args):
        move_calls.update(["made"])
        if move_calls["made"] == 2:
            raise OSError("the store goes away here")
        original_move(*args)

    source_table.append(spark.range(1))
    export_table(source_table, export_dir, "numbers")
    write(source_table, spark.range(1, 5, numPartitions=4))
    monkeypatch.setattr(files, "move", fail_on_second_move)
    with pytest.raises(OSError):
        export_table(source_table, export_dir, "numbers")
    assert 0 in read_exported_ids()
    export_table(source_table, export_dir, "numbers")
    assert read_exported_ids() == sorted(
        row.id for row in source_table.read().collect()
    )
