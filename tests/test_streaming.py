"""Tests for late data, micro-batch boundaries and failure recovery in the streaming jobs."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardwarden import schemas
from cardwarden.storage.days import affected_days_filter
from cardwarden.storage.table import Table
from cardwarden.streaming import activity, alerts, loads
from cardwarden.warehouse.layout import Warehouse
from tests.support.builders import (
    make_arrow_table,
    timestamp_at,
    bank,
    day,
    make_df,
    make_transaction_line,
    make_file_rows,
    make_transaction,
)
from tests.support.compare import collect_multiset

PROBING_SEQUENCE = [
    make_transaction(1, 0, amt=40, result="REJECT"),
    make_transaction(2, 300, amt=30, result="REJECT"),
    make_transaction(3, 700, amt=20, result="REJECT"),
    make_transaction(4, 1200, amt=10, terminal="B"),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new input file and runs a job from its checkpoint."""

    def write_and_process(job, rows, schema=schemas.TRANSACTIONS):
        input_dir = str(tmp_path / "inbox")
        make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(input_dir)
        job.catch_up(spark.readStream.schema(schema).parquet(input_dir))
        return job.result()

    return write_and_process


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "job")


def test_late_rows_trigger_and_retract_probing_alert(spark, deliver, location):
    job = alerts.ProbingAlerts(bank(spark, []), location)
    assert deliver(job, PROBING_SEQUENCE[1:]).isEmpty()
    assert collect_multiset(
        deliver(job, PROBING_SEQUENCE[:1]), "client_id", "trans_id"
    ) == {("C1", "4"): 1}
    assert deliver(job, [make_transaction("unrelated", 1300)]).count() == 1
    job.alerts.compact()
    assert deliver(job, [make_transaction("between", 100)]).isEmpty()


def test_city_hop_after_midnight_flags_previous_day_transaction(
    spark, deliver, location
):
    job = alerts.CityHopAlerts(bank(spark, []), location)
    assert deliver(
        job, [make_transaction(1, 0), make_transaction("too early", -0.5)]
    ).isEmpty()
    assert collect_multiset(
        deliver(job, [make_transaction(2, 3600, terminal="B")]), "trans_id"
    ) == Counter(zip("12"))
    assert collect_multiset(
        deliver(job, [make_transaction(3, 7200)]), "trans_id"
    ) == Counter(zip("123"))


def test_late_row_merges_two_sessions(spark, deliver, location):
    job = activity.CardSessions(spark, location)
    assert (
        deliver(job, [make_transaction(1, 0), make_transaction(2, 2400)]).count() == 2
    )
    assert deliver(job, [make_transaction("undated", None)]).count() == 2
    deliver(job, [make_transaction(3, 1200, result="REJECT")])
    assert collect_multiset(deliver(job, [make_transaction(4, 5)])) == {
        ("K1", timestamp_at(0), timestamp_at(2400), 4, 1, 30): 1
    }


def test_stale_or_duplicate_snapshot_does_not_overwrite_newer_values(
    spark, deliver, location
):
    job = loads.TerminalUpsert(spark, location)
    for day_no, city in ((3, "new"), (1, "old"), (2, "between"), (1, "old")):
        deliver(
            job,
            [(f"terminals_0{day_no}012024", "T1", None, city)],
            schemas.FEED_TERMINALS,
        )
    assert collect_multiset(job.result()) == {
        ("T1", None, "new", None, day(1), day(3)): 1
    }


def test_running_job_ingests_new_files_and_records_rejections(
    spark, tmp_path, location
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = loads.TerminalUpsert(spark, location)
    stream_df = spark.readStream.schema(schemas.FEED_TERMINALS).parquet(str(input_dir))
    query = job.start(stream_df, processingTime="100 milliseconds")
    try:
        for name, terminal_ids in (
            ("terminals_01012024", ["T1"]),
            ("terminals_02012024", ["T2", None]),
        ):
            arrow_table = make_arrow_table(
                schemas.FEED_TERMINALS,
                [(name, terminal_id) for terminal_id in terminal_ids],
            )
            pq.write_table(arrow_table, tmp_path / name)
            (tmp_path / name).rename(input_dir / name)
            # The first call may return after a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(job.result(), "terminal_id") == {("T1",): 1}
    validation_results = collect_multiset(job.file_checks.read(), "file_dt", "accepted")
    assert validation_results == Counter([(day(1), True), (day(2), False)])


def test_batch_reads_only_affected_day_partitions(spark, location):
    table = Table(spark, location, schemas.TRANSACTIONS, day_of="trans_date")
    rows = [make_transaction(n, n * 86_400) for n in range(-2, 3)] + [
        make_transaction("undated", None)
    ]
    table.append(make_df(spark, table.schema, rows))

    def read_affected_ids(time, margin_seconds):
        batch_df = make_df(spark, table.schema, [make_transaction("new", time)])
        affected_df = table.read(
            days=affected_days_filter(batch_df, "trans_date", margin_seconds)
        )
        return sorted(row.trans_id for row in affected_df.collect())

    assert read_affected_ids(0, 599) == ["0"]
    assert read_affected_ids(0, 600) == ["0", "1"]
    assert read_affected_ids(None, 600) == ["undated"]


def test_loads_snapshot_delivered_twice_in_one_batch(
    spark, deliver, tmp_path, location
):
    valid_rows = [("terminals_01012024", "T1")]
    duplicate_key_rows = [("terminals_02012024", "T2")] * 2
    make_df(spark, schemas.FEED_TERMINALS, valid_rows).write.parquet(
        str(tmp_path / "inbox")
    )
    job = loads.TerminalUpsert(spark, location)
    result_df = deliver(job, valid_rows + duplicate_key_rows, schemas.FEED_TERMINALS)
    assert collect_multiset(result_df, "terminal_id") == {("T1",): 1}


def test_new_rows_update_only_affected_sessions_and_hours(spark, deliver, tmp_path):
    sessions_job = activity.CardSessions(spark, str(tmp_path / "sessions"))
    hourly_job = activity.CityHourlyMetrics(bank(spark, []), str(tmp_path / "hourly"))
    deliver(sessions_job, [make_transaction(i, 7200 * i) for i in range(30)])
    deliver(hourly_job, [])
    deliver(
        sessions_job,
        [make_transaction("early", -3600), make_transaction("late", 7200 * 30)],
    )
    deliver(hourly_job, [])
    for state_table in (sessions_job.sessions, hourly_job.figures):
        assert state_table.changes.read().count() == state_table.read().count() == 32


def test_compaction_limits_file_count_across_batches_and_retry(
    spark, deliver, location, monkeypatch
):
    job = activity.CardSessions(spark, location)
    job.batches_per_compaction = 2
    for i in range(6):
        deliver(job, [make_transaction(i, i)])

    def process_then_fail(*args):
        activity.CardSessions.process(job, *args)
        raise OSError("the process dies here")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "process", process_then_fail)
        deliver(job, [make_transaction(6, 6)])
    assert collect_multiset(deliver(job, [make_transaction(7, 7)])) == {
        ("K1", timestamp_at(0), timestamp_at(7), 8, 0, 80): 1
    }
    changelog = job.sessions.changes
    assert len(changelog.read().inputFiles()) == 3 and len(changelog.tags()) == 6


def test_checkpoint_reset_does_not_skip_files_or_double_count_rows(
    spark, deliver, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for day_no in (1, 2):
        file_rows = make_file_rows(
            f"transactions_0{day_no}012024", make_transaction_line(day_no)
        )
        ledger_df = deliver(
            loads.TransactionIngest(warehouse),
            file_rows,
            schemas.FEED_TRANSACTION_LINES,
        )
        (tmp_path / "warehouse/ingest/checkpoint").rename(
            tmp_path / f"checkpoint-{day_no}"
        )
    assert collect_multiset(
        warehouse.tables["transactions"].read(), "trans_id"
    ) == Counter(zip("12"))
    assert collect_multiset(ledger_df, "file_dt", "inserted") == {
        (day(1), 1): 1,
        (day(2), 1): 1,
    }


def test_stateful_aggregation_rejects_new_checkpoint(
    spark, deliver, tmp_path, location
):
    deliver(activity.CardSessions(spark, location), [make_transaction(1, 0)])
    (tmp_path / "job/checkpoint").rename(tmp_path / "checkpoint")
    with pytest.raises(StreamingQueryException, match="new checkpoint"):
        deliver(activity.CardSessions(spark, location), [make_transaction(2, 0)])


def test_historical_rejections_count_towards_probing_alert(
    spark, deliver, tmp_path, location
):
    history = Warehouse(spark, str(tmp_path / "warehouse")).tables["transactions"]
    history.append(make_df(spark, history.schema, PROBING_SEQUENCE[:3]))
    job = alerts.ProbingAlerts(bank(spark, []), location, history=history)
    assert collect_multiset(deliver(job, PROBING_SEQUENCE[2:]), "trans_id") == {
        ("4",): 1
    }


def make_bank_with_blacklist(spark):
    return bank(spark, PROBING_SEQUENCE, blacklist=[(None, "P1")])


# Each case is (job factory, (input rows, input schema), (result columns, expected rows)).
RECOVERY_CASES = {
    "documents": (
        lambda spark, path: alerts.DocumentAlerts(
            make_bank_with_blacklist(spark), path
        ),
        (PROBING_SEQUENCE, schemas.TRANSACTIONS),
        (["event_type"], {(1,): 4}),
    ),
    "city hop": (
        lambda spark, path: alerts.CityHopAlerts(make_bank_with_blacklist(spark), path),
        (PROBING_SEQUENCE, schemas.TRANSACTIONS),
        (["card"], {("K1",): 4}),
    ),
    "probing": (
        lambda spark, path: alerts.ProbingAlerts(make_bank_with_blacklist(spark), path),
        (PROBING_SEQUENCE, schemas.TRANSACTIONS),
        (["trans_id"], {("4",): 1}),
    ),
    "rescreen": (
        lambda spark, path: alerts.BlacklistRescreen(
            make_bank_with_blacklist(spark), path
        ),
        ([("list", None, "P1")], schemas.FEED_BLACKLIST),
        (["passport_num"], {("P1",): 4}),
    ),
    "hourly": (
        lambda spark, path: activity.CityHourlyMetrics(
            make_bank_with_blacklist(spark), path
        ),
        (PROBING_SEQUENCE, schemas.TRANSACTIONS),
        (["transactions"], {(2,): 1, (1,): 2}),
    ),
    "bursts": (
        activity.RejectBursts,
        (PROBING_SEQUENCE, schemas.TRANSACTIONS),
        (["rejections"], {(3,): 2}),
    ),
    "sessions": (
        activity.CardSessions,
        (PROBING_SEQUENCE, schemas.TRANSACTIONS),
        (["transactions"], {(4,): 1}),
    ),
    "terminals": (
        loads.TerminalUpsert,
        ([("terminals_01012024", "T1")], schemas.FEED_TERMINALS),
        (["terminal_id"], {("T1",): 1}),
    ),
    "ingest": (
        lambda spark, path: loads.TransactionIngest(Warehouse(spark, path)),
        (
            make_file_rows(
                "transactions_02012024",
                make_transaction_line(1),
                make_transaction_line(2),
            ),
            schemas.FEED_TRANSACTION_LINES,
        ),
        (["status", "inserted"], {("loaded", 2): 1}),
    ),
}


@pytest.mark.parametrize("case", RECOVERY_CASES)
def test_batch_that_fails_after_write_is_applied_exactly_once(
    spark, deliver, location, monkeypatch, case
):
    make_job, (rows, schema), (columns, expected) = RECOVERY_CASES[case]
    original_write = Table._write

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("the process dies here")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_write", write_then_fail)
        deliver(make_job(spark, location), rows, schema)
    assert (
        collect_multiset(deliver(make_job(spark, location), [], schema), *columns)
        == expected
    )
