"""Tests for the number of rows shuffled per transaction with auto-broadcast disabled."""

import pytest
from pyspark.sql import functions as F

from cardwarden.graphs import communities
from cardwarden.rules.hits import find_hits
from cardwarden.streaming import activity, alerts
from cardwarden.streaming.replay import replay, assign_batch_by_hash
from cardwarden.streaming.state import filter_near_arrivals
from tests.support.builders import bank, day, make_transaction
from tests.support.compare import collect_multiset
from tests.support.scans import count_shuffled_rows

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def transactions(session):
    """Generate synthetic transactions for 300 cards over six weeks, one every ten minutes."""
    return session.range(0, NUM_ROWS, 1, 2).selectExpr(
        "string(id) AS trans_id",
        "TIMESTAMP_NTZ '2023-12-15' + make_dt_interval(0, 0, int(10 * id)) AS trans_date",
        "concat('K', id % 300) AS card_num",
        "CAST(10 AS DECIMAL(18, 2)) AS amt",
        "'SUCCESS' AS oper_result",
        "'A' AS terminal",
    )


def measure_shuffle_per_input_row(job, transactions) -> float:
    return (
        count_shuffled_rows(
            job.spark,
            lambda: replay(job, transactions, assign_batch_by_hash("trans_id")),
        )
        / NUM_ROWS
    )


def test_probing_alerts_shuffle_is_bounded_for_large_batch(
    session, transactions, tmp_path
):
    job = alerts.ProbingAlerts(bank(session, []), str(tmp_path))
    assert 1 <= measure_shuffle_per_input_row(job, transactions) < 5


def test_filter_near_arrivals_shuffles_only_smaller_side(session, transactions):
    small_df = transactions.filter(F.col("trans_id").isin("1", "2"))
    for df, arrivals_df in ((small_df, transactions), (transactions, small_df)):
        result_df = filter_near_arrivals(df, arrivals_df, "card_num", 1200, (-1, 0, 1))
        assert count_shuffled_rows(
            session, result_df.distinct
        ) < NUM_ROWS / 10 and collect_multiset(result_df) == collect_multiset(small_df)


@pytest.fixture(scope="module")
def town_uses(transactions):
    """Assign each card to one of five 12-terminal towns, with occasional cross-town transactions."""
    town_expr = "IF(pmod(hash(trans_id), 20) = 0, 0, int(trans_id) % 5)"
    terminal_expr = f"concat('T', {town_expr}, '-', pmod(xxhash64(trans_id), 12))"
    return transactions.withColumn("terminal", F.expr(terminal_expr))


def test_community_detection_shuffle_is_bounded(session, town_uses):
    shuffled_rows = count_shuffled_rows(
        session, lambda: communities.find_cross_community_transactions(town_uses)
    )
    assert NUM_ROWS <= shuffled_rows < 10 * NUM_ROWS


def test_splitting_hub_adjacency_lists_preserves_communities(town_uses, monkeypatch):
    expected = collect_multiset(communities.find_communities(town_uses))
    monkeypatch.setattr(communities, "HUB_STRENGTH", 1000)
    assert collect_multiset(communities.find_communities(town_uses)) == expected


def test_community_sizes_do_not_reshuffle_edges(session, town_uses):
    nodes = communities.find_communities(town_uses)
    assert (
        nodes.count() == 360 and count_shuffled_rows(session, lambda: nodes) < 2 * 360
    )


def test_card_sessions_shuffle_is_bounded(session, transactions, tmp_path):
    job = activity.CardSessions(session, str(tmp_path))
    assert 1 <= measure_shuffle_per_input_row(job, transactions) < 7
    assert job.result().count() == NUM_ROWS


def test_city_hop_alerts_shuffle_is_bounded_and_limited_to_batch_cards(
    session, transactions, tmp_path
):
    job = alerts.CityHopAlerts(
        bank(session, [], holders=range(NUM_ROWS)), str(tmp_path)
    )
    hop_columns = {"trans_id": F.lit("hop"), "terminal": F.lit("B")}
    input_df = transactions.union(
        transactions.filter("trans_id = '1'").withColumns(hop_columns)
    )
    assert 1 <= measure_shuffle_per_input_row(job, input_df) < 4.5
    assert collect_multiset(job.result(), "trans_id") == {("1",): 1, ("hop",): 1}


def test_incremental_hits_look_back_across_midnight_without_shuffling_older_rows(
    session,
):
    older_rows = [
        make_transaction(f"old{n}", -4000 - 60 * n, terminal="AB"[n % 2])
        for n in range(500)
    ]
    hop_rows = [
        make_transaction("before", -3000),
        make_transaction("midnight", 600, terminal="B"),
    ]
    rejections = [
        make_transaction(n, 400 * n - 600, "K2", 40 - n, "REJECT") for n in range(3)
    ]
    tables = bank(
        session,
        [*older_rows, *hop_rows, *rejections, make_transaction("success", 600, "K2")],
    )
    recent_hits = find_hits(tables, since=day(3))
    assert collect_multiset(recent_hits, "trans_id", "event_type") == {
        ("midnight", 3): 1,
        ("success", 4): 1,
    }
    assert count_shuffled_rows(session, lambda: recent_hits) < len(older_rows)
