"""Test boundaries and ties in investigations, audits and marts against hand-computed results."""

from collections import Counter

import pytest

from cardwarden import schemas
from cardwarden.audit.feeds import diff_blacklists
from cardwarden.audit.integrity import find_duplicate_charges
from cardwarden.investigation.casework import group_events_into_cases
from cardwarden.investigation.documents import find_expiring_documents
from cardwarden.investigation.hop_analysis import build_hop_evidence
from cardwarden.investigation.terminals import points_of_compromise, score_terminals
from cardwarden.marts.timelines import compute_card_velocity, find_amount_outliers
from cardwarden.operators import sampling
from cardwarden.staging.feeds import validate_blacklist
from tests.support.builders import (
    timestamp_at,
    bank,
    make_client,
    day,
    make_df,
    make_transaction,
)
from tests.support.compare import collect_multiset

HOUR, DAY, INSTANT = 3600, 86_400, 1e-6


def test_duplicate_charge_must_be_within_60_seconds_of_previous(spark):
    offsets_by_id = {"10": 0, "9": 0, "c": 60, "d": 120 + INSTANT}
    rows = [make_transaction(*args) for args in offsets_by_id.items()] + [
        make_transaction("other amount", 1, amt=11)
    ]
    duplicates_df = find_duplicate_charges(bank(spark, rows).transactions)
    assert collect_multiset(
        duplicates_df, "trans_id", "prev_trans_id", "gap_seconds"
    ) == Counter([("9", "10", 0), ("c", "9", 60)])


def test_exposure_window_looks_back_168_hours_and_excludes_hit_time(spark):
    lead_times = {
        "in time": 168 * HOUR,
        "too early": 168 * HOUR + INSTANT,
        "at the hit": 0,
    }
    terminal_visits = [
        ("A", 0),
        ("B", 1),
        *((terminal, -lead_time) for terminal, lead_time in lead_times.items()),
    ]
    rows = [
        make_transaction(
            f"{number} {terminal}", offset, f"K{number}", terminal=terminal
        )
        for number in (1, 2, 3)
        for terminal, offset in terminal_visits
    ]
    rows.append(make_transaction("no victim", None, "K4", terminal="in time"))
    compromised_df = points_of_compromise(bank(spark, rows, holders=(1, 2, 3)))
    assert collect_multiset(compromised_df) == {("in time", 3, 4, 0.75): 1}


def test_events_exactly_one_day_apart_belong_to_same_case(spark):
    events = [(0, 3), (DAY, 4), (DAY, 4), (2 * DAY + INSTANT, 1)]
    rows = [
        (timestamp_at(offset), None, "  ", None, rule) for offset, rule in events
    ] + [(None, None, "  ")]
    cases_df = group_events_into_cases(make_df(spark, schemas.FRAUD_REPORT, rows))
    assert collect_multiset(cases_df, "first_event", "hits", "event_types") == Counter(
        [(timestamp_at(0), 3, "3,4"), (timestamp_at(2 * DAY + INSTANT), 1, "1")]
    )


def test_document_expiry_window_includes_today_through_day_30(spark):
    clients = [make_client(n, passport_valid_to=day(n)) for n in (9, 10, 40, 41)]
    tables = bank(
        spark, [make_transaction(1, 0, "K40")], holders=(9, 10, 40, 41), clients=clients
    )
    expiring_df = find_expiring_documents(tables, day(10))
    assert collect_multiset(
        expiring_df, "holder_id", "days_left", "transactions", "last_used"
    ) == Counter([("C10", 0, 0, None), ("C40", 30, 1, timestamp_at(0))])


def test_nearest_partner_tie_resolves_to_lexicographically_smallest_id(spark):
    rows = [
        make_transaction(1, 0),
        make_transaction(9, -60, terminal="B"),
        make_transaction(10, 60, terminal="B"),
    ]
    evidence_df = build_hop_evidence(bank(spark, rows))
    assert collect_multiset(
        evidence_df, "trans_id", "partner_count", "partner_id", "gap_seconds"
    ) == Counter([("1", 2, "10", 60), ("9", 1, "1", 60), ("10", 1, "1", 60)])


def test_tied_terminals_have_same_rank(spark):
    terminals = [(name, None, "Ayr") for name in "XYZ"] + [("B", None, "Bath"), ("W",)]
    rows = [make_transaction(name, 0, terminal=name) for name in "XYB"]
    scores_df = score_terminals(bank(spark, rows, terminals=terminals))
    assert collect_multiset(
        scores_df, "terminal_id", "flagged_share", "city_rank"
    ) == Counter(
        [("X", 1, 1), ("Y", 1, 1), ("Z", None, 3), ("B", 1, 1), ("W", None, 1)]
    )


def test_card_velocity_window_bounds_are_inclusive(spark):
    offsets = [0, 0, -HOUR, -HOUR - INSTANT, -DAY, -DAY - INSTANT]
    transactions_df = bank(
        spark, [make_transaction(*args) for args in enumerate(offsets)]
    ).transactions
    latest_df = compute_card_velocity(transactions_df).filter("trans_id IN ('0', '1')")
    assert collect_multiset(latest_df, "count_1h", "count_24h", "success_amt_24h") == {
        (3, 5, 50): 2
    }


def test_outlier_must_exceed_median_by_more_than_10_mads(spark):
    amounts = [9, 9, 9, 9, 10, 10, 11, 11, 20, "20.01"]
    transactions_df = bank(
        spark, [make_transaction(n, 0, amt=amt) for n, amt in enumerate(amounts)]
    ).transactions
    assert collect_multiset(
        find_amount_outliers(transactions_df), "trans_id", "median_amt", "mad"
    ) == {("9", 10, 1): 1}


def test_rejected_blacklist_file_does_not_add_or_drop_passports(spark):
    blacklists = {
        "01012024": ["steady", "hidden", "leaves unseen", "leaves"],
        "02012024": ["steady", "joins"],
        "02012024_rejected": ["hidden", "leaves unseen", "never accepted", None],
        "03012024": ["steady", "hidden", "joins"],
    }
    rows = [
        (f"passport_blacklist_{suffix}", None, passport)
        for suffix in blacklists
        for passport in blacklists[suffix]
    ]
    validation = validate_blacklist(make_df(spark, schemas.FEED_BLACKLIST, rows))
    changes_df = diff_blacklists(validation.accepted, validation.rejected)
    assert collect_multiset(changes_df, "file_dt", "passport_num", "change") == {
        (day(2), "joins", "added"): 1,
        (day(2), "leaves", "dropped"): 1,
        (day(3), "leaves unseen", "dropped"): 1,
    }


@pytest.mark.parametrize(
    "safety", [sampling.SAFETY, -10], ids=["ample shortlist", "short one"]
)
def test_stratified_sample_selects_smallest_hashes(spark, monkeypatch, safety):
    monkeypatch.setattr(sampling, "SAFETY", safety)
    population_df = spark.range(40_100).selectExpr("int(id < 100) AS rule", "id")
    sample_df = sampling.stratified_sample(population_df, "rule", "id", 5000, seed=1)
    assert collect_multiset(sample_df, "rule", "population", "weight") == {
        (0, 40_000, 8): 5000,
        (1, 100, 1): 100,
    }
    hashed_df = population_df.filter("rule = 0").selectExpr(
        "id", "xxhash64(1, rule, id) AS ticket"
    )
    assert collect_multiset(sample_df.filter("rule = 0"), "id") == collect_multiset(
        hashed_df.orderBy("ticket").limit(5000), "id"
    )
