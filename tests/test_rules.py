"""Tests for boundary conditions of the four fraud rules and for report updates."""

from collections import Counter
from datetime import date, datetime

import pytest

from cardwarden.rules.definitions import RuleThresholds, Rule
from cardwarden.rules.links import enrich
from cardwarden.rules.report import find_fraud_events, update_report
from cardwarden.warehouse.layout import Warehouse
from tests.support.builders import (
    START,
    timestamp_at,
    bank,
    make_client,
    day,
    make_transaction,
)
from tests.support.compare import collect_multiset

# Each case holds one card's transactions as "second:city" and the expected hit times in seconds.
# "-" denotes a terminal without a city.
HOP_CASES = {
    "inclusive bound": ("0:A 3600:B", [0, 3600]),
    "just outside": ("0:A 3600.5:B", []),
    "same city": ("0:A 60:A", []),
    "not adjacent": ("0:A 60:A 120:B", [0, 60, 120]),
    "not transitive": ("0:A 3000:A 6000:B", [3000, 6000]),
    "same instant collapses": ("0:A 0:B", [0]),
    "no city in between": ("0:A 60:- 120:B", [0, 120]),
}

# Each case holds one client's attempts as "second:amount:result" and the expected hit times in seconds.
PROBING_CASES = {
    "inclusive bound": ("0:40:R 60:30:R 120:20:R 1200:10:S", [1200]),
    "just outside": ("0:40:R 60:30:R 120:20:R 1200.5:10:S", []),
    "two rejections": ("0:30:R 60:20:R 120:10:S", []),
    "equal amounts": ("0:40:R 60:30:R 120:30:R 180:10:S", []),
    "missing amount": ("0:40:R 60::R 120:20:R 180:10:S", []),
    "interrupted": ("0:50:R 60:40:R 90:35:S 120:30:R 180:10:S", []),
    "last four count": ("0:5:R 5000:40:R 5060:30:R 5120:20:R 5180:10:S", [5180]),
    "second success": ("0:40:R 60:30:R 120:20:R 180:10:S 240:5:S", [180]),
    "equal rows kept": ("0:4:R 0:3:R 0:2:R 0:1:S 0:4:R 0:3:R 0:2:R 0:1:S", [0, 0]),
}


def parse_attempts(spec, cards):
    result_by_code = {"R": "REJECT", "S": "SUCCESS"}
    attempts = [token.split(":") for token in spec.split()]
    return [
        make_transaction(
            f"{cards[0]}-{n}",
            float(seconds),
            cards[n % len(cards)],
            amt or None,
            result_by_code[code],
        )
        for n, (seconds, amt, code) in enumerate(attempts)
    ]


def group_seconds_by_passport(events):
    seconds_by_passport = {}
    for row in events.orderBy("event_dt").collect():
        seconds_by_passport.setdefault(row.passport_num, []).append(
            (row.event_dt - START).total_seconds()
        )
    return seconds_by_passport


@pytest.fixture(scope="module", params=["spark", "slicing_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def hop_hits(session):
    rows = [
        make_transaction(
            f"{case}-{n}", float(token.split(":")[0]), f"K{case}", terminal=token[-1]
        )
        for case, (spec, _) in HOP_CASES.items()
        for n, token in enumerate(spec.split())
    ]
    return group_seconds_by_passport(
        find_fraud_events(bank(session, rows, HOP_CASES), [Rule.CITY_HOP])
    )


@pytest.fixture(scope="module")
def probing_hits(session):
    rows = [
        row
        for case, (spec, _) in PROBING_CASES.items()
        for row in parse_attempts(spec, [f"K{case}"])
    ]
    events = find_fraud_events(
        bank(session, rows, PROBING_CASES), [Rule.AMOUNT_PROBING]
    )
    return group_seconds_by_passport(events)


@pytest.mark.parametrize("case", HOP_CASES)
def test_city_hop(hop_hits, case):
    assert hop_hits.get(f"P{case}", []) == HOP_CASES[case][1]


@pytest.mark.parametrize("case", PROBING_CASES)
def test_amount_probing(probing_hits, case):
    assert probing_hits.get(f"P{case}", []) == PROBING_CASES[case][1]


def test_city_hop_groups_by_known_card_and_probing_by_client(spark):
    probing_spec = PROBING_CASES["inclusive bound"][0]
    rows = parse_attempts(probing_spec, ["K1", "K1b"]) + parse_attempts(
        probing_spec, ["unknown", None]
    )
    rows += [
        make_transaction("h1", 9000, "K1"),
        make_transaction("h2", 9001, "K1b", terminal="B"),
    ]
    rows += [
        make_transaction("h3", 9000, "unknown"),
        make_transaction("h4", 9001, "unknown", terminal="B"),
    ]
    events = find_fraud_events(bank(spark, rows, cards=[("K1", "A1"), ("K1b", "A1")]))
    assert collect_multiset(events) == Counter(
        [
            (timestamp_at(1200), "P1", "Last1 First Middle", "+0-1", 4),
            (timestamp_at(1200), None, "  ", None, 4),
        ]
    )


def test_thresholds_are_configurable(spark):
    rows = parse_attempts(PROBING_CASES["two rejections"][0], ["K1"])
    rows += [
        make_transaction("h1", 0, "K2"),
        make_transaction("h2", 7200, "K2", terminal="B"),
    ]
    events = find_fraud_events(
        bank(spark, rows), limits=RuleThresholds(hop_seconds=7200, probing_rejections=2)
    )
    assert collect_multiset(events, "passport_num", "event_type") == {
        ("P1", 4): 1,
        ("P2", 3): 2,
    }


def test_passports_and_accounts_are_valid_through_expiry_date(spark):
    end_of_day = datetime(2024, 1, 2, 23, 59, 59, 999_999)
    next_day = datetime(2024, 1, 3)
    timestamps = [end_of_day, next_day, next_day, None]
    rows = [
        make_transaction(n, timestamp, result="REJECT")
        for n, timestamp in enumerate(timestamps)
    ]
    tables = bank(
        spark,
        [*rows, make_transaction("open-ended", next_day, "K2")],
        clients=[
            make_client(1, passport_valid_to=day(2), patronymic=None),
            make_client(2),
        ],
        accounts=[("A1", day(2), "C1"), ("A2", None, "C2")],
    )
    assert collect_multiset(
        find_fraud_events(tables), "event_dt", "fio", "event_type"
    ) == Counter([(next_day, "Last1 First ", 1), (next_day, "Last1 First ", 2)])


def test_blacklist_flags_earlier_and_undated_transactions(spark):
    rows = [
        make_transaction(1, 0),
        make_transaction(2, None),
        make_transaction(3, 0, "K2"),
    ]
    tables = bank(
        spark, rows, blacklist=[(day(20), "P1"), (None, "P1"), (day(1), "P2 ")]
    )
    assert collect_multiset(
        find_fraud_events(tables), "event_dt", "passport_num"
    ) == Counter([(timestamp_at(0), "P1"), (None, "P1")])


def test_card_join_key_trims_spaces_but_not_tabs(spark):
    rows = [
        make_transaction(1, 0, " K1 "),
        make_transaction(2, 0, "K1\t"),
        make_transaction(3, 0, None),
    ]
    enriched_df = enrich(bank(spark, rows, cards=[("K1", "A1"), ("K1 ", "gone")]))
    assert collect_multiset(
        enriched_df, "trans_id", "card_num", "account_num", "blacklisted"
    ) == Counter(
        [
            ("1", "K1", "A1", False),
            ("1", "K1 ", None, False),
            ("2", None, None, False),
            ("3", None, None, False),
        ]
    )


def test_hit_without_client_is_reported_once_with_first_report_date(spark, tmp_path):
    report = Warehouse(spark, str(tmp_path)).report
    tables = bank(spark, [make_transaction(1, 0)], accounts=[("A1", day(1), "gone")])
    update_report(tables, report)
    update_report(tables, report, day(9))
    assert collect_multiset(report.read()) == {
        (timestamp_at(0), None, "  ", None, 2, date.today()): 1
    }
