"""Tests that single-pass loads match applying the files sequentially."""

import random
from collections import Counter

from cardwarden import schemas
from cardwarden.warehouse import loads
from cardwarden.warehouse.changes import build_terminal_versions, upsert_dimension
from tests.support.builders import make_client, day, make_df
from tests.support.compare import collect_multiset


def test_merge_terminals_matches_sequential_upserts(spark):
    rng = random.Random(1)
    days = [None, day(1), day(2), day(3), day(4)]
    existing = [
        (f"T{n}", "POS", "old", "here", *rng.choices(days, k=2)) for n in range(60)
    ]
    staged = [
        (f"file-{part}", f"T{n}", None, rng.choice(["x", "y", None]), part, date, None)
        for date in days[1:]
        for part in "abc"
        for n in rng.sample(range(120), 25)
    ]
    expected = {row[0]: row for row in existing}
    for _, key, *values, date, _ in staged:
        if key not in expected:
            expected[key] = (key, *values, date, None)
        elif expected[key][4] and expected[key][4] < date:
            expected[key] = (key, *values, expected[key][4], date)

    snapshots_df = make_df(
        spark, schemas.STAGED_TERMINALS, rng.sample(staged, len(staged))
    )
    merged_df = loads.merge_terminals(
        snapshots_df, make_df(spark, schemas.TERMINALS, existing)
    )
    assert collect_multiset(merged_df) == Counter(expected.values())
    assert collect_multiset(
        loads.merge_terminals(snapshots_df, merged_df)
    ) == collect_multiset(merged_df)


def test_new_transactions_keeps_earliest_version(spark):
    staged = [
        ("z-january", day(31), "7"),
        ("a-february", day(32), "7"),
        ("b", day(31), "007"),
        ("a", day(31), "007"),
        ("a", day(31), "stored"),
    ]
    new_df = loads.new_transactions(
        make_df(spark, schemas.STAGED_TRANSACTIONS, staged),
        make_df(spark, schemas.TRANSACTIONS, [("stored",)]),
    )
    assert collect_multiset(new_df, "trans_id", "file_name") == Counter(
        [("7", "z-january"), ("007", "a")]
    )


def test_blacklist_load_skips_only_existing_passports(spark):
    staged = [
        ("b", day(2), day(1), "P1"),
        ("b", day(2), day(2), "P2"),
        ("a", day(2), None, "P2"),
    ]
    new_df = loads.new_blacklist_entries(
        make_df(spark, schemas.STAGED_BLACKLIST, staged),
        make_df(spark, schemas.BLACKLIST, [(day(9), "P1")]),
    )
    assert collect_multiset(new_df, "passport_num", "entry_dt") == {("P2", None): 1}


def test_updates_are_ignored_by_insert_only_load_and_applied_by_upsert(spark):
    target_df = make_df(
        spark, schemas.CLIENTS, [make_client(n, create_dt=day(1)) for n in (1, 2, 3)]
    )
    audit_dates = {"create_dt": day(5), "update_dt": day(6)}
    source_df = make_df(
        spark,
        schemas.CLIENTS,
        [
            make_client(1, **audit_dates),
            make_client(2, phone=None),
            make_client(4, **audit_dates),
        ],
    )
    columns = ("client_id", "phone", "create_dt", "update_dt")
    inserted_df = loads.new_dimension_rows(source_df, target_df)
    assert collect_multiset(inserted_df, *columns) == {("C4", "+0-4", day(5), None): 1}

    merged_df = upsert_dimension(source_df, target_df, day(9))
    assert collect_multiset(merged_df, *columns, "action") == Counter(
        [
            ("C1", "+0-1", day(1), None, "kept"),
            ("C2", None, day(1), day(9), "updated"),
            ("C3", "+0-3", day(1), None, "kept"),
            ("C4", "+0-4", day(5), None, "inserted"),
        ]
    )
    assert collect_multiset(
        upsert_dimension(source_df, merged_df.drop("action"), day(10)), "action"
    ) == {("kept",): 4}


def test_terminal_versions_track_reverted_values_and_ignore_date_gaps(spark):
    city_by_day = {1: "A", 3: "A", 4: None, 5: None, 6: "A"}
    staged = [
        ("file", "T1", None, city, None, day(n)) for n, city in city_by_day.items()
    ]
    versions_df = build_terminal_versions(
        make_df(spark, schemas.STAGED_TERMINALS, staged)
    )
    assert collect_multiset(
        versions_df, "version_no", "terminal_city", "valid_from", "valid_to"
    ) == Counter(
        [(1, "A", day(1), day(4)), (2, None, day(4), day(6)), (3, "A", day(6), None)]
    )
