"""Tests for parsing and validation. The malformed lines are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from cardwarden import schemas
from cardwarden.sources.landing import assign_batches
from cardwarden.staging import refresh
from cardwarden.staging.transactions import parse_lines
from cardwarden.warehouse.layout import Warehouse
from tests.support.builders import day, make_df, make_transaction_line, make_file_rows
from tests.support.compare import collect_multiset

# Maps each input line to its expected parsed fields.
LINE_PARSING_CASES = {
    make_transaction_line("007", amt=" 1046,40\t"): {
        "trans_id": "007",
        "amt": Decimal("1046.40"),
        "fault": None,
    },
    make_transaction_line(1, amt='" +1.005 "'): {"amt": Decimal("1.01"), "fault": None},
    make_transaction_line(1, amt="-1,005"): {"amt": Decimal("-1.01"), "fault": None},
    make_transaction_line(1, amt="0" * 50 + "1,004" + "9" * 50): {
        "amt": Decimal("1.00"),
        "fault": None,
    },
    make_transaction_line(1, amt="9999999999999999,994"): {
        "amt": Decimal("9999999999999999.99"),
        "fault": None,
    },
    make_transaction_line(1, amt="9999999999999999,995"): {"fault": "bad_amount"},
    make_transaction_line(1, amt="  ", time=""): {
        "amt": None,
        "trans_date": None,
        "fault": None,
    },
    make_transaction_line(1, amt="1.234,56"): {"fault": "bad_amount"},
    make_transaction_line(1, amt="1e3"): {"fault": "bad_amount"},
    make_transaction_line(1, amt="1,"): {"fault": "bad_amount"},
    make_transaction_line(1, time="2024-03-10 02:30:00.5"): {
        "trans_date": datetime(2024, 3, 10, 2, 30, 0, 500_000)
    },
    make_transaction_line(1, time="2023-02-29 10:00:00", amt="x"): {
        "fault": "bad_time"
    },
    make_transaction_line(1, time="2024-01-02 24:00:00"): {"fault": "bad_time"},
    make_transaction_line(1, time="2024-01-02 23:59:60"): {"fault": "bad_time"},
    make_transaction_line(1, time="2024-01-02 10:00:00.1234567"): {"fault": "bad_time"},
    make_transaction_line(1, time="2024-01-02T10:00:00"): {"fault": "bad_time"},
    make_transaction_line(1, time=" 2024-01-02 10:00:00"): {"fault": "bad_time"},
    make_transaction_line(1, card='"K;1"', terminal='""'): {
        "card_num": "K;1",
        "terminal": None,
        "fault": None,
    },
    make_transaction_line(1, card=' "K1" '): {"card_num": ' "K1" ', "fault": None},
    make_transaction_line(1, card='"' + "long; " * 20_000 + '"'): {
        "card_num": "long; " * 20_000,
        "fault": None,
    },
    make_transaction_line(1, card='"K1'): {"fault": "field_count"},
    make_transaction_line(1) + ";": {"fault": "field_count"},
    " ": {"fault": "field_count"},
    make_transaction_line('""', time="never"): {"fault": "null_key"},
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = make_file_rows("transactions_02012024.txt", *LINE_PARSING_CASES)
    parsed_df = parse_lines(make_df(spark, schemas.FEED_TRANSACTION_LINES, rows))
    return {row.line_text: row for row in parsed_df.collect()}


@pytest.mark.parametrize("text", LINE_PARSING_CASES, ids=lambda text: text[:70])
def test_parses_line_into_expected_fields(parsed, text):
    assert {
        name: parsed[text][name] for name in LINE_PARSING_CASES[text]
    } == LINE_PARSING_CASES[text]


def test_assigns_batches_in_date_order_to_valid_file_names_only(spark):
    expected = {
        "transactions_01022024.txt": ("transactions", date(2024, 2, 1), 2),
        "transactions_31012024_a.txt": ("transactions", date(2024, 1, 31), 1),
        "transactions_310120249": ("transactions", date(2024, 1, 31), 1),
        "passport_blacklist_29022024": ("passport_blacklist", date(2024, 2, 29), 1),
        "terminals_29022023.xlsx": ("terminals", None, None),
        "terminals_01010000.xlsx": ("terminals", None, None),
        "terminals_1022024.xlsx": ("terminals", None, None),
        "Terminals_01022024.xlsx": (None, None, None),
    }
    batches_df = assign_batches(
        make_df(spark, "file_name string", [(name,) for name in expected])
    )
    assert {
        row.file_name: (row.feed, row.file_dt, row.batch_no)
        for row in batches_df.collect()
    } == expected


def test_invalid_file_is_fully_rejected_and_reported(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    valid_file, invalid_file, empty_file = (
        f"transactions_02012024_{suffix}.txt" for suffix in ("good", "bad", "empty")
    )
    rows = make_file_rows(
        valid_file, make_transaction_line(1), "", make_transaction_line(2)
    ) + make_file_rows(
        invalid_file,
        make_transaction_line(1),
        make_transaction_line(3),
        make_transaction_line(3),
    )
    lines_df = make_df(
        spark, schemas.FEED_TRANSACTION_LINES, rows + make_file_rows(empty_file)
    )

    assert refresh.refresh_transactions(lines_df, warehouse).rejected_files == 1
    staged_df = warehouse.staging["transactions"].read()
    assert collect_multiset(staged_df, "file_name", "trans_id") == Counter(
        [(valid_file, "1"), (valid_file, "2")]
    )
    checks_df = warehouse.file_checks["transactions"].read()
    validation_results = collect_multiset(
        checks_df, "file_name", "data_rows", "accepted"
    )
    assert validation_results == Counter(
        [(valid_file, 2, True), (invalid_file, 3, False), (empty_file, 0, True)]
    )
    quarantined = collect_multiset(warehouse.quarantine.read(), "line_no", "reason")
    assert quarantined == Counter([(3, "repeated_key"), (4, "repeated_key")])


def test_source_refresh_maps_columns_by_position_and_clears_staging_on_rejection(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    schema = "pan string, account string, made timestamp_ntz, changed date"
    valid_rows = [("K1", "A1", datetime(2024, 1, 1, 9)), ("K1 ", "A2")]

    assert refresh.refresh_source_table(
        make_df(spark, schema, valid_rows), warehouse, "cards"
    ).accepted
    staged_df = warehouse.staging["cards"].read()
    assert collect_multiset(staged_df, "card_num", "create_dt") == Counter(
        [("K1", day(1)), ("K1 ", None)]
    )

    invalid_df = make_df(spark, schema, [*valid_rows, valid_rows[0], (None,), (None,)])
    result = refresh.refresh_source_table(invalid_df, warehouse, "cards")
    assert result == refresh.SourceValidationResult(
        "cards", 5, null_keys=2, repeated_keys=1, accepted=False
    )
    assert warehouse.staging["cards"].read().isEmpty()
    assert collect_multiset(warehouse.source_checks["cards"].read()) == {
        ("cards", 5, 2, 1, False): 1
    }

    with pytest.raises(ValueError, match="expected the columns"):
        refresh.refresh_source_table(invalid_df.drop("made"), warehouse, "cards")
