"""Generate small test datasets. All content, including the malformed lines, is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from cardwarden.sources.dataset import TABLE_SCHEMAS
from tests.support.builders import make_arrow_table, make_file_rows

# Bursts of activity around midnight, the holdout date, snapshot dates and two DST transitions.
BURST_START_TIMES = (
    datetime(2023, 11, 5, 0, 30),
    datetime(2024, 1, 16, 23, 0),
    datetime(2024, 1, 22, 23, 0),
    datetime(2024, 1, 23, 23, 0),
    datetime(2024, 1, 30, 23, 0),
    datetime(2024, 3, 10, 1, 15),
)
EXPIRY_DATES = (
    None,
    date(2024, 1, 22),
    date(2024, 1, 30),
    date(2024, 2, 29),
    date(2199, 1, 1),
)
CITIES = ("Ayr", "Ayr", "Ayr", "Ayr", "Ayr ", "AYR", "Ёлк", None)
FILE_DATES = ("20012024", "30012024", "31012024", "01022024")
MALFORMED_LINES = (
    "b1;2024-01-30 10:00:00;1,00;K1",
    "b2;2024-01-30 10:00:00;1,00;K1;PURCHASE;SUCCESS;T1;extra",
    ";2024-01-30 10:00:00;x;K1;PURCHASE;SUCCESS;T1",
    "b3;2024-02-30 10:00:00;x;K1;PURCHASE;SUCCESS;T1",
    "b3;2024-01-30 10:00:00;1,00;K1;PURCHASE;SUCCESS;T1",
    "b1;2024-01-30 10:00:00;1,00;K1;PURCHASE;SUCCESS;T1",
    "b4;2024-01-30 10:00:00;1.234,56;K1;PURCHASE;SUCCESS;T1",
    'b5;2024-01-30 10:00:00;"1,00;K1;PURCHASE;SUCCESS;T1',
)


def write_dataset(data_dir: Path, tables: dict[str, list]) -> str:
    """Write each table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate low-cardinality tables so that duplicates, ties and key collisions occur."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def generate_client(number):
        return (
            f"C{number}",
            maybe_null(
                choice(["Ёлкин", "ёлкин", "Елкин", "Ёлкина", "Lée", "Lee", "Le", ""])
            ),
            choice(["Ann", "Ann", "Ann", "Anna", None]),
            choice([None, None, None, "O"]),
            maybe_null(choice([date(1901, 1, 1), date(1901, 1, 1), date(1980, 5, 5)])),
            maybe_null(choice([f"P{rng.randrange(30)}"] * 9 + [""])),
            choice(EXPIRY_DATES),
            maybe_null(choice([f"+{rng.randrange(30)}"] * 8 + ["", "P1"])),
            date(2020, 1, 1),
            maybe_null(date(2021, 1, 1), 0.7),
        )

    def generate_account(number):
        return (
            f"A{number}",
            choice(EXPIRY_DATES),
            maybe_null(f"C{rng.randrange(44)}"),
            date(2020, 1, 1),
        )

    def generate_terminal(number):
        return (
            f"T{number}",
            maybe_null(choice(["POS", "ATM"])),
            choice(CITIES),
            choice(["a; b", '"c"\n']),
        )

    def generate_transactions(id_prefix, num_bursts):
        rows = []
        for _ in range(num_bursts):
            card = maybe_null(
                choice(["K0", f"K{rng.randrange(56)}", f"K{rng.randrange(8)}"]), 0.03
            )
            timestamp = choice(BURST_START_TIMES) + timedelta(
                seconds=300 * rng.randrange(30)
            )
            amount = Decimal(choice([90, 100, 100, 110, 5000]))
            burst_length = rng.randint(1, 7)
            terminal_id = f"T{rng.randrange(16)}"
            for step in range(burst_length):
                timestamp += timedelta(seconds=choice([0, 1, 1, 2, 60, 60.5, 400]))
                amount -= choice([0, 1, 1, 1, 2, 3, 50])
                default_result = "SUCCESS" if step == burst_length - 1 else "REJECT"
                row = (
                    maybe_null(timestamp, 0.02),
                    card and choice([card] * 20 + [f" {card} ", f"{card}\t"]),
                    maybe_null("PURCHASE"),
                    maybe_null(amount, 0.02),
                    choice(
                        [default_result] * 30 + ["SUCCESS", "REJECT ", "success", None]
                    ),
                    maybe_null(terminal_id, 0.03),
                )
                rows += [row] * choice([1] * 15 + [2])
        rows += [
            (BURST_START_TIMES[1], "K0", "PURCHASE", Decimal(7), "SUCCESS", "T1")
        ] * 60
        ids = rng.sample(range(3 * len(rows)), len(rows))
        return [(f"{id_prefix}{number}", *row) for number, row in zip(ids, rows)]

    def format_transaction_line(row):
        trans_id, timestamp, card, operation_type, amount, result, terminal_id = (
            "" if value is None else value for value in row
        )
        amount_formats = ["{},00", " {}.005\t", '"{},5"', "{}"]
        amount_text = choice(amount_formats).format(amount) if amount != "" else " "
        return f"{trans_id};{timestamp};{amount_text};{card};{operation_type};{result};{terminal_id}"

    cards = [
        (f"K{n}" + choice(["", "", " "]), maybe_null(f"A{rng.randrange(48)}"))
        for n in range(50)
    ]
    cards += [("  K1", cards[1][1]), ("  K2", "A3"), ("  K3", None)]
    clients = [generate_client(n) for n in range(40)]
    accounts = [generate_account(n) for n in range(45)]
    transaction_lines = [
        line_row
        for file_date in FILE_DATES[1:]
        for part in "ab"
        for line_row in make_file_rows(
            f"transactions_{file_date}_{part}.txt",
            "",
            *map(format_transaction_line, generate_transactions(choice(["", "0"]), 12)),
        )
    ]
    transaction_lines += make_file_rows(
        "transactions_02022024_broken.txt", *MALFORMED_LINES
    )
    transaction_lines += make_file_rows("transactions_29012024_empty.txt")
    for invalid_file_name in (
        "Transactions_30012024.txt",
        "transactions_31022024.txt",
        "notes.txt",
    ):
        transaction_lines += make_file_rows(invalid_file_name, MALFORMED_LINES[4])
    terminal_snapshots = [
        (f"terminals_{file_date}_{part}.xlsx", *generate_terminal(number))
        for file_date in (*FILE_DATES, "draft")
        for part in "ab"
        for number in rng.sample(range(15), 7)
    ]
    terminal_snapshots += [("terminals_02022024_twice.xlsx", *generate_terminal(1))] * 2
    terminal_snapshots += [
        ("terminals_02022024_null.xlsx", key, "POS", "Ayr") for key in ("T2", None)
    ]
    blacklist_rows = [
        (f"passport_blacklist_{file_date}.xlsx", choice(EXPIRY_DATES[:3]), f"P{number}")
        for file_date in FILE_DATES
        for number in rng.sample(range(8), 3)
    ]
    blacklist_rows += [
        ("passport_blacklist_31012024_null.xlsx", None, key) for key in ("P9", None)
    ]
    return {
        "fact_transactions": generate_transactions("", 260),
        "dim_clients": clients,
        "dim_accounts": accounts,
        "dim_cards": cards,
        "dim_terminals": [
            (*generate_terminal(n), choice(EXPIRY_DATES[:3]), choice(EXPIRY_DATES))
            for n in range(12)
        ],
        "src_clients": clients[2:25] + [generate_client(n) for n in range(25, 43)],
        "src_accounts": accounts[2:30]
        + [generate_account(n) for n in [*range(30, 47), 31]]
        + [(None,)],
        "src_cards": cards[2:] + [("K50", "A0", None, date(2024, 1, 1)), ("K51", "A1")],
        "feed_transaction_lines": transaction_lines,
        "feed_terminals": terminal_snapshots,
        "feed_blacklist": blacklist_rows,
    }
