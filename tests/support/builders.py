"""Test data builders. All names and passport, phone and card numbers are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwarden import schemas
from cardwarden.sources.inputs import BankTables

START = datetime(2024, 1, 2, 23, 50)
HEADER = "id;time;amount;card;type;result;terminal"


def day(day_number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted trailing values or keys become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema: StructType | str, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_transaction(trans_id, time, card="K1", amt=10, result="SUCCESS", terminal="A"):
    timestamp = timestamp_at(time) if isinstance(time, (int, float)) else time
    amount = None if amt is None else Decimal(amt)
    return (str(trans_id), timestamp, card, "PURCHASE", amount, result, terminal)


def make_client(number, **overrides):
    return {
        "client_id": f"C{number}",
        "last_name": f"Last{number}",
        "first_name": "First",
        "patronymic": "Middle",
        "passport_num": f"P{number}",
        "phone": f"+0-{number}",
        **overrides,
    }


def bank(spark, transactions, holders=(1, 2), **overrides) -> BankTables:
    """Build bank tables from the given transactions and default dimension rows.

    Card Kn belongs to account An of client Cn. Terminals A and B are in cities A and B.
    """
    rows_by_table = {
        "transactions": transactions,
        "cards": [(f"K{number}", f"A{number}") for number in holders],
        "accounts": [(f"A{number}", None, f"C{number}") for number in holders],
        "clients": [make_client(number) for number in holders],
        "terminals": [("A", "POS", "A"), ("B", "POS", "B"), ("-", "WEB", None)],
        "blacklist": [],
        **overrides,
    }
    return BankTables(
        **{
            name: make_df(spark, getattr(schemas, name.upper()), rows_by_table[name])
            for name in rows_by_table
        }
    )


def make_file_rows(file_name: str, *lines: str) -> list[tuple]:
    """Return (file name, line number, text) rows for a transaction file, including its header."""
    return [
        (file_name, line_number, text)
        for line_number, text in enumerate([HEADER, *lines], start=1)
    ]


def make_transaction_line(
    trans_id, time="2024-01-02 10:00:00", amt="10,00", card="K1", terminal="A"
) -> str:
    return f"{trans_id};{time};{amt};{card};PURCHASE;SUCCESS;{terminal}"
