"""Explicit schemas for every input and stored table. Schema inference is never used.

Identifiers are strings to preserve leading zeros. Timestamps have no time zone, so calendar dates
do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()
COUNT = LongType()
AMOUNT = DecimalType(18, 2)
AMOUNT_SUM = DecimalType(28, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS = build_schema(
    trans_id=TEXT,
    trans_date=TIME,
    card_num=TEXT,
    oper_type=TEXT,
    amt=AMOUNT,
    oper_result=TEXT,
    terminal=TEXT,
)
BLACKLIST = build_schema(entry_dt=DATE, passport_num=TEXT)
TERMINALS = build_schema(
    terminal_id=TEXT,
    terminal_type=TEXT,
    terminal_city=TEXT,
    terminal_address=TEXT,
    create_dt=DATE,
    update_dt=DATE,
)
CARDS = build_schema(card_num=TEXT, account_num=TEXT, create_dt=DATE, update_dt=DATE)
ACCOUNTS = build_schema(
    account_num=TEXT, valid_to=DATE, client=TEXT, create_dt=DATE, update_dt=DATE
)
CLIENTS = build_schema(
    client_id=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    patronymic=TEXT,
    date_of_birth=DATE,
    passport_num=TEXT,
    passport_valid_to=DATE,
    phone=TEXT,
    create_dt=DATE,
    update_dt=DATE,
)
FRAUD_REPORT = build_schema(
    event_dt=TIME,
    passport_num=TEXT,
    fio=TEXT,
    phone=TEXT,
    event_type=IntegerType(),
    report_dt=DATE,
)

FEED_TRANSACTION_LINES = build_schema(file_name=TEXT, line_no=COUNT, line_text=TEXT)
FEED_TERMINALS = build_schema(
    file_name=TEXT,
    terminal_id=TEXT,
    terminal_type=TEXT,
    terminal_city=TEXT,
    terminal_address=TEXT,
)
FEED_BLACKLIST = build_schema(file_name=TEXT, entry_dt=DATE, passport_num=TEXT)
WORKBOOKS = build_schema(file_name=TEXT, file_bytes=BinaryType())

STAGED_TRANSACTIONS = build_schema(
    file_name=TEXT,
    file_dt=DATE,
    trans_id=TEXT,
    trans_date=TIME,
    amt=AMOUNT,
    card_num=TEXT,
    oper_type=TEXT,
    oper_result=TEXT,
    terminal=TEXT,
)
STAGED_TERMINALS = StructType([StructField("file_name", TEXT), *TERMINALS])
STAGED_BLACKLIST = build_schema(
    file_name=TEXT, file_dt=DATE, entry_dt=DATE, passport_num=TEXT
)

FILE_CHECKS = build_schema(
    file_name=TEXT,
    file_dt=DATE,
    data_rows=COUNT,
    unreadable_rows=COUNT,
    null_keys=COUNT,
    repeated_keys=COUNT,
    accepted=FLAG,
)
SOURCE_CHECKS = build_schema(
    table_name=TEXT,
    source_rows=COUNT,
    null_keys=COUNT,
    repeated_keys=COUNT,
    accepted=FLAG,
)
BAD_LINES = build_schema(file_name=TEXT, line_no=COUNT, line_text=TEXT, reason=TEXT)
CONSUMED_FILES = build_schema(
    file_name=TEXT, file_dt=DATE, data_rows=COUNT, report_dt=DATE
)
RUN_LOG = build_schema(logged_at=TIME, report_dt=DATE, status=TEXT, detail=TEXT)
WITHDRAWN_FILES = build_schema(file_name=TEXT)
WITHDRAWALS = build_schema(
    trans_id=TEXT,
    action=TEXT,
    old_file=TEXT,
    new_file=TEXT,
    old_amt=AMOUNT,
    new_amt=AMOUNT,
)

TERMINAL_ATTRIBUTES = ("terminal_type", "terminal_city", "terminal_address")
BOOKKEEPING_COLUMNS = ("create_dt", "update_dt")

# Operational source tables. The first column of each is its primary key.
SOURCE_TABLES = {"clients": CLIENTS, "accounts": ACCOUNTS, "cards": CARDS}


def get_key_column(schema: StructType) -> str:
    """Return a dimension's primary key column."""
    return schema.names[0]


def get_attribute_columns(schema: StructType) -> list[str]:
    """Return a dimension's attribute columns, excluding the primary key and audit columns."""
    return [name for name in schema.names[1:] if name not in BOOKKEEPING_COLUMNS]
