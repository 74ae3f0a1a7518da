"""Decode XLSX workbooks into typed rows in parallel.

Spark distributes the files across tasks and casts the cell values. Each workbook is decoded by a
single task, which is bounded work: the format allows about a million rows per sheet.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType

from cardwarden.schemas import FEED_TERMINALS, FLAG, TEXT, build_schema
from cardwarden.session import get_shuffle_partitions
from cardwarden.sources import xlsx
from cardwarden.storage.scratch import materialize_measured

log = logging.getLogger(__name__)

# Pickle the decoder module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

SHEET_ROWS_SCHEMA = build_schema(
    file_name=TEXT,
    row_no=IntegerType(),
    cells=ArrayType(TEXT),
    numeric=ArrayType(FLAG),
    error=TEXT,
)

# Excel serial dates count days from this epoch; the bounds cover years 1 to 9999.
EXCEL_EPOCH = "1899-12-30"
EXCEL_SERIAL_BOUNDS = (-693_593, 2_958_465)


def decode_workbooks(workbooks_df: DataFrame, num_columns: int) -> DataFrame:
    """Decode the first `num_columns` cells of each workbook row, skipping the header.

    An unreadable file produces one row with its `error` and does not affect the other files. The
    result is materialized, so that rows and errors can both be read without decoding twice.
    """
    arrow_schema = to_arrow_schema(SHEET_ROWS_SCHEMA)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def decode_file(file_name: str, content: bytes) -> list[pa.RecordBatch]:
        try:
            sheet = xlsx.read_first_sheet(content, num_columns)
            rows = [(file_name, *row, None) for row in sheet if row[0] > 1]
            return [to_record_batch(rows)] if rows else []
        except (*xlsx.UNREADABLE, pa.ArrowException) as error:
            return [
                to_record_batch(
                    [(file_name, None, None, None, f"{type(error).__name__}: {error}")]
                )
            ]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                yield from decode_file(file_name, content.as_py())

    repartitioned_df = workbooks_df.repartition(
        get_shuffle_partitions(workbooks_df.sparkSession), "file_name"
    )
    decoded, error_count = materialize_measured(
        repartitioned_df.mapInArrow(decode_partition, SHEET_ROWS_SCHEMA),
        "workbooks",
        F.count("error"),
    )
    if error_count:
        log.warning("%d workbook(s) could not be read", error_count)
    return decoded


def get_unreadable_workbooks(decoded: DataFrame) -> DataFrame:
    """Return the `file_name` and `error` of each workbook that failed to decode."""
    return decoded.where("error IS NOT NULL").select("file_name", "error")


def terminal_rows(decoded: DataFrame) -> DataFrame:
    """Map columns A to D of decoded terminal snapshots to id, type, city and address."""
    column_names = FEED_TERMINALS.names[1:]
    cell_cols = [
        F.col("cells")[index].alias(name) for index, name in enumerate(column_names)
    ]
    return decoded.where("error IS NULL").select("file_name", "row_no", *cell_cols)


def blacklist_rows(decoded: DataFrame) -> DataFrame:
    """Map columns A and B of decoded blacklists to the entry date and passport number.

    The date must be an Excel serial date or a YYYY-MM-DD string; anything else becomes null.
    """
    raw_date = F.col("cells")[0]
    serial = F.floor(raw_date.try_cast("double"))
    date_from_serial = F.date_add(
        F.lit(EXCEL_EPOCH).cast("date"), serial.try_cast("int")
    )
    entry_dt = F.when(
        F.col("numeric")[0],
        F.when(serial.between(*EXCEL_SERIAL_BOUNDS), date_from_serial),
    ).when(raw_date.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), raw_date.try_cast("date"))
    return decoded.where("error IS NULL").select(
        "file_name",
        "row_no",
        entry_dt.alias("entry_dt"),
        F.col("cells")[1].alias("passport_num"),
    )
