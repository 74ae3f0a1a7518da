"""Parsing the lines of transaction files: `id;time;amount;card;type;result;terminal`.

Fields bind by position, because the header's words vary between senders. Parsing never raises:
a line that cannot be read gets a `fault`, and the file's check decides what follows from it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.amounts import amount_text, parse_amount
from cardwarden.functions.file_names import TRANSACTIONS_FEED
from cardwarden.functions.times import parse_time
from cardwarden.operators.joins import join_null_safe
from cardwarden.operators.keys import key_violations
from cardwarden.staging.checks import filter_feed_files

FIELDS = (
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)

# Matches a semicolon and the field after it. Semicolons inside double quotes are part of the
# field, and an unterminated quote extends to the end of the line.
FIELD_PATTERN = r';((?:[^;"]++|"[^"]*+"?)*+)'


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse every line of the validly named transaction files into typed columns.

    `is_data` is false for headers and empty lines. `fault` is the first failed check among
    `field_count`, `null_key`, `bad_time` and `bad_amount`. An empty timestamp or a blank amount
    is parsed as null and is not an error.
    """
    line = F.col("line_text")
    quoted_split = F.regexp_extract_all(
        F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN)
    )
    split_df = filter_feed_files(lines_df, TRANSACTIONS_FEED).withColumns(
        {
            "is_data": F.expr("line_no != 1 AND line_text != ''"),
            "fields": F.when(line.contains('"'), quoted_split).otherwise(
                F.split(line, ";")
            ),
        }
    )
    has_expected_field_count = F.size("fields") == len(FIELDS)
    fields_df = split_df.withColumns(
        {name: _extract_field(index) for index, name in enumerate(FIELDS)}
    )
    typed_df = fields_df.withColumns(
        {
            "trans_id": F.when(has_expected_field_count, F.col("trans_id")),
            "time_text": F.col("trans_date"),
            "trans_date": parse_time(F.col("trans_date")),
            "amount_text": amount_text(F.col("amt")),
            "amt": parse_amount(F.col("amt")),
        }
    )
    parse_error = (
        F.when(~F.col("is_data"), None)
        .when(~has_expected_field_count, "field_count")
        .when(F.expr("trans_id IS NULL"), "null_key")
        .when(F.expr("time_text IS NOT NULL AND trans_date IS NULL"), "bad_time")
        .when(F.expr("amount_text IS NOT NULL AND amt IS NULL"), "bad_amount")
    )
    return typed_df.withColumn("fault", parse_error).drop("fields")


def _extract_field(index: int) -> Column:
    """Return the field at `index` without enclosing quotes, or null if empty. Whitespace is kept."""
    field_sql = f"get(fields, {index})"
    unquoted_sql = f"""IF({field_sql} LIKE '"%"', substr({field_sql}, 2, length({field_sql}) - 2), {field_sql})"""
    return F.expr(f"nullif({unquoted_sql}, '')")


def find_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that fail file validation, each with its first failure `reason`.

    If an ID is duplicated within a file, every occurrence is a `repeated_key`, including the first.
    """
    data_df = parsed_df.filter("is_data")
    duplicate_keys_df = key_violations(data_df, "trans_id", ["file_name"]).selectExpr(
        "file_name", "key_value AS trans_id", "'repeated_key' AS repeat"
    )
    return (
        join_null_safe(data_df, duplicate_keys_df, ["file_name", "trans_id"], "left")
        .selectExpr(
            "file_name", "line_no", "line_text", "coalesce(fault, repeat) AS reason"
        )
        .filter("reason IS NOT NULL")
    )
