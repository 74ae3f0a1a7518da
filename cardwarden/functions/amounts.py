"""Column expressions for amounts and operation results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwarden.schemas import AMOUNT, AMOUNT_SUM

# The two operation results that rules and reports recognise. Values must match exactly.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

# Transaction feed amount format: optional sign, digits, optional fraction after a comma or point.
AMOUNT_PATTERN = r"\A[+-]?\d+([.,]\d+)?\z"
WHITESPACE = " \t\n\x0b\x0c\r"


def amount_text(text: Column) -> Column:
    """Trim leading and trailing whitespace from `text`, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITESPACE)), F.lit(""))


def parse_amount(text: Column) -> Column:
    """Parse `text` as an amount, rounding half away from zero to two decimal places.

    Blank, malformed and overflowing values all return null; use `amount_text` to
    distinguish blanks.
    """
    trimmed = amount_text(text)
    return F.when(
        trimmed.rlike(AMOUNT_PATTERN), F.translate(trimmed, ",", ".").try_cast(AMOUNT)
    )


def is_successful(result_col: str = "oper_result") -> Column:
    """Return whether the operation succeeded."""
    return F.expr(f"{result_col} = '{SUCCESS}'")


def rejected(result_col: str = "oper_result") -> Column:
    """Return whether the operation was declined."""
    return F.expr(f"{result_col} = '{REJECT}'")


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 if it has no non-null amounts."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT_SUM)


def successful_amount() -> Column:
    """Return the amount if the operation succeeded, otherwise null."""
    return F.when(is_successful(), F.col("amt"))


def activity_totals() -> list[Column]:
    """Return the `transactions`, `rejections` and `success_amt` aggregate expressions."""
    return [
        F.count("*").alias("transactions"),
        F.count_if(rejected()).alias("rejections"),
        total(successful_amount()).alias("success_amt"),
    ]


def merge_activity_totals() -> list[Column]:
    """Return aggregate expressions that roll up partial `activity_totals` results."""
    return [
        F.sum("transactions").alias("transactions"),
        F.sum("rejections").alias("rejections"),
        total("success_amt").alias("success_amt"),
    ]
