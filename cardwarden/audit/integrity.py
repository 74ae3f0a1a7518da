"""Audits of primary keys, foreign keys and duplicates, none of which the tables enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.functions.amounts import is_successful
from cardwarden.functions.text import normalize_card_num
from cardwarden.functions.times import (
    MICROS_PER_SECOND,
    TIME_ORDER,
    micros_to_seconds,
    to_micros,
)
from cardwarden.operators.frames import union_all
from cardwarden.operators.keys import key_violations
from cardwarden.operators.windows import Lag, with_lags_and_running_sums
from cardwarden.rules.links import with_card
from cardwarden.sources.inputs import BankTables, Feeds, SourceTables

DOUBLE_CHARGE_SECONDS = 60


def find_key_violations(
    feeds: Feeds, sources: SourceTables, stored_cards_df: DataFrame
) -> DataFrame:
    """Return null and duplicate keys per batch, and stored card numbers that collide once trimmed.

    Workbooks are checked per file. Tables are checked as a whole and have an empty `batch`.
    """
    file_checks = {
        "feed_terminals": (feeds.terminals, "terminal_id"),
        "feed_blacklist": (feeds.blacklist, "passport_num"),
    }
    table_checks = {
        f"src_{name}": (df, df.columns[0]) for name, df in vars(sources).items()
    }
    checks = {
        **file_checks,
        **table_checks,
        "dim_cards": (stored_cards_df, normalize_card_num()),
    }

    def check_source(source: str, df: DataFrame, key: Column | str) -> DataFrame:
        batch = F.col("file_name") if source in file_checks else F.lit("")
        violations_df = key_violations(df.withColumn("batch", batch), key, ["batch"])
        return violations_df.select(F.lit(source).alias("source"), "*")

    return union_all(
        check_source(source, *df_and_key) for source, df_and_key in checks.items()
    )


def find_orphan_references(bank: BankTables) -> DataFrame:
    """Return each foreign key value that has no matching parent row, with its row count.

    Values are aggregated before the anti join, so each distinct value is joined only once.
    """
    foreign_keys = {
        "transaction_card": (
            bank.transactions.select(normalize_card_num()),
            bank.cards.select(normalize_card_num()),
        ),
        "transaction_terminal": (
            bank.transactions.select("terminal"),
            bank.terminals.select("terminal_id"),
        ),
        "card_account": (
            bank.cards.select("account_num"),
            bank.accounts.select("account_num"),
        ),
        "account_client": (
            bank.accounts.select("client"),
            bank.clients.select("client_id"),
        ),
    }
    return union_all(
        child_df.toDF("missing_value")
        .groupBy("missing_value")
        .agg(F.count("*").alias("row_count"))
        .join(parent_df.toDF("missing_value"), "missing_value", "left_anti")
        .select(F.lit(fk_name).alias("link"), "*")
        for fk_name, (child_df, parent_df) in foreign_keys.items()
    )


def diff_dimension(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the keys that are new, deleted, changed or ambiguous in a dimension's source table."""
    key = schemas.get_key_column(stored_df.schema)
    attributes = schemas.get_attribute_columns(stored_df.schema)
    attribute_struct = F.struct(*attributes)
    old_df = stored_df.select(
        F.col(key).alias("key_value"), attribute_struct.alias("old")
    )
    new_df = (
        source_df.dropna(subset=key)
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count("*").alias("copies"), F.min(attribute_struct).alias("new"))
    )
    diff_exprs = [
        F.expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')") for name in attributes
    ]
    change_type = F.expr("""CASE WHEN copies > 1 THEN 'ambiguous'
                WHEN old IS NULL THEN 'new'
                WHEN new IS NULL THEN 'deleted'
                WHEN old != new THEN 'changed' END""")
    changed_columns = F.when(
        F.col("change") == "changed", F.concat_ws(",", *diff_exprs)
    )
    return (
        old_df.join(new_df, "key_value", "full")
        .withColumn("change", change_type)
        .filter("change IS NOT NULL")
        .select("key_value", "change", changed_columns.alias("changed_columns"))
    )


def find_duplicate_charges(
    transactions_df: DataFrame, max_gap_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Return successful charges repeated under a different ID within `max_gap_seconds`."""
    charges_df = (
        with_card(transactions_df)
        .filter(is_successful() & (F.col("amt") > 0))
        .dropna(subset=["trans_date", "card", "terminal"])
        .withColumn("micros", to_micros())
    )
    lags = {"prev_trans_id": Lag("trans_id"), "prev_micros": Lag("micros")}
    gap_micros = F.col("micros") - F.col("prev_micros")
    return (
        with_lags_and_running_sums(
            charges_df, ["card", "terminal", "amt", "oper_type"], TIME_ORDER, lags=lags
        )
        .filter(gap_micros <= max_gap_seconds * MICROS_PER_SECOND)
        .withColumn("gap_seconds", micros_to_seconds(gap_micros))
        .select("trans_id", "prev_trans_id", "card", "terminal", "amt", "gap_seconds")
    )
