"""Audits of landed files: skipped records, late-arriving data and snapshot changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.amounts import total
from cardwarden.functions.times import event_day
from cardwarden.operators.joins import join_null_safe
from cardwarden.operators.keys import first_per_key
from cardwarden.schemas import AMOUNT_SUM, TERMINAL_ATTRIBUTES, TRANSACTIONS
from cardwarden.warehouse.changes import deduplicate_daily_snapshots
from cardwarden.warehouse.loads import FILE_ORDER


def summarize_daily_feed_status(validation_df: DataFrame) -> DataFrame:
    """Count one feed's total and rejected files and rows per business date."""
    return validation_df.groupBy("file_dt").agg(
        F.count("*").alias("files"),
        F.expr("count_if(NOT accepted) AS rejected_files"),
        F.sum("data_rows").alias("data_rows"),
        F.expr("sum(IF(accepted, 0, data_rows)) AS rejected_rows"),
    )


def find_skipped_transactions(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return staged rows that the load skips as duplicates, compared with the retained version."""
    version = F.struct(*TRANSACTIONS.names[1:]).alias("version")
    incoming_df = staged_df.select("trans_id", *FILE_ORDER, version)
    existing_df = stored_df.join(incoming_df, "trans_id", "left_semi").select(
        "trans_id", version
    )
    # Stored versions have null file columns, so they sort before every landed version.
    versions_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
    retained_df = first_per_key(versions_df, ["trans_id"], FILE_ORDER).selectExpr(
        "trans_id", "file_name AS kept_file", "version AS kept"
    )
    return (
        join_null_safe(incoming_df, retained_df, ["trans_id"], "inner")
        .filter("NOT file_name <=> kept_file")
        .select(
            "file_name",
            "trans_id",
            F.expr("coalesce(kept_file, 'warehouse') AS kept_from"),
            F.expr("IF(version = kept, 'identical', 'conflict') AS status"),
            F.expr("version.amt - kept.amt").cast(AMOUNT_SUM).alias("amt_diff"),
        )
    )


def summarize_arrival_delays(staged_df: DataFrame) -> DataFrame:
    """Aggregate transactions by business date and by the number of days they arrived late."""
    days_late = F.datediff("file_dt", event_day()).alias("days_late")
    daily_count = F.sum("transactions").over(Window.partitionBy("file_dt"))
    return (
        staged_df.groupBy("file_dt", days_late)
        .agg(F.count("*").alias("transactions"), total("amt").alias("total_amt"))
        .withColumn("share", F.col("transactions") / daily_count)
    )


def diff_terminal_snapshot(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the terminals added, missing, moved or edited in the latest staged snapshot."""
    latest_dt = staged_df.agg(F.max("create_dt")).first()[0]
    latest_df = deduplicate_daily_snapshots(
        staged_df.filter(F.col("create_dt") == F.lit(latest_dt))
    )
    state = F.struct(*TERMINAL_ATTRIBUTES)
    old_df = stored_df.select("terminal_id", state.alias("old"))
    new_df = latest_df.withColumn("new", state)
    return (
        old_df.join(new_df, "terminal_id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "terminal_id",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'missing'
                    WHEN old.terminal_city <=> new.terminal_city THEN 'edited'
                    ELSE 'moved' END AS change""",
            "old.terminal_city AS old_city",
            "new.terminal_city AS new_city",
        )
    )


def diff_blacklists(staged_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the passports `added`, `dropped` or `redated` in each date's blacklist.

    The load retains only the first entry per passport, so `dropped` and `redated` changes never
    reach the warehouse. If a passport appears only in `rejected_df` on some date, its state on that
    date is unknown and the next date is compared with the last known state. The first date has no
    baseline and produces no rows.
    """
    dates = sorted(
        row.file_dt for row in staged_df.select("file_dt").distinct().collect()
    )
    date_array = F.lit(dates).cast("array<date>")
    date_index = (
        F.array_position(date_array, F.col("file_dt")).cast("int").alias("number")
    )
    deduped_df = first_per_key(staged_df, ["passport_num", "file_dt"], ["file_name"])
    entries_df = deduped_df.select(
        "passport_num", date_index, F.struct("entry_dt").alias("entry")
    )
    occurrences_df = entries_df.unionByName(
        rejected_df.select("passport_num", date_index).filter("number > 0"),
        allowMissingColumns=True,
    )
    # Expand each occurrence to the adjacent dates, where the passport counts as absent unless it
    # also occurs there.
    states_df = (
        occurrences_df.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy("passport_num", F.expr("number + shift AS number"))
        .agg(
            F.expr("max(IF(shift = 0, entry, NULL)) AS new"),
            F.expr("any(shift = 0) AS seen"),
        )
        .filter(f"number BETWEEN 1 AND {len(dates)} AND (new IS NOT NULL OR NOT seen)")
    )
    window = Window.partitionBy("passport_num").orderBy("number")
    lag_columns = {
        "old": F.lag("new").over(window),
        "since": F.lag("number").over(window),
    }
    return (
        states_df.withColumns(lag_columns)
        .filter("since IS NOT NULL AND NOT old <=> new")
        .withColumn("file_dt", F.element_at(date_array, F.col("number")))
        .selectExpr(
            "file_dt",
            "passport_num",
            "IF(old IS NULL, 'added', IF(new IS NULL, 'dropped', 'redated')) AS change",
            "old.entry_dt AS old_entry_dt",
            "new.entry_dt AS new_entry_dt",
        )
    )
