"""DuckDB reference queries that the tests compare the audit results against."""

from cardwarden.schemas import (
    SOURCE_TABLES,
    TEXT,
    get_attribute_columns,
    get_key_column,
)
from cardwarden.sources.dataset import HISTORY_TABLES, TABLE_SCHEMAS
from cardwarden.staging.sql import (
    STAGE_BLACKLIST,
    STAGE_TERMINALS,
    STAGE_TRANSACTIONS,
    file_date_sql,
)
from cardwarden.warehouse.sql import DAILY_SNAPSHOTS, LOAD_TRANSACTIONS

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, {batch} AS batch, {key} AS key_value, count(*) AS row_count
    FROM {table} GROUP BY 1, 2, 3 HAVING {key} IS NULL OR count(*) > 1
    """
    for table, batch, key in (
        ("feed_terminals", "file_name", "terminal_id"),
        ("feed_blacklist", "file_name", "passport_num"),
        ("src_clients", "''", "client_id"),
        ("src_accounts", "''", "account_num"),
        ("src_cards", "''", "card_num"),
        ("dim_cards", "''", "trim(card_num, ' ')"),
    )
)

ORPHAN_LINKS = """
WITH orphans AS (
    SELECT 'transaction_card' AS link, trim(t.card_num, ' ') AS missing_value
    FROM fact_transactions t ANTI JOIN dim_cards c ON trim(c.card_num, ' ') = trim(t.card_num, ' ')
    UNION ALL SELECT 'transaction_terminal', terminal
    FROM fact_transactions ANTI JOIN dim_terminals ON terminal = terminal_id
    UNION ALL SELECT 'card_account', account_num
    FROM dim_cards ANTI JOIN dim_accounts USING (account_num)
    UNION ALL SELECT 'account_client', client
    FROM dim_accounts ANTI JOIN dim_clients ON client = client_id
)
SELECT link, missing_value, count(*) AS row_count FROM orphans GROUP BY ALL
"""


def _drift_sql(name: str) -> str:
    key = get_key_column(SOURCE_TABLES[name])
    diff_exprs = ", ".join(
        f"CASE WHEN d.{column} IS DISTINCT FROM s.{column} THEN '{column}' END"
        for column in get_attribute_columns(SOURCE_TABLES[name])
    )
    return f"""
    SELECT DISTINCT '{name}' AS entity, coalesce(d.{key}, s.{key}) AS key_value,
           CASE WHEN s.copies > 1 THEN 'ambiguous' WHEN d.{key} IS NULL THEN 'new'
                WHEN s.{key} IS NULL THEN 'deleted'
                WHEN concat_ws(',', {diff_exprs}) <> '' THEN 'changed' END AS change,
           CASE WHEN change = 'changed' THEN concat_ws(',', {diff_exprs}) END AS changed_columns
    FROM dim_{name} d
    FULL JOIN (SELECT *, count(*) OVER (PARTITION BY {key}) AS copies
               FROM src_{name} WHERE {key} IS NOT NULL) s ON s.{key} = d.{key}
    WHERE change IS NOT NULL
    """


DIMENSION_DRIFT = " UNION ALL ".join(map(_drift_sql, SOURCE_TABLES))

DOUBLE_CHARGES = """
SELECT trans_id, lag(trans_id) OVER alike AS prev_trans_id, trim(card_num, ' ') AS card, terminal,
       amt, (epoch_us(trans_date) - epoch_us(lag(trans_date) OVER alike)) / 1e6 AS gap_seconds
FROM fact_transactions
WHERE oper_result = 'SUCCESS' AND amt > 0
  AND trans_date IS NOT NULL AND card_num IS NOT NULL AND terminal IS NOT NULL
WINDOW alike AS (
    PARTITION BY trim(card_num, ' '), terminal, amt, oper_type ORDER BY trans_date, trans_id)
QUALIFY gap_seconds <= 60
"""

FEED_HEALTH = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, {file_date_sql(feed)} AS file_dt, count(DISTINCT file_name) AS files,
           count(DISTINCT file_name) FILTER (is_data AND NOT staged) AS rejected_files,
           count(*) FILTER (is_data) AS data_rows,
           count(*) FILTER (is_data AND NOT staged) AS rejected_rows
    FROM (SELECT file_name, {is_data_row} AS is_data,
                 file_name IN (SELECT file_name FROM ({staging_sql})) AS staged FROM {table})
    WHERE file_dt IS NOT NULL GROUP BY 2
    """
    for feed, table, is_data_row, staging_sql in (
        (
            "transactions",
            "feed_transaction_lines",
            "line_no <> 1 AND line_text <> ''",
            STAGE_TRANSACTIONS,
        ),
        ("terminals", "feed_terminals", "true", STAGE_TERMINALS),
        ("passport_blacklist", "feed_blacklist", "true", STAGE_BLACKLIST),
    )
)

FEED_RECONCILIATION = f"""
WITH sent AS (
    SELECT *, CASE WHEN trans_id IN (SELECT trans_id FROM fact_transactions) THEN 'warehouse'
                   ELSE first(file_name) OVER (PARTITION BY trans_id ORDER BY file_dt, file_name)
              END AS kept_from
    FROM ({STAGE_TRANSACTIONS})
)
SELECT s.file_name, s.trans_id, s.kept_from,
       CASE WHEN (s.trans_date, s.amt, s.card_num, s.oper_type, s.oper_result, s.terminal)
                 IS NOT DISTINCT FROM
                 (k.trans_date, k.amt, k.card_num, k.oper_type, k.oper_result, k.terminal)
            THEN 'identical' ELSE 'conflict' END AS status,
       (s.amt::DECIMAL(27, 2) - k.amt)::DECIMAL(28, 2) AS amt_diff
FROM sent s JOIN ({LOAD_TRANSACTIONS}) k USING (trans_id)
WHERE s.file_name <> s.kept_from
"""

LATE_ARRIVALS = f"""
SELECT file_dt, (file_dt - trans_date::DATE)::INTEGER AS days_late, count(*) AS transactions,
       coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt,
       count(*) / sum(count(*)) OVER (PARTITION BY file_dt) AS share
FROM ({STAGE_TRANSACTIONS}) GROUP BY 1, 2
"""

TERMINAL_SNAPSHOT_DIFF = f"""
WITH newest AS (SELECT * FROM ({DAILY_SNAPSHOTS}) QUALIFY create_dt = max(create_dt) OVER ())
SELECT coalesce(d.terminal_id, n.terminal_id) AS terminal_id,
       CASE WHEN d.terminal_id IS NULL THEN 'added' WHEN n.terminal_id IS NULL THEN 'missing'
            WHEN d.terminal_city IS DISTINCT FROM n.terminal_city THEN 'moved'
            WHEN d.terminal_type IS DISTINCT FROM n.terminal_type
              OR d.terminal_address IS DISTINCT FROM n.terminal_address THEN 'edited' END AS change,
       d.terminal_city AS old_city, n.terminal_city AS new_city
FROM dim_terminals d FULL JOIN newest n ON n.terminal_id = d.terminal_id
WHERE change IS NOT NULL
"""

BLACKLIST_CHANGES = f"""
WITH entries AS (
    FROM ({STAGE_BLACKLIST})
    QUALIFY file_name = min(file_name) OVER (PARTITION BY passport_num, file_dt)
), doubtful AS (
    SELECT passport_num, {file_date_sql("passport_blacklist")} AS file_dt FROM feed_blacklist
    EXCEPT SELECT passport_num, file_dt FROM entries
), states AS (
    SELECT *, file_name IS NOT NULL AS listed
    FROM (SELECT DISTINCT passport_num FROM entries)
    CROSS JOIN (SELECT DISTINCT file_dt FROM entries)
    ANTI JOIN doubtful USING (passport_num, file_dt) LEFT JOIN entries USING (passport_num, file_dt)
)
SELECT file_dt, passport_num,
       CASE listed::INT - lag(listed::INT) OVER by_date WHEN 1 THEN 'added' WHEN -1 THEN 'dropped'
            WHEN 0 THEN IF(entry_dt IS DISTINCT FROM lag(entry_dt) OVER by_date, 'redated', NULL)
       END AS change,
       lag(entry_dt) OVER by_date AS old_entry_dt, entry_dt AS new_entry_dt
FROM states WINDOW by_date AS (PARTITION BY passport_num ORDER BY file_dt)
QUALIFY change IS NOT NULL
"""


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    padded_count = (
        f"count(*) FILTER ({column} <> trim({column}, ' '))"
        if is_text
        else "NULL::BIGINT"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table}
                                             GROUP BY {column})) AS top_count,
           {padded_count} AS padded_count
    FROM {table}
    """


WAREHOUSE_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType == TEXT)
    for table in HISTORY_TABLES.values()
    for field in TABLE_SCHEMAS[table]
)
