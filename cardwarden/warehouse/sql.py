"""DuckDB reference queries that the tests use to verify the warehouse loads."""

from cardwarden.staging.sql import (
    STAGE_ACCOUNTS,
    STAGE_BLACKLIST,
    STAGE_CARDS,
    STAGE_CLIENTS,
    STAGE_TERMINALS,
    STAGE_TRANSACTIONS,
)

MAX_DATE = "DATE '9999-12-31'"


def transactions_up_to(cutoff_date: str) -> str:
    """Build the fact query for files dated up to the SQL expression `cutoff_date`."""
    return f"""
    SELECT * FROM fact_transactions
    UNION ALL
    SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
    FROM ({STAGE_TRANSACTIONS})
    WHERE file_dt <= {cutoff_date} AND trans_id NOT IN (SELECT trans_id FROM fact_transactions)
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY file_dt, file_name) = 1
    """


def blacklist_up_to(cutoff_date: str) -> str:
    """Build the blacklist query for files dated up to the SQL expression `cutoff_date`."""
    return f"""
    SELECT entry_dt, passport_num FROM ({STAGE_BLACKLIST}) WHERE file_dt <= {cutoff_date}
    QUALIFY row_number() OVER (PARTITION BY passport_num ORDER BY file_dt, file_name) = 1
    """


def terminals_up_to(cutoff_date: str) -> str:
    """Build the terminals query for files dated up to the SQL expression `cutoff_date`."""
    return f"""
    WITH listed AS (SELECT * FROM ({STAGE_TERMINALS}) WHERE create_dt <= {cutoff_date}),
    inserted AS (
        SELECT * FROM dim_terminals
        UNION ALL
        SELECT * EXCLUDE (file_name) FROM listed
        WHERE terminal_id NOT IN (SELECT terminal_id FROM dim_terminals)
        QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY create_dt, file_name) = 1
    ), updated AS (
        SELECT s.terminal_id, s.terminal_type, s.terminal_city, s.terminal_address,
               i.create_dt, s.create_dt AS update_dt
        FROM inserted i JOIN listed s ON s.terminal_id = i.terminal_id AND i.create_dt < s.create_dt
        QUALIFY row_number() OVER (
            PARTITION BY s.terminal_id ORDER BY s.create_dt DESC, s.file_name DESC) = 1
    )
    SELECT * FROM updated
    UNION ALL SELECT * FROM inserted WHERE terminal_id NOT IN (SELECT terminal_id FROM updated)
    """


def _build_insert_only_sql(target_table: str, staging_query: str, key_col: str) -> str:
    return f"""
    SELECT * FROM {target_table}
    UNION ALL
    SELECT * REPLACE (NULL::DATE AS update_dt) FROM ({staging_query})
    WHERE {key_col} NOT IN (SELECT {key_col} FROM {target_table})
    """


LOAD_TRANSACTIONS = transactions_up_to(MAX_DATE)
LOAD_BLACKLIST = blacklist_up_to(MAX_DATE)
LOAD_TERMINALS = terminals_up_to(MAX_DATE)
LOAD_CLIENTS = _build_insert_only_sql("dim_clients", STAGE_CLIENTS, "client_id")
LOAD_ACCOUNTS = _build_insert_only_sql("dim_accounts", STAGE_ACCOUNTS, "account_num")
LOAD_CARDS = _build_insert_only_sql("dim_cards", STAGE_CARDS, "card_num")

UPSERT_CLIENTS = f"""
WITH source AS ({STAGE_CLIENTS}),
differing AS (
    SELECT * EXCLUDE (create_dt, update_dt) FROM source
    EXCEPT SELECT * EXCLUDE (create_dt, update_dt) FROM dim_clients
)
SELECT *, 'kept' AS action FROM dim_clients WHERE client_id NOT IN (SELECT client_id FROM differing)
UNION ALL
SELECT e.*, d.create_dt, DATE '2024-02-03', 'updated'
FROM differing e JOIN dim_clients d ON d.client_id = e.client_id
UNION ALL
SELECT * REPLACE (NULL AS update_dt), 'inserted' FROM source
WHERE client_id NOT IN (SELECT client_id FROM dim_clients)
"""

DAILY_SNAPSHOTS = f"""
SELECT * FROM ({STAGE_TERMINALS})
QUALIFY row_number() OVER (PARTITION BY terminal_id, create_dt ORDER BY file_name DESC) = 1
"""

TERMINAL_HISTORY = f"""
WITH starts AS (
    SELECT *, [terminal_type, terminal_city, terminal_address] AS state FROM ({DAILY_SNAPSHOTS})
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY terminal_id ORDER BY create_dt)
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       (row_number() OVER by_date)::INTEGER AS version_no,
       create_dt AS valid_from, lead(create_dt) OVER by_date AS valid_to
FROM starts WINDOW by_date AS (PARTITION BY terminal_id ORDER BY create_dt)
"""

BATCH_WITHDRAWAL = f"""
WITH unseen AS (
    FROM ({STAGE_TRANSACTIONS}) WHERE trans_id NOT IN (SELECT trans_id FROM fact_transactions)
), inserted AS (
    FROM unseen QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY file_dt, file_name) = 1
), others AS (
    FROM unseen WHERE file_dt <> DATE '2024-01-31'
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY file_dt, file_name) = 1
)
SELECT trans_id, IF(b.file_name IS NULL, 'removed', 'replaced') AS action,
       a.file_name AS old_file, b.file_name AS new_file, a.amt AS old_amt, b.amt AS new_amt
FROM inserted a LEFT JOIN others b USING (trans_id) WHERE a.file_dt = DATE '2024-01-31'
"""
