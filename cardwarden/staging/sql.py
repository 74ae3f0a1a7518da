"""DuckDB reference queries that the tests compare the staging jobs against."""


def file_date_sql(feed: str) -> str:
    """Return SQL that parses the business date from this feed's `file_name`, or null if invalid."""
    digits_sql = f"regexp_extract(file_name, '^{feed}_([0-9]{{8}})', 1)"
    return f"try_strptime({digits_sql}, '%d%m%Y')::DATE"


VALIDATED_LINES = rf"""
WITH split AS (
    SELECT *, {file_date_sql("transactions")} AS file_dt,
           [nullif(regexp_replace(field, '(?s)^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(';' || line_text, ';((?:[^;"]|"[^"]*"?)*)', 1)] AS f
    FROM feed_transaction_lines
    WHERE line_no <> 1 AND line_text <> ''
), typed AS (
    SELECT file_name, file_dt, line_no, line_text, f, f[1] AS trans_id,
           CASE WHEN regexp_full_match(
                    f[2], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
                THEN try_cast(f[2] AS TIMESTAMP) END AS trans_date,
           nullif(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '') AS amount,
           CASE WHEN regexp_full_match(amount, '[+-]?\d+([.,]\d+)?')
                THEN try_cast(replace(amount, ',', '.') AS DECIMAL(18, 2)) END AS amt
    FROM split WHERE file_dt IS NOT NULL
)
SELECT *, CASE WHEN len(f) <> 7 THEN 'field_count'
               WHEN trans_id IS NULL THEN 'null_key'
               WHEN f[2] IS NOT NULL AND trans_date IS NULL THEN 'bad_time'
               WHEN amount IS NOT NULL AND amt IS NULL THEN 'bad_amount'
               WHEN count(*) OVER (PARTITION BY file_name, trans_id, len(f)) > 1
                    THEN 'repeated_key' END AS reason
FROM typed
"""

TRANSACTION_BAD_LINES = f"""
SELECT file_name, line_no, line_text, reason FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

STAGE_TRANSACTIONS = f"""
SELECT file_name, file_dt, trans_id, trans_date, amt,
       f[4] AS card_num, f[5] AS oper_type, f[6] AS oper_result, f[7] AS terminal
FROM ({VALIDATED_LINES})
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
"""

STAGE_TERMINALS = f"""
SELECT *, {file_date_sql("terminals")} AS create_dt, NULL::DATE AS update_dt
FROM feed_terminals
WHERE create_dt IS NOT NULL AND file_name IN (
    SELECT file_name FROM feed_terminals GROUP BY 1 HAVING count(*) = count(DISTINCT terminal_id))
"""

STAGE_BLACKLIST = f"""
SELECT file_name, {file_date_sql("passport_blacklist")} AS file_dt, entry_dt, passport_num
FROM feed_blacklist
WHERE file_dt IS NOT NULL AND file_name IN (
    SELECT file_name FROM feed_blacklist GROUP BY 1 HAVING count(*) = count(DISTINCT passport_num))
"""

_KEY_COLUMNS = {"clients": "client_id", "accounts": "account_num", "cards": "card_num"}


def _stage_table_sql(name: str) -> str:
    key_check_sql = (
        f"SELECT count(*) = count(DISTINCT {_KEY_COLUMNS[name]}) FROM src_{name}"
    )
    return f"SELECT * FROM src_{name} WHERE ({key_check_sql})"


STAGE_CLIENTS = _stage_table_sql("clients")
STAGE_ACCOUNTS = _stage_table_sql("accounts")
STAGE_CARDS = _stage_table_sql("cards")

STAGE_SOURCE_TABLES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS source_rows, count(*) - count({key}) AS null_keys,
           (SELECT count({key}) FROM (SELECT {key} FROM src_{name} GROUP BY 1 HAVING count(*) > 1))
               AS repeated_keys,
           count(*) = count(DISTINCT {key}) AS accepted,
           (SELECT count(*) FROM ({_stage_table_sql(name)})) AS staged_rows
    FROM src_{name}
    """ for name, key in _KEY_COLUMNS.items())
