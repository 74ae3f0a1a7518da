"""DuckDB reference queries used by the tests to verify the streaming jobs' final results."""

from cardwarden.marts.sql import ACTIVITY_TOTALS, TIMED_CARD_TRANSACTIONS
from cardwarden.rules.sql import WITH_RULES
from cardwarden.staging.sql import (
    STAGE_TERMINALS,
    STAGE_TRANSACTIONS,
    TRANSACTION_BAD_LINES,
    file_date_sql,
)

INCREMENTAL_INGEST = f"""
WITH winners AS (
    SELECT file_name FROM ({STAGE_TRANSACTIONS}) ANTI JOIN fact_transactions USING (trans_id)
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY file_dt, file_name) = 1
), files AS (
    SELECT file_name, {file_date_sql("transactions")} AS file_dt,
           count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
    FROM feed_transaction_lines GROUP BY file_name
)
SELECT file_name, file_dt,
       CASE WHEN file_name IN (SELECT file_name FROM ({TRANSACTION_BAD_LINES}))
            THEN 'rejected' ELSE 'loaded' END AS status,
       data_lines, (SELECT count(*) FROM winners w WHERE w.file_name = files.file_name) AS inserted
FROM files WHERE file_dt IS NOT NULL
"""

STREAM_TERMINAL_UPSERT = f"""
WITH listed AS (
    SELECT *, min(create_dt) OVER (PARTITION BY terminal_id) AS first_dt FROM ({STAGE_TERMINALS})
    QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY create_dt DESC, file_name DESC) = 1
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address, first_dt AS create_dt,
       nullif(listed.create_dt, first_dt) AS update_dt
FROM listed
"""

STREAM_DOCUMENT_ALERTS = (
    f"{WITH_RULES} SELECT * FROM fraud_events WHERE event_type <= 2"
)
STREAM_CITY_HOP = f"{WITH_RULES} SELECT * FROM hops"
STREAM_AMOUNT_PROBING = (
    f"{WITH_RULES} SELECT client_id, trans_id, trans_date, amt FROM probes"
)

STREAM_BLACKLIST_RESCREEN = f"""{WITH_RULES}
SELECT DISTINCT passport_num, trans_id, trans_date, amt FROM links WHERE blacklisted
"""

STREAM_CITY_HOURLY = f"""
SELECT date_trunc('hour', trans_date) AS hour_start, terminal_city, {ACTIVITY_TOTALS}
FROM fact_transactions LEFT JOIN dim_terminals ON terminal = terminal_id
WHERE trans_date IS NOT NULL GROUP BY ALL
"""

STREAM_REJECT_BURSTS = f"""
SELECT card, time_bucket(INTERVAL 5 MINUTE, trans_date) - to_minutes(back) AS window_start,
       count(*) AS rejections, max(amt) AS max_amt, min(amt) AS min_amt
FROM (SELECT *, unnest([0, 5, 10, 15]) AS back FROM ({TIMED_CARD_TRANSACTIONS}))
WHERE oper_result = 'REJECT' GROUP BY ALL HAVING rejections >= 3
"""

STREAM_CARD_SESSIONS = f"""
WITH gaps AS (
    SELECT *, coalesce(trans_date > INTERVAL 20 MINUTE
                  + lag(trans_date) OVER (PARTITION BY card ORDER BY trans_date), true) AS opens
    FROM ({TIMED_CARD_TRANSACTIONS})
)
SELECT card, min(trans_date) AS first_time, max(trans_date) AS last_time, {ACTIVITY_TOTALS}
FROM (SELECT *, count_if(opens) OVER (PARTITION BY card ORDER BY trans_date) AS n FROM gaps)
GROUP BY card, n
"""
