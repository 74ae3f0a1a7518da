"""DuckDB reference queries used by the tests to verify the intermediate results."""

from cardwarden.plans.sql import WAREHOUSE_FIRST_LOAD
from cardwarden.rules.sql import FRAUD_REPORT, WITH_RULES
from cardwarden.sources.sql import FEED_SCAN
from cardwarden.staging.sql import VALIDATED_LINES, STAGE_TRANSACTIONS, file_date_sql
from cardwarden.warehouse import sql as loads

FILE_DATES = f"""
WITH feed_terminals AS (
    SELECT file_name FROM main.feed_terminals UNION SELECT file_name FROM archive_workbooks)
SELECT file_name, feed, file_dt FROM ({FEED_SCAN})
"""

PARSED_AMOUNTS = (
    f"SELECT file_name, line_no, amount AS amount_text, amt FROM ({VALIDATED_LINES})"
)

STAMPED_SNAPSHOTS = f"""
SELECT *, {file_date_sql("terminals")} AS create_dt, NULL::DATE AS update_dt
FROM feed_terminals WHERE create_dt IS NOT NULL
"""

LANDED_TRANSACTIONS = f"""
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
FROM ({STAGE_TRANSACTIONS})
"""

STAGED_COUNTS = f"""
SELECT table_name, row_count FROM ({WAREHOUSE_FIRST_LOAD}) WHERE layer = 'staging'
"""

UNSEEN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, {key} AS key_value FROM ({load_sql}) ANTI JOIN {history_table} USING ({key})
    """
    for name, key, load_sql, history_table in (
        ("transactions", "trans_id", loads.LOAD_TRANSACTIONS, "fact_transactions"),
        ("terminals", "terminal_id", loads.LOAD_TERMINALS, "dim_terminals"),
        ("clients", "client_id", loads.LOAD_CLIENTS, "dim_clients"),
        ("accounts", "account_num", loads.LOAD_ACCOUNTS, "dim_accounts"),
        ("cards", "card_num", loads.LOAD_CARDS, "dim_cards"),
    )
)

APPENDED_TRANSACTIONS = (
    f"FROM ({loads.LOAD_TRANSACTIONS}) EXCEPT FROM fact_transactions"
)

KNOWN_TERMINALS_AFTER_UPDATE = f"""
FROM ({loads.LOAD_TERMINALS}) SEMI JOIN dim_terminals USING (terminal_id)
"""

OVERWRITTEN_TERMINALS = f"{KNOWN_TERMINALS_AFTER_UPDATE} EXCEPT FROM dim_terminals"

STORED_TRANSACTIONS = "SELECT * FROM fact_transactions"

TRANSACTION_DAYS = """
SELECT trans_date::DATE AS event_day, count(*) AS transactions FROM fact_transactions GROUP BY 1
"""

CARD_SPELLINGS = """
SELECT card_num, trim(card_num, ' ') AS card, count(*) AS transactions
FROM fact_transactions GROUP BY 1
"""

CLIENT_NAMES = """
SELECT client_id, concat(last_name, ' ', first_name, ' ', patronymic) AS fio FROM dim_clients
"""

CLIENT_SCREENING = """
SELECT client_id, passport_num,
       EXISTS (FROM feed_blacklist b WHERE b.passport_num = c.passport_num) AS blacklisted
FROM dim_clients c
"""

TRANSACTION_CARDS = f"{WITH_RULES} SELECT trans_id, card, card_num FROM links"
TRANSACTION_HOLDERS = (
    f"{WITH_RULES} SELECT trans_id, card_num, account_num, client_id FROM links"
)

TRANSACTION_CITIES = """
SELECT trans_id, terminal, terminal_city
FROM fact_transactions LEFT JOIN dim_terminals ON terminal = terminal_id
"""

EXPIRED_DOCUMENT_USES = f"""{WITH_RULES}
SELECT trans_id, card_num, event_day, passport_valid_to, valid_to FROM links
WHERE passport_valid_to < event_day OR valid_to < event_day
"""

HOP_GAPS = f"""{WITH_RULES}
SELECT a.trans_id, min(abs(epoch_us(a.trans_date) - epoch_us(b.trans_date))) / 1e6 AS gap_seconds
FROM located a LEFT JOIN located b ON a.card = b.card AND a.city <> b.city GROUP BY a.trans_id
"""

HOP_TRANSACTIONS = f"{WITH_RULES} SELECT * FROM hops"

CONFLICTS_PER_CARD = f"""{WITH_RULES}
SELECT a.card, count(*) AS conflicts FROM hops a JOIN hops b ON a.card = b.card AND a.city < b.city
WHERE abs(epoch_us(a.trans_date) - epoch_us(b.trans_date)) <= 3600e6 GROUP BY a.card
"""

_FROM_ORDERED_ATTEMPTS = (
    "FROM attempts WINDOW w AS (PARTITION BY client_id ORDER BY place)"
)

ATTEMPT_ORDER = f"{WITH_RULES} SELECT client_id, place, trans_id FROM attempts"

EARLIER_ATTEMPTS = f"""{WITH_RULES}
SELECT client_id, trans_id,
       if(lag(oper_result, 1) OVER w = 'REJECT', lag(amt, 1) OVER w, NULL) AS declined_1,
       if(lag(oper_result, 2) OVER w = 'REJECT', lag(amt, 2) OVER w, NULL) AS declined_2,
       if(lag(oper_result, 3) OVER w = 'REJECT', lag(amt, 3) OVER w, NULL) AS declined_3
{_FROM_ORDERED_ATTEMPTS}
"""

ATTEMPT_GAPS = f"""{WITH_RULES}
SELECT client_id, trans_id,
       (epoch_us(trans_date) - epoch_us(lag(trans_date) OVER w)) / 1e6 AS gap_seconds
{_FROM_ORDERED_ATTEMPTS}
"""

ATTEMPT_SPANS = f"""{WITH_RULES}
SELECT client_id, trans_id,
       (epoch_us(trans_date) - epoch_us(lag(trans_date, 3) OVER w)) / 1e6 AS span_seconds
{_FROM_ORDERED_ATTEMPTS}
"""

PROBING_TRANSACTIONS = (
    f"{WITH_RULES} SELECT client_id, trans_id, trans_date, amt FROM probes"
)
RULE_HITS = f"{WITH_RULES} SELECT event_type, trans_id, trans_date, client_id FROM hits"
DISTINCT_EVENTS = f"{WITH_RULES} SELECT * FROM fraud_events WHERE event_type <= 2"

REPORTED_PERSONS = f"""{WITH_RULES}
SELECT DISTINCT passport_num, fio, phone, event_type FROM fraud_events
"""

EVENTS_FROM_BLACKLIST = f"""{WITH_RULES}
SELECT trans_date AS event_dt, passport_num, fio, phone, 1 AS event_type
FROM links WHERE blacklisted
EXCEPT
SELECT trans_date, passport_num, fio, phone, 1 FROM links WHERE passport_valid_to < event_day
"""

DETECTION_DELAYS = f"""
SELECT report_dt, event_type, (report_dt - event_dt::DATE)::INTEGER AS days_after, count(*) AS hits
FROM ({FRAUD_REPORT}) GROUP BY 1, 2, 3
"""
