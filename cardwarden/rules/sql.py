"""DuckDB reference queries that give the expected results of the fraud rules in tests.

The queries are composed from CTEs over six input tables named `b_<name>`, so the same rule SQL can
run against either the stored warehouse or its state after a load.
"""

STORED_BANK_CTES = """
b_transactions AS (FROM fact_transactions), b_cards AS (FROM dim_cards),
b_accounts AS (FROM dim_accounts), b_clients AS (FROM dim_clients),
b_terminals AS (FROM dim_terminals), b_blacklist AS (FROM feed_blacklist)
"""

RULE_CTES = """
links AS (
    SELECT t.* EXCLUDE (card_num), trim(t.card_num, ' ') AS card, t.trans_date::DATE AS event_day,
           c.card_num, a.account_num, a.valid_to, p.client_id, p.passport_num, p.passport_valid_to,
           concat(p.last_name, ' ', p.first_name, ' ', p.patronymic) AS fio, p.phone,
           m.terminal_city,
           coalesce(p.passport_num IN (SELECT passport_num FROM b_blacklist), false) AS blacklisted
    FROM b_transactions t
    LEFT JOIN b_terminals m ON m.terminal_id = t.terminal
    LEFT JOIN b_cards c ON trim(c.card_num, ' ') = trim(t.card_num, ' ')
    LEFT JOIN b_accounts a ON a.account_num = c.account_num
    LEFT JOIN b_clients p ON p.client_id = a.client
), located AS (
    SELECT DISTINCT trans_id, card, trans_date, terminal_city AS city FROM links
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND terminal_city IS NOT NULL
), hops AS (
    SELECT * FROM located
    WINDOW around AS (PARTITION BY card ORDER BY trans_date
                      RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR FOLLOWING)
    QUALIFY min(city) OVER around <> max(city) OVER around
), attempts AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY trans_date, trans_id) AS place
    FROM links WHERE trans_date IS NOT NULL
), last_four AS (
    SELECT *, list(oper_result) OVER four AS results, list(amt) OVER four AS amounts,
           min(trans_date) OVER four AS began
    FROM attempts WINDOW four AS (PARTITION BY client_id ORDER BY place ROWS 3 PRECEDING)
), probes AS (
    SELECT * EXCLUDE (results, amounts, began) FROM last_four
    WHERE results = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
      AND amounts[1] > amounts[2] AND amounts[2] > amounts[3] AND amounts[3] > amounts[4]
      AND trans_date <= began + INTERVAL 20 MINUTE
), hits AS (
    SELECT *, 1 AS event_type FROM links WHERE blacklisted OR passport_valid_to < event_day
    UNION ALL SELECT *, 2 FROM links WHERE valid_to < event_day
    UNION ALL SELECT *, 3 FROM links WHERE trans_id IN (SELECT trans_id FROM hops)
    UNION ALL SELECT * EXCLUDE (place), 4 FROM probes
), fraud_events AS (
    SELECT DISTINCT trans_date AS event_dt, passport_num, fio, phone, event_type
    FROM hits WHERE event_type < 4
    UNION ALL
    SELECT trans_date, passport_num, fio, phone, event_type FROM hits WHERE event_type = 4
), flags AS (
    SELECT *, trans_id IN (SELECT trans_id FROM hits WHERE event_type = 1) AS bad_passport,
           trans_id IN (SELECT trans_id FROM hits WHERE event_type = 2) AS expired_account,
           trans_id IN (SELECT trans_id FROM hits WHERE event_type = 3) AS city_hop,
           trans_id IN (SELECT trans_id FROM hits WHERE event_type = 4) AS amount_probing
    FROM b_transactions
)
"""

WITH_RULES = f"WITH {STORED_BANK_CTES}, {RULE_CTES}"

ENRICH_TRANSACTIONS = f"""{WITH_RULES}
SELECT trans_id, card_num, trans_date, event_day, amt, oper_result, account_num, valid_to,
       client_id, passport_num, passport_valid_to, fio, phone, terminal_city, blacklisted
FROM links
"""

FRAUD_REPORT = (
    f"{WITH_RULES} SELECT *, DATE '2024-01-30' AS report_dt FROM fraud_events"
)
FRAUD_BAD_PASSPORT = f"{FRAUD_REPORT} WHERE event_type = 1"
FRAUD_EXPIRED_ACCOUNT = f"{FRAUD_REPORT} WHERE event_type = 2"
FRAUD_CITY_HOP = f"{FRAUD_REPORT} WHERE event_type = 3"
FRAUD_AMOUNT_PROBING = f"{FRAUD_REPORT} WHERE event_type = 4"

FRAUD_TRANSACTION_FLAGS = f"""{WITH_RULES}
SELECT trans_id, bad_passport, expired_account, city_hop, amount_probing,
       bad_passport::INT + expired_account::INT + city_hop::INT + amount_probing::INT AS rule_count
FROM flags
"""

FIRST_DETECTIONS_ONLY = """
QUALIFY report_dt = min(report_dt) OVER (
    PARTITION BY event_dt, passport_num, fio, phone, event_type)
"""

_EARLIER_BANK_CTES = STORED_BANK_CTES.replace(
    "FROM fact_transactions",
    "FROM fact_transactions WHERE trans_date < DATE '2024-01-23'",
)

FRAUD_REPORT_APPEND = f"""
SELECT * FROM (
    (WITH {_EARLIER_BANK_CTES}, {RULE_CTES} SELECT *, DATE '2024-01-23' AS report_dt FROM fraud_events)
    UNION ALL ({FRAUD_REPORT})
) {FIRST_DETECTIONS_ONLY}
"""
