"""DuckDB SQL reference implementations of the data marts, used to verify results in tests."""

from cardwarden.rules.sql import WITH_RULES

ACTIVITY_TOTALS = """
count(trans_id) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejections,
coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amt
"""

TIMED_CARD_TRANSACTIONS = """
SELECT *, trim(card_num, ' ') AS card FROM fact_transactions
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
"""

CARD_SEQUENCE = f"""
SELECT trans_id, card, row_number() OVER in_order AS seq_no,
       lag(trans_id) OVER in_order AS prev_trans_id,
       (epoch_us(trans_date) - epoch_us(lag(trans_date) OVER in_order)) / 1e6 AS gap_seconds
FROM ({TIMED_CARD_TRANSACTIONS}) WINDOW in_order AS (PARTITION BY card ORDER BY trans_date, trans_id)
"""

CLIENT_LAG_FEATURES = f"""{WITH_RULES}
SELECT client_id, row_number() OVER w AS seq_no, trans_id,
       {", ".join(f"lag(amt, {offset}) OVER w AS amt_{offset}" for offset in (1, 2, 3))},
       {", ".join(f"lag(oper_result, {offset}) OVER w AS result_{offset}" for offset in (1, 2, 3))},
       (epoch_us(trans_date) - epoch_us(lag(trans_date, 3) OVER w)) / 1e6 AS span_seconds
FROM links WINDOW w AS (PARTITION BY client_id ORDER BY trans_date NULLS LAST, trans_id)
"""

CARD_VELOCITY = f"""
SELECT trans_id, card, count(*) OVER past_hour AS count_1h,
       count(*) FILTER (oper_result = 'REJECT') OVER past_hour AS rejections_1h,
       count(*) OVER past_day AS count_24h,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS') OVER past_day, 0)::DECIMAL(28, 2)
           AS success_amt_24h
FROM ({TIMED_CARD_TRANSACTIONS})
WINDOW past_hour AS (PARTITION BY card ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING),
       past_day AS (PARTITION BY card ORDER BY trans_date RANGE INTERVAL 24 HOUR PRECEDING)
"""

AMOUNT_OUTLIERS = """
WITH charges AS (
    SELECT trans_id, trim(card_num, ' ') AS card, amt FROM fact_transactions
    WHERE amt > 0 AND card_num IS NOT NULL
), medians AS (
    SELECT card, list_sort(list(amt))[(count(*) + 1) // 2] AS median_amt
    FROM charges GROUP BY card HAVING count(*) >= 10
), spreads AS (
    SELECT card, median_amt,
           list_sort(list(abs(amt - median_amt)))[(count(*) + 1) // 2]::DECIMAL(18, 2) AS mad
    FROM charges JOIN medians USING (card) GROUP BY card, median_amt
)
SELECT trans_id, card, amt, median_amt, mad, (amt - median_amt)::DOUBLE / mad::DOUBLE AS score
FROM charges JOIN spreads USING (card)
WHERE mad > 0 AND amt - median_amt > 10 * mad::DECIMAL(28, 2)
"""

TURNOVER_ROLLUP = f"""
SELECT (3 - bit_count(grouping(event_day, terminal_city, terminal_type)))::INTEGER AS depth,
       event_day, terminal_city, terminal_type, {ACTIVITY_TOTALS},
       count(DISTINCT trim(card_num, ' ')) AS cards
FROM (SELECT *, trans_date::DATE AS event_day FROM fact_transactions)
LEFT JOIN dim_terminals ON terminal = terminal_id
GROUP BY ROLLUP (event_day, terminal_city, terminal_type) HAVING count(*) > 0
"""

CLIENT_PROFILE = f"""{WITH_RULES}, own AS (
    SELECT DISTINCT client_id, trans_id, trans_date, amt, oper_result, terminal_city FROM links
), main_cities AS (
    SELECT client_id, terminal_city AS main_city FROM own
    WHERE terminal_city IS NOT NULL GROUP BY client_id, terminal_city
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, terminal_city) = 1
)
SELECT p.client_id,
       (SELECT count(*) FROM dim_accounts WHERE client = p.client_id) AS accounts,
       (SELECT count(DISTINCT trim(card_num, ' '))
        FROM dim_cards JOIN dim_accounts USING (account_num) WHERE client = p.client_id) AS cards,
       {ACTIVITY_TOTALS}, min(trans_date) AS first_seen, max(trans_date) AS last_seen, main_city
FROM dim_clients p LEFT JOIN own USING (client_id) LEFT JOIN main_cities USING (client_id)
GROUP BY p.client_id, main_city
"""
