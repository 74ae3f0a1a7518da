"""DuckDB reference queries that the tests compare the investigation results against.

Each query is written as directly as possible, using pairwise joins where that is simplest.
"""

from cardwarden.rules.sql import WITH_RULES
from cardwarden.warehouse.sql import (
    DAILY_SNAPSHOTS,
    LOAD_BLACKLIST,
    LOAD_TERMINALS,
    LOAD_TRANSACTIONS,
)

SUCCESS_AMT = "coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2)"

CITY_HOP_EVIDENCE = f"""{WITH_RULES}
SELECT a.trans_id, a.card, a.city, count(*) OVER (PARTITION BY a.trans_id) AS partner_count,
       b.trans_id AS partner_id, b.city AS partner_city,
       abs(epoch_us(a.trans_date) - epoch_us(b.trans_date)) / 1e6 AS gap_seconds
FROM hops a JOIN located b ON a.card = b.card AND a.city <> b.city
WHERE gap_seconds <= 3600
QUALIFY row_number() OVER (PARTITION BY a.trans_id ORDER BY gap_seconds, b.trans_id) = 1
"""

CITY_HOP_ROUTES = f"""{WITH_RULES}, steps AS (
    SELECT card, lag(city) OVER in_order AS from_city, city AS to_city,
           (epoch_us(trans_date) - epoch_us(lag(trans_date) OVER in_order)) / 1e6 AS gap
    FROM located WINDOW in_order AS (PARTITION BY card ORDER BY trans_date, trans_id)
)
SELECT from_city, to_city, count(*) AS moves, count(*) FILTER (gap <= 3600) AS fast_moves,
       count(DISTINCT card) AS cards, min(gap) AS min_gap_seconds
FROM steps WHERE from_city <> to_city GROUP BY ALL
"""

CITY_HOP_THRESHOLD_SWEEP = WITH_RULES + " UNION ALL ".join(f"""
    SELECT {limit} AS limit_seconds, count(*) AS transactions, count(DISTINCT card) AS cards
    FROM (SELECT card FROM located
          WINDOW around AS (PARTITION BY card ORDER BY trans_date RANGE BETWEEN
                            INTERVAL {limit} SECOND PRECEDING AND INTERVAL {limit} SECOND FOLLOWING)
          QUALIFY min(city) OVER around <> max(city) OVER around)
    """ for limit in (300, 900, 1800, 3600, 7200, 14400))

CITY_HOP_AS_OF = f"""
WITH placed AS (
    SELECT t.trans_id, trim(t.card_num, ' ') AS card, t.trans_date,
           if(s.terminal_id IS NULL, d.terminal_city, s.terminal_city) AS city_then,
           n.terminal_city AS city_now
    FROM ({LOAD_TRANSACTIONS}) t
    ASOF LEFT JOIN ({DAILY_SNAPSHOTS}) s
        ON s.terminal_id = t.terminal AND t.trans_date::DATE >= s.create_dt
    LEFT JOIN dim_terminals d ON d.terminal_id = t.terminal
    LEFT JOIN ({LOAD_TERMINALS}) n ON n.terminal_id = t.terminal
    WHERE t.trans_date IS NOT NULL AND card IN (SELECT trim(card_num, ' ') FROM dim_cards)
)
SELECT trans_id, city_then, city_now,
       city_then IS NOT NULL AND min(city_then) OVER near <> max(city_then) OVER near AS hit_then,
       city_now IS NOT NULL AND min(city_now) OVER near <> max(city_now) OVER near AS hit_now
FROM placed
WINDOW near AS (PARTITION BY card ORDER BY trans_date
                RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR FOLLOWING)
QUALIFY hit_then OR hit_now
"""

AMOUNT_PROBING_CHAINS = f"""{WITH_RULES}, steps AS (
    SELECT *, coalesce(oper_result = 'REJECT'
                       AND amt > lead(amt) OVER (PARTITION BY client_id ORDER BY place),
                       false) AS leads_on
    FROM attempts
), chains AS (
    SELECT h.client_id, h.trans_id AS hit_id, h.amt AS final_amt,
           s.place, s.trans_id, s.amt, s.card,
           (epoch_us(h.trans_date) - epoch_us(s.trans_date)) / 1e6 AS age
    FROM probes h JOIN steps s ON s.client_id IS NOT DISTINCT FROM h.client_id
    WHERE s.place <= h.place AND age <= 1200
    QUALIFY bool_and(s.leads_on OR s.place = h.place)
        OVER (PARTITION BY h.client_id, h.place ORDER BY s.place DESC)
)
SELECT client_id, hit_id AS trans_id, arg_min(chains.trans_id, place) AS first_trans_id,
       (count(*) - 1)::INTEGER AS rejections, max(amt) AS first_amt, final_amt,
       max(age) AS span_seconds, count(DISTINCT card)::INTEGER AS cards
FROM chains GROUP BY client_id, hit_id, final_amt
"""

AMOUNT_PROBING_SWEEP = f"""{WITH_RULES}, steps AS (
    SELECT *, oper_result = 'REJECT'
              AND amt > lead(amt) OVER (PARTITION BY client_id ORDER BY place) AS leads_on
    FROM attempts
)""" + " UNION ALL ".join(
    f"""
    SELECT {count} AS rejections, {limit} AS limit_seconds, count(*) AS hits,
           count(DISTINCT client_id) AS clients
    FROM (SELECT client_id FROM steps
          WINDOW earlier AS (PARTITION BY client_id ORDER BY place
                             ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING)
          QUALIFY oper_result = 'SUCCESS' AND count_if(leads_on) OVER earlier = {count}
              AND trans_date <= min(trans_date) OVER earlier + INTERVAL {limit} SECOND)
    """ for count in (2, 3, 4, 5) for limit in (600, 1200, 3600)
)

FRAUD_DAILY_SUMMARY = f"""{WITH_RULES}, seen AS (
    SELECT event_dt::DATE AS event_day, event_type, [passport_num, fio, phone] AS person,
           min(event_dt::DATE) OVER (PARTITION BY passport_num, fio, phone, event_type) AS first_day
    FROM fraud_events
)
SELECT event_day, event_type, count(*) AS hits, count(DISTINCT person) AS persons,
       count(DISTINCT person) FILTER (event_day = first_day) AS new_persons
FROM seen GROUP BY ALL
"""

FRAUD_CASES = f"""{WITH_RULES}, gaps AS (
    SELECT *, coalesce(event_dt > INTERVAL 24 HOUR + lag(event_dt) OVER (
                  PARTITION BY passport_num, fio, phone ORDER BY event_dt), true) AS opens
    FROM fraud_events WHERE event_dt IS NOT NULL
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY passport_num, fio, phone ORDER BY event_dt) AS n
    FROM gaps
)
SELECT passport_num, fio, phone, min(event_dt) AS first_event, max(event_dt) AS last_event,
       count(*) AS hits, array_to_string(list_sort(list(DISTINCT event_type)), ',') AS event_types
FROM numbered GROUP BY passport_num, fio, phone, n
"""

FRAUD_TOP_CLIENTS = f"""{WITH_RULES}, by_rules AS (
    SELECT client_id, count(DISTINCT event_type)::INTEGER AS rule_count FROM hits GROUP BY ALL
), by_money AS (
    SELECT client_id, count(*) AS flagged, {SUCCESS_AMT} AS exposure
    FROM (SELECT DISTINCT client_id, trans_id, amt, oper_result FROM hits) GROUP BY ALL
)
SELECT client_id,
       (row_number() OVER (ORDER BY rule_count DESC, exposure DESC, client_id))::INTEGER AS rank_no,
       rule_count, flagged, exposure
FROM by_rules JOIN by_money USING (client_id) QUALIFY rank_no <= 100
"""

FRAUD_RULE_OVERLAP = f"""{WITH_RULES}
SELECT bad_passport, expired_account, city_hop, amount_probing, count(*) AS transactions,
       count(*) FILTER (oper_result = 'SUCCESS') AS successes, {SUCCESS_AMT} AS success_amt
FROM flags GROUP BY ALL
"""

TERMINAL_RISK = f"""{WITH_RULES}, counted AS (
    SELECT terminal_id, terminal_city, count(trans_id) AS transactions,
           count(*) FILTER (oper_result = 'REJECT') AS rejections,
           count(*) FILTER (city_hop OR amount_probing) AS flagged
    FROM dim_terminals LEFT JOIN flags ON terminal = terminal_id GROUP BY ALL
)
SELECT *, flagged / nullif(transactions, 0) AS flagged_share,
       (rank() OVER (PARTITION BY terminal_city ORDER BY flagged DESC))::INTEGER AS city_rank
FROM counted
"""

COMMON_POINT_OF_PURCHASE = f"""{WITH_RULES}, uses AS (
    SELECT trim(card_num, ' ') AS card, terminal, trans_date,
           min(trans_date) FILTER (city_hop OR amount_probing) OVER (PARTITION BY card) AS first_hit
    FROM flags WHERE card_num IS NOT NULL
)
SELECT terminal,
       count(DISTINCT card) FILTER (
           trans_date < first_hit AND trans_date >= first_hit - INTERVAL 168 HOUR) AS victims,
       count(DISTINCT card) AS cards, victims / cards AS victim_share
FROM uses WHERE terminal IS NOT NULL GROUP BY terminal HAVING victims >= 3
"""

BLACKLIST_EXPOSURE = f"""{WITH_RULES}
SELECT c.client_id, c.passport_num, b.entry_dt,
       count(*) FILTER (event_day < entry_dt) AS before_count,
       count(*) FILTER (event_day >= entry_dt) AS after_count,
       count(trans_id) FILTER (event_day IS NULL OR entry_dt IS NULL) AS undated_count,
       coalesce(sum(amt) FILTER (event_day >= entry_dt AND oper_result = 'SUCCESS'), 0)
           ::DECIMAL(28, 2) AS after_amt
FROM dim_clients c
JOIN ({LOAD_BLACKLIST}) b USING (passport_num)
LEFT JOIN (SELECT DISTINCT client_id, trans_id, event_day, amt, oper_result FROM links)
    USING (client_id)
GROUP BY ALL
"""

STALE_DIMENSION_HITS = " UNION ALL ".join(
    "SELECT trans_id, '{reason}' AS reason, '{verdict}' AS verdict FROM ({})".format(
        " EXCEPT ".join(f"""
            SELECT trans_id FROM fact_transactions t
            JOIN {layer}_cards c ON trim(c.card_num, ' ') = trim(t.card_num, ' ')
            JOIN {layer}_accounts a USING (account_num)
            LEFT JOIN {layer}_clients p ON p.client_id = a.client
            WHERE {expiry_col} < trans_date::DATE
            """ for layer in layers),
        reason=reason,
        verdict=verdict,
    )
    for reason, expiry_col in (
        ("passport", "passport_valid_to"),
        ("account", "valid_to"),
    )
    for verdict, layers in (("false_alarm", ("dim", "src")), ("missed", ("src", "dim")))
)

EXPIRING_DOCUMENTS = WITH_RULES + " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, d.{key} AS holder_id, d.{expiry_col} AS valid_to,
           (d.{expiry_col} - DATE '2024-01-30')::INTEGER AS days_left,
           count(DISTINCT trans_id) AS transactions, max(trans_date) AS last_used
    FROM {table} d LEFT JOIN links USING ({key})
    WHERE d.{expiry_col} - DATE '2024-01-30' BETWEEN 0 AND 30
    GROUP BY d.{key}, d.{expiry_col}
    """
    for kind, table, key, expiry_col in (
        ("passport", "dim_clients", "client_id", "passport_valid_to"),
        ("account", "dim_accounts", "account_num", "valid_to"),
    )
)
