"""DuckDB SQL reference implementations of the link analyses, used for expected results in tests."""

from cardwarden.rules.sql import WITH_RULES

_NEIGHBOURS = " UNION ".join(f"""
    SELECT a.client_id AS a, b.client_id AS b FROM dim_clients a JOIN dim_clients b USING ({column})
    WHERE {column} <> '' AND a.client_id <> b.client_id
    """ for column in ("passport_num", "phone"))

IDENTITY_RINGS = f"""
WITH RECURSIVE neighbours AS (FROM ({_NEIGHBOURS})),
reach(client_id, other) AS (
    SELECT a, a FROM neighbours
    UNION SELECT client_id, b FROM reach JOIN neighbours ON a = other
)
SELECT client_id, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY client_id
"""

BLACKLIST_PROXIMITY = f"""
WITH RECURSIVE neighbours AS (FROM ({_NEIGHBOURS})),
reached(client_id, hops, nearest_listed) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM dim_clients SEMI JOIN feed_blacklist USING (passport_num)
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_listed) FROM reached JOIN neighbours ON a = client_id
    WHERE b NOT IN (SELECT client_id FROM recurring.reached) GROUP BY b
)
SELECT * FROM reached
"""

CLIENT_NEAR_DUPLICATES = """
WITH persons AS (
    SELECT *, lower(concat(last_name, ' ', first_name, ' ', patronymic)) AS name
    FROM dim_clients WHERE last_name IS NOT NULL
)
SELECT a.client_id AS client_a, b.client_id AS client_b, (a.name <> b.name)::INTEGER AS distance,
       coalesce(a.passport_num = b.passport_num, false) AS same_passport
FROM persons a JOIN persons b ON a.date_of_birth = b.date_of_birth AND a.client_id < b.client_id
WHERE list_bool_or([left(a.name, i) = left(b.name, i) AND (
                        substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
                        OR substr(a.name, i + 1) = substr(b.name, i + 2))
                    FOR i IN range(length(a.name) + 1)])
"""

CARD_TESTING_CORE = """
WITH RECURSIVE peeled(step, card, terminal, stable) AS (
    SELECT DISTINCT 0, trim(card_num, ' '), terminal, false FROM fact_transactions
    WHERE oper_result = 'REJECT' AND card_num IS NOT NULL AND terminal IS NOT NULL
    UNION ALL
    SELECT step + 1, card, terminal, bool_and(dense) OVER ()
    FROM (SELECT *, least(count(*) OVER (PARTITION BY card),
                          count(*) OVER (PARTITION BY terminal)) >= 4 AS dense
          FROM peeled WHERE NOT stable)
    QUALIFY dense
)
SELECT 'card' AS kind, card AS node_id, count(*) AS core_degree FROM peeled WHERE stable GROUP BY 2
UNION ALL SELECT 'terminal', terminal, count(*) FROM peeled WHERE stable GROUP BY 2
"""

_RISK_STEPS = ", ".join(f"""
    step_{step} AS MATERIALIZED (
        SELECT n.kind, n.node_id, n.degree,
               0.15::DOUBLE * n.score + 0.85::DOUBLE * sum(p.score / p.degree) AS score
        FROM step_0 n JOIN arcs USING (kind, node_id)
        JOIN step_{step - 1} p ON p.node_id = arcs.other AND p.kind <> n.kind
        GROUP BY n.kind, n.node_id, n.degree, n.score
    )""" for step in range(1, 11))

RISK_PROPAGATION = f"""{WITH_RULES}, edges AS (
    SELECT DISTINCT card, terminal FROM links WHERE card IS NOT NULL AND terminal IS NOT NULL
), arcs AS (
    SELECT 'card' AS kind, card AS node_id, terminal AS other FROM edges
    UNION ALL SELECT 'terminal', terminal, card FROM edges
), nodes AS (
    SELECT kind, node_id, count(*) AS degree,
           kind = 'card' AND node_id IN (SELECT card FROM links WHERE blacklisted) AS seed
    FROM arcs GROUP BY kind, node_id
), step_0 AS (
    SELECT *, CASE WHEN seed THEN 1 / count_if(seed) OVER () ELSE 0 END AS score FROM nodes
), {_RISK_STEPS}
SELECT kind, node_id, score FROM step_10
"""
