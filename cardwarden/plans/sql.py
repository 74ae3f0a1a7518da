"""DuckDB reference queries that give the expected results of the end-to-end runs in tests."""

from cardwarden.rules.report import EVENT_COLUMNS
from cardwarden.rules.sql import (
    FIRST_DETECTIONS_ONLY,
    RULE_CTES,
    STORED_BANK_CTES,
    WITH_RULES,
)
from cardwarden.sources.dataset import HISTORY_TABLES
from cardwarden.staging import sql as staging
from cardwarden.warehouse import sql as loads
from cardwarden.warehouse.layout import PRIMARY_KEYS

_STAGING_QUERIES = {
    "transactions": staging.STAGE_TRANSACTIONS,
    "terminals": staging.STAGE_TERMINALS,
    "blacklist": staging.STAGE_BLACKLIST,
    "clients": staging.STAGE_CLIENTS,
    "accounts": staging.STAGE_ACCOUNTS,
    "cards": staging.STAGE_CARDS,
}


def _post_load_rule_ctes(day: str) -> str:
    return f"""
    b_transactions AS ({loads.transactions_up_to(day)}), b_cards AS ({loads.LOAD_CARDS}),
    b_accounts AS ({loads.LOAD_ACCOUNTS}), b_clients AS ({loads.LOAD_CLIENTS}),
    b_terminals AS ({loads.terminals_up_to(day)}), b_blacklist AS ({loads.blacklist_up_to(day)}),
    {RULE_CTES}
    """


def _row_counts_sql(tables: dict[tuple[str, str], str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {relation}"
        for (layer, name), relation in tables.items()
    )


_FULL_LOAD_CTES = _post_load_rule_ctes(loads.MAX_DATE)
_EMPTY_HISTORY_CTES = ", ".join(
    f"{table} AS (FROM main.{table} LIMIT 0)" for table in HISTORY_TABLES.values()
)
_POST_RUN_TABLES = {
    **{("staging", name): f"({query})" for name, query in _STAGING_QUERIES.items()},
    **{("warehouse", name): f"b_{name}" for name in PRIMARY_KEYS},
    ("report", "fraud_report"): "fraud_events",
}

DAILY_RUN = (
    f"WITH {_FULL_LOAD_CTES} SELECT *, DATE '2024-02-03' AS report_dt FROM fraud_events"
)

DAILY_BACKFILL = f"""
SELECT found.*, days.run_day + 1 AS report_dt
FROM (SELECT DISTINCT file_dt AS run_day FROM ({staging.STAGE_TRANSACTIONS})) days,
     LATERAL (WITH {_post_load_rule_ctes("days.run_day")} FROM fraud_events) found
{FIRST_DETECTIONS_ONLY}
"""

DAILY_RUN_RESTART = f"""
WITH {_FULL_LOAD_CTES}
SELECT 'fraud_report' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fraud_events)) AS distinct_keys
FROM fraud_events
""" + "".join(
    f"UNION ALL SELECT '{name}', count(*), count(DISTINCT {key}) FROM b_{name} "
    for name, key in PRIMARY_KEYS.items()
)

LAPSED_REPORT_ROWS = f"""
SELECT earlier.*, DATE '2024-01-30' AS report_dt
FROM (WITH feed_blacklist AS (FROM main.feed_blacklist LIMIT 0)
      FROM ({WITH_RULES} FROM fraud_events)) earlier
ANTI JOIN (WITH {_FULL_LOAD_CTES} FROM fraud_events) later
    ON {" AND ".join(f"earlier.{name} IS NOT DISTINCT FROM later.{name}" for name in EVENT_COLUMNS)}
"""

WAREHOUSE_FIRST_LOAD = (
    f"WITH {_EMPTY_HISTORY_CTES}, {_FULL_LOAD_CTES} {_row_counts_sql(_POST_RUN_TABLES)}"
)

WAREHOUSE_INIT = _row_counts_sql(
    {
        **dict.fromkeys(_POST_RUN_TABLES, "range(0)"),
        **{("warehouse", name): table for name, table in HISTORY_TABLES.items()},
    }
)

_FIRST_BLACKLIST = loads.blacklist_up_to("DATE '2024-01-30'")
_FIRST_BANK_CTES = STORED_BANK_CTES.replace("FROM feed_blacklist", _FIRST_BLACKLIST)

FRAUD_REPORT_DELTA = f"""
SELECT * FROM (
    (WITH {_FIRST_BANK_CTES}, {RULE_CTES} SELECT *, DATE '2024-01-30' AS report_dt FROM fraud_events)
    UNION ALL ({DAILY_RUN})
) {FIRST_DETECTIONS_ONLY}
"""

_PARTIAL_LOAD_CTES = _post_load_rule_ctes("DATE '2024-01-31'")
_TWO_RUN_REPORT = f"""
SELECT * FROM (
    (WITH {_PARTIAL_LOAD_CTES} SELECT *, DATE '2024-02-01' AS report_dt FROM fraud_events)
    UNION ALL ({DAILY_RUN})
) {FIRST_DETECTIONS_ONLY}
"""

WAREHOUSE_PUBLISH = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT 'fraud_report' AS table_name, report_dt AS row_dt FROM ({_TWO_RUN_REPORT})
    UNION ALL SELECT 'transactions', trans_date::DATE FROM ({loads.LOAD_TRANSACTIONS})
    UNION ALL SELECT 'blacklist', entry_dt FROM ({loads.LOAD_BLACKLIST})
    UNION ALL SELECT 'terminals', coalesce(update_dt, create_dt) FROM ({loads.LOAD_TERMINALS})
    UNION ALL SELECT 'cards', coalesce(update_dt, create_dt) FROM ({loads.LOAD_CARDS})
    UNION ALL SELECT 'accounts', coalesce(update_dt, create_dt) FROM ({loads.LOAD_ACCOUNTS})
    UNION ALL SELECT 'clients', coalesce(update_dt, create_dt) FROM ({loads.LOAD_CLIENTS})
) GROUP BY ALL
"""
