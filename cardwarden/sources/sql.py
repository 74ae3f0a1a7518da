"""DuckDB reference queries that the tests compare the file listing jobs against."""

FEED_SCAN = """
WITH names AS (
    SELECT file_name FROM feed_transaction_lines
    UNION ALL SELECT file_name FROM feed_terminals
    UNION ALL SELECT file_name FROM feed_blacklist
), files AS (
    SELECT file_name,
           nullif(regexp_extract(file_name, '^(transactions|terminals|passport_blacklist)_', 1), '')
               AS feed,
           try_strptime(regexp_extract(file_name[length(feed) + 2:], '^[0-9]{8}'), '%d%m%Y')::DATE
               AS file_dt,
           row_count
    FROM (SELECT file_name, count(*) AS row_count FROM names GROUP BY 1)
)
SELECT *, CASE WHEN file_dt IS NOT NULL
               THEN dense_rank() OVER (PARTITION BY feed ORDER BY file_dt NULLS LAST)
          END::INTEGER AS batch_no
FROM files
"""

BATCH_ORDER = (
    f"SELECT DISTINCT feed, file_dt, batch_no FROM ({FEED_SCAN}) WHERE batch_no > 0"
)
