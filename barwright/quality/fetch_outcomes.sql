WITH requested AS (
    SELECT run_id, symbol, count(*) AS times_listed
    FROM (SELECT run_id, unnest(coalesce(tickers, ['^ZQX'])) AS symbol FROM ingestion_runs)
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, symbol, times_listed,
       count(fetch_id) AS rows_received,
       count(*) FILTER (kept) AS rows_kept,
       CASE WHEN rows_received = 0 THEN 'empty'
            WHEN rows_kept = 0 THEN 'all_dropped'
            ELSE 'ok' END AS outcome
FROM requested
LEFT JOIN {{parsed_lines of vendor_quotes}} USING (run_id, symbol)
GROUP BY run_id, symbol, times_listed
