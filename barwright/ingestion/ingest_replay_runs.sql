WITH attempts AS (
    SELECT destination, dt, ticker, fetched_at, fetch_id, write_mode, count(*) AS row_count
    FROM {{kept_quotes}}
    JOIN {{resolve_run_arguments}} USING (run_id)
    WHERE status = 'ok' AND write_mode <> 'none' AND dt BETWEEN start_date AND end_date
    GROUP BY ALL
),
played AS (
    SELECT *,
           row_number() OVER (PARTITION BY destination, dt, ticker ORDER BY fetched_at, fetch_id)
               AS turn,
           turn = 1 OR write_mode <> 'skip_existing' AS wrote
    FROM attempts
)
SELECT destination, dt, ticker,
       arg_max(fetch_id, turn) FILTER (wrote) AS fetch_id,
       arg_max(row_count, turn) FILTER (wrote) AS row_count,
       count(*) FILTER (wrote) AS writes,
       count(*) FILTER (NOT wrote) AS skips
FROM played
GROUP BY destination, dt, ticker
