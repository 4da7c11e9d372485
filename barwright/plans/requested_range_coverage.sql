-- Lists every requested day and finds the unbroken stretches among them.
WITH ranges AS (
    SELECT unnest(list_distinct(coalesce(tickers, ['^ZQX']))) AS symbol,
           run_id, start_date, end_date
    FROM ingestion_runs
    JOIN {{resolve_run_arguments}} USING (run_id)
    WHERE status = 'ok'
),
days AS (
    SELECT symbol, run_id, start_date + unnest(range(end_date - start_date + 1))::INTEGER AS day
    FROM ranges
),
stretches AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY symbol ORDER BY day))::INTEGER AS stretch
    FROM days
)
SELECT symbol, min(day) AS range_start, max(day) AS range_end,
       count(DISTINCT run_id) AS runs, count(*) AS requested_days
FROM stretches
GROUP BY symbol, stretch
