WITH downloads AS (
    SELECT 1 + (run_id IN (SELECT run_id FROM ingestion_runs WHERE overwrite_flag))::INT AS load_no,
           dt, ticker, fetched_at, fetch_id, count(*) AS offered
    FROM {{kept_quotes}}
    GROUP BY load_no, dt, ticker, fetched_at, fetch_id
),
lake AS (SELECT dt, ticker, count(*) AS held FROM raw_bars GROUP BY ALL),
skipping AS (
    SELECT load_no, dt, ticker, fetch_id,
           if(held IS NULL, 'created', 'skipped') AS action,
           coalesce(held, 0) AS rows_before,
           coalesce(held, offered) AS rows_after
    FROM downloads LEFT JOIN lake USING (dt, ticker)
    WHERE load_no = 1
    QUALIFY row_number() OVER (PARTITION BY dt, ticker ORDER BY fetched_at, fetch_id) = 1
),
grown AS (SELECT * FROM lake UNION SELECT dt, ticker, rows_after FROM skipping)
SELECT * FROM skipping
UNION ALL
SELECT load_no, dt, ticker, fetch_id,
       if(held IS NULL, 'created', 'replaced'), coalesce(held, 0), offered
FROM downloads LEFT JOIN grown USING (dt, ticker)
WHERE load_no = 2
QUALIFY row_number() OVER (PARTITION BY dt, ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
