SELECT date_trunc('month', dt)::DATE AS month_start, ticker,
       count(DISTINCT dt) AS source_files, count(*) AS row_count, count(trade_date) AS dated_rows,
       min(dt) AS first_dt, max(dt) AS last_dt, sum(volume)::BIGINT AS volume_total
FROM raw_bars
GROUP BY ALL
