SELECT dt, ticker,
       'raw/dt=' || dt || '/ticker=' || ticker || '/data.parquet' AS object_key,
       count(DISTINCT fetch_id) AS fetch_count,
       count(*) FILTER (from_newest = 1) AS row_count,
       EXISTS (FROM raw_bars r WHERE r.dt = q.dt AND r.ticker = q.ticker) AS already_exists
FROM {{kept_quotes}} q
GROUP BY dt, ticker
