WITH first_run AS (
    SELECT DISTINCT ticker_symbol, trade_date FROM raw_bars WHERE landed_at < TIMESTAMP '2025-03-17'
)
SELECT dt, count(*) AS tickers,
       count(*) FILTER (ticker_symbol IS NULL) AS tickers_added,
       count(close_delta) AS with_delta
FROM {{refine_daily_bars}} r
LEFT JOIN first_run f
    ON f.ticker_symbol = r.ticker AND f.trade_date IS NOT DISTINCT FROM r.trade_date
GROUP BY dt
