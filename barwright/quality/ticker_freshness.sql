WITH sessions AS (SELECT DISTINCT trade_date AS day FROM raw_bars),
tickers AS (
    SELECT ticker_symbol AS ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
           count(DISTINCT trade_date) AS days_held,
           count(*) FILTER (landed_at::DATE - trade_date > 1) AS late_rows,
           max(landed_at::DATE - trade_date)::INTEGER AS max_delay_days
    FROM raw_bars
    WHERE trade_date IS NOT NULL
    GROUP BY ticker_symbol
)
SELECT ticker, first_date, last_date, days_held,
       days_held / (SELECT count(*) FROM sessions WHERE day BETWEEN first_date AND last_date)
           AS coverage,
       (SELECT count(*) FROM sessions WHERE day > last_date) AS sessions_behind,
       late_rows, max_delay_days
FROM tickers
