SELECT ticker, trade_date, log_return,
       CASE WHEN count(*) OVER recent = 20 THEN stddev_samp(log_return) OVER recent * sqrt(252) END
           AS volatility_20
FROM {{log_returns}}
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
