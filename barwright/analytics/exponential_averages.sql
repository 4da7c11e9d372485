-- Folds each bar's whole history anew.
WITH averages AS (
    SELECT ticker, trade_date,
           list_reduce(closes, lambda mean, value: mean + 2 / 13 * (value - mean)) AS ema_12,
           list_reduce(closes, lambda mean, value: mean + 2 / 27 * (value - mean)) AS ema_26,
           ema_12 - ema_26 AS macd
    FROM (
        SELECT *, list(closing_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS closes
        FROM {{daily_bars}}
    )
)
SELECT * EXCLUDE (gaps),
       list_reduce(gaps, lambda mean, value: mean + 2 / 10 * (value - mean)) AS macd_signal
FROM (SELECT *, list(macd) OVER (PARTITION BY ticker ORDER BY trade_date) AS gaps FROM averages)
