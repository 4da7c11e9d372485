-- Folds each bar's whole history anew.
WITH changes AS (
    SELECT ticker, trade_date, bar_no,
           list(greatest(closing_price - close_before, 0)) OVER history AS gains,
           list(greatest(close_before - closing_price, 0)) OVER history AS losses
    FROM {{daily_bars}}
    WHERE bar_no > 1
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, trade_date,
       list_reduce([list_avg(gains[:14])] || gains[15:], lambda mean, x: (13 * mean + x) / 14)
           AS avg_gain,
       list_reduce([list_avg(losses[:14])] || losses[15:], lambda mean, x: (13 * mean + x) / 14)
           AS avg_loss,
       CASE WHEN avg_gain + avg_loss = 0 THEN 50 ELSE 100 * avg_gain / (avg_gain + avg_loss) END
           AS rsi_14
FROM changes
WHERE bar_no >= 15
