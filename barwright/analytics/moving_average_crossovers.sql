WITH averages AS (
    SELECT ticker, trade_date, closing_price, bar_no,
           avg(closing_price) OVER (history ROWS 4 PRECEDING) AS close_ma_5,
           avg(closing_price) OVER (history ROWS 19 PRECEDING) AS close_ma_20
    FROM {{daily_bars}}
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, trade_date,
       CASE WHEN close_ma_5 > close_ma_20 THEN 'up' ELSE 'down' END AS direction,
       closing_price, close_ma_5, close_ma_20
FROM averages
WHERE bar_no >= 20 AND abs(close_ma_5 - close_ma_20) > 1e-9 * close_ma_20
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY trade_date)
