SELECT ticker, trade_date,
       adjusted_close / b.closing_price AS factor,
       b.opening_price * factor AS opening_price,
       b.high_price * factor AS high_price,
       b.low_price * factor AS low_price,
       adjusted_close AS closing_price,
       volume_total / nullif(factor, 0) AS adjusted_volume,
       avg(adjusted_close) OVER (history ROWS 4 PRECEDING) AS close_ma_5,
       adjusted_close - lag(adjusted_close) OVER history AS close_delta
FROM {{daily_bars}} b
WHERE isfinite(adjusted_close) AND adjusted_close > 0
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
