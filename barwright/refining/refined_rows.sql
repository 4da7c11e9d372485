-- The refined rows of raw bars that are ordered by bar_id.
WITH days AS (
    SELECT ticker_symbol, trade_date,
           first(open_price ORDER BY bar_id) AS opening_price,
           first(high_price ORDER BY bar_id) AS high_price,
           first(low_price ORDER BY bar_id) AS low_price,
           first(close_price ORDER BY bar_id) AS closing_price,
           first(adj_close_price ORDER BY bar_id) AS adjusted_close,
           sum(volume)::BIGINT AS volume_total
    FROM input_rows
    GROUP BY ticker_symbol, trade_date
)
SELECT * EXCLUDE (ticker_symbol),
       avg(closing_price) OVER (history ROWS 4 PRECEDING) AS close_ma_5,
       closing_price - lag(closing_price) OVER history AS close_delta,
       trade_date::VARCHAR AS dt,
       ticker_symbol AS ticker
FROM days
WINDOW history AS (PARTITION BY ticker_symbol ORDER BY trade_date NULLS FIRST)
