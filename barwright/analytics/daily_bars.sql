SELECT ticker, trade_date, opening_price, high_price, low_price, closing_price, adjusted_close,
       coalesce(volume_total, 0) AS volume_total,
       row_number() OVER history AS bar_no,
       lag(closing_price) OVER history AS close_before
FROM {{refine_daily_bars}}
WHERE trade_date IS NOT NULL AND isfinite(closing_price) AND closing_price > 0
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
