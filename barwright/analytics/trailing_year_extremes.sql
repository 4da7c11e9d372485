SELECT ticker, trade_date, closing_price,
       max(closing_price) OVER trailing_year AS high_52w,
       min(closing_price) OVER trailing_year AS low_52w,
       (max({'price': closing_price, 'day': trade_date}) OVER trailing_year).day AS high_date,
       coalesce(closing_price > max(closing_price) OVER other_bars, false) AS new_high,
       coalesce(closing_price < min(closing_price) OVER other_bars, false) AS new_low
FROM (SELECT *, trade_date - DATE '1970-01-01' AS day_no FROM {{daily_bars}})
WINDOW trailing_year AS (PARTITION BY ticker ORDER BY day_no RANGE 363 PRECEDING),
       other_bars AS (
           PARTITION BY ticker ORDER BY day_no RANGE BETWEEN 363 PRECEDING AND 1 PRECEDING)
