SELECT ticker, trade_date, price,
       lag(trade_date) OVER history AS previous_date,
       ln(price / lag(price) OVER history) AS log_return
FROM {{adjusted_prices}}
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY previous_date IS NOT NULL
