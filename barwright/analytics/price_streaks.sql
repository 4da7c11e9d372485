WITH moves AS (
    SELECT *,
           CASE WHEN closing_price > close_before THEN 'up'
                WHEN closing_price < close_before THEN 'down' END AS direction,
           bar_no - row_number() OVER (PARTITION BY ticker, direction ORDER BY bar_no) AS island,
           count(*) OVER (PARTITION BY ticker) AS last_bar_no
    FROM {{daily_bars}}
)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, direction,
       count(*) AS bars, arg_min(close_before, bar_no) AS from_close,
       arg_max(closing_price, bar_no) AS to_close, bool_or(bar_no = last_bar_no) AS ongoing
FROM moves
WHERE direction IS NOT NULL
GROUP BY ticker, direction, island
HAVING count(*) >= 3
