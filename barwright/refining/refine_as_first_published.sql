-- Rebuilds a symbol's whole known history for each day's first download.
WITH versions AS (
    SELECT symbol, trade_date, fetched_at, first(close_price ORDER BY line_no) AS price,
           dense_rank() OVER (ORDER BY fetched_at, fetch_id) AS turn
    FROM {{kept_quotes}}
    GROUP BY symbol, trade_date, fetched_at, fetch_id
),
arrivals AS (
    SELECT symbol, trade_date, min(turn) AS turn, min(fetched_at) AS known_at
    FROM versions
    GROUP BY symbol, trade_date
),
known AS (
    SELECT a.symbol, a.trade_date, known_at, v.trade_date AS day, arg_max(price, v.turn) AS price
    FROM arrivals a
    JOIN versions v ON v.symbol = a.symbol AND v.trade_date <= a.trade_date AND v.turn <= a.turn
    GROUP BY ALL
),
histories AS (
    SELECT symbol, trade_date, known_at, list(price ORDER BY day DESC) AS closes
    FROM known
    GROUP BY ALL
)
SELECT symbol, trade_date, known_at, closes[1] AS closing_price,
       list_avg(closes[1:5]) AS close_ma_5, closes[1] - closes[2] AS close_delta
FROM histories
