WITH downloads AS (
    SELECT symbol, trade_date, fetched_at, fetch_id, close_price, adj_close_price, volume
    FROM {{kept_quotes}}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, fetch_id ORDER BY line_no) = 1
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at, fetch_id)
               AS turn,
           row_number() OVER (
               PARTITION BY symbol, trade_date, close_price, adj_close_price, volume
               ORDER BY fetched_at, fetch_id) AS turn_of_values
    FROM downloads
)
SELECT symbol, trade_date, (row_number() OVER versions)::INTEGER AS version_no,
       close_price, adj_close_price, volume,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER versions AS valid_to,
       count(*) AS fetches
FROM islands
GROUP BY symbol, trade_date, close_price, adj_close_price, volume, turn - turn_of_values
WINDOW versions AS (PARTITION BY symbol, trade_date ORDER BY min(turn))
