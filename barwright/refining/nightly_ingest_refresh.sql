WITH lines AS (
    SELECT *, 1 + sign(fetched_at::DATE - DATE '2025-03-27') AS landed_in FROM {{kept_quotes}}
),
held AS (
    SELECT night_no::INT AS night_no, ticker AS slug, ticker_symbol, trade_date, close_price
    FROM lines JOIN range(3) nights(night_no) ON landed_in <= night_no
    QUALIFY 1 = row_number() OVER (
        PARTITION BY night_no, dt, ticker ORDER BY fetched_at DESC, fetch_id DESC, line_no
    )
)
SELECT night_no, ticker_symbol AS ticker, trade_date, close_price AS closing_price,
       (
           SELECT close_price
           FROM held earlier
           WHERE (earlier.night_no + 1, earlier.ticker_symbol, earlier.trade_date)
               = (held.night_no, held.ticker_symbol, held.trade_date)
       ) AS earlier_close,
       avg(close_price) OVER (history ROWS 4 PRECEDING) AS close_ma_5,
       close_price - lag(close_price) OVER history AS close_delta
FROM held SEMI JOIN lines ON lines.ticker = slug AND landed_in = night_no
WHERE night_no > 0
WINDOW history AS (PARTITION BY night_no, ticker_symbol ORDER BY trade_date)
