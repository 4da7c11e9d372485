WITH bars AS (
    SELECT *, dense_rank() OVER (ORDER BY trade_date) AS session_no FROM {{daily_bars}}
),
grid AS (
    SELECT ticker, trade_date, session_no
    FROM (SELECT ticker, min(trade_date) AS listed, max(trade_date) AS seen FROM bars GROUP BY ALL)
    JOIN (SELECT DISTINCT trade_date, session_no FROM bars) ON trade_date BETWEEN listed AND seen
)
SELECT g.ticker, g.trade_date, b.trade_date AS source_date, closing_price,
       g.session_no - b.session_no AS stale_sessions,
       CASE WHEN stale_sessions = 0 THEN b.volume_total ELSE 0 END AS volume_total
FROM grid g
ASOF JOIN bars b ON b.ticker = g.ticker AND g.trade_date >= b.trade_date
