WITH landings AS (
    SELECT ticker_symbol, trade_date,
           bool_or(landed_at < TIMESTAMP '2025-03-17') AS published,
           bool_or(landed_at >= TIMESTAMP '2025-03-17') AS arrived
    FROM raw_bars
    GROUP BY ALL
)
SELECT r.*, CASE WHEN published THEN 'refreshed' ELSE 'inserted' END AS change_kind
FROM {{refine_daily_bars}} r
JOIN landings l ON l.ticker_symbol = r.ticker AND l.trade_date IS NOT DISTINCT FROM r.trade_date
QUALIFY bool_or(arrived) OVER (
    PARTITION BY ticker ORDER BY r.trade_date NULLS FIRST ROWS 4 PRECEDING)
