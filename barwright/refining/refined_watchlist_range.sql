SELECT *
FROM {{refine_daily_bars}}
WHERE ticker IN (SELECT symbol FROM watchlist)
  AND trade_date BETWEEN DATE '2025-02-03' AND DATE '2025-02-28'
