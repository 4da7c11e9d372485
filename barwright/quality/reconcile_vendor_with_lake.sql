WITH vendor AS (
    SELECT symbol, trade_date,
           first(close_price ORDER BY fetched_at DESC, fetch_id DESC, line_no) AS vendor_close
    FROM {{kept_quotes}}
    GROUP BY symbol, trade_date
)
SELECT symbol, v.trade_date,
       CASE WHEN ticker IS NULL THEN 'missing_in_lake' ELSE 'close_differs' END AS finding,
       vendor_close, closing_price AS lake_close
FROM vendor v
LEFT JOIN {{refine_daily_bars}} r ON r.ticker = v.symbol AND r.trade_date = v.trade_date
WHERE lake_close IS NULL
   OR isnan(lake_close)
   OR (lake_close <> vendor_close AND abs(lake_close - vendor_close) > 0.005)
