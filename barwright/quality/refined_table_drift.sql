WITH earlier AS (SELECT * FROM raw_bars WHERE landed_at < TIMESTAMP '2025-03-17'),
compared AS (
    SELECT n.ticker, n.trade_date,
           CASE WHEN o.ticker IS NULL THEN 'missing' ELSE 'stale' END AS finding,
           concat_ws(
               ',',
               if(o.opening_price IS DISTINCT FROM n.opening_price, 'opening_price', NULL),
               if(o.high_price IS DISTINCT FROM n.high_price, 'high_price', NULL),
               if(o.low_price IS DISTINCT FROM n.low_price, 'low_price', NULL),
               if(o.closing_price IS DISTINCT FROM n.closing_price, 'closing_price', NULL),
               if(o.adjusted_close IS DISTINCT FROM n.adjusted_close, 'adjusted_close', NULL),
               if(o.volume_total IS DISTINCT FROM n.volume_total, 'volume_total', NULL),
               if(round(o.close_ma_5, 8) IS DISTINCT FROM round(n.close_ma_5, 8),
                  'close_ma_5', NULL),
               if(o.close_delta IS DISTINCT FROM n.close_delta, 'close_delta', NULL)) AS differing
    FROM {{refine_daily_bars}} n
    LEFT JOIN {{refined_rows of earlier}} o
        ON o.ticker = n.ticker AND o.trade_date IS NOT DISTINCT FROM n.trade_date
)
SELECT ticker, trade_date, finding, if(finding = 'stale', differing, NULL) AS stale_columns
FROM compared
WHERE finding = 'missing' OR differing <> ''
