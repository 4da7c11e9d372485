WITH steps AS (
    SELECT ticker, trade_date, lag(trade_date) OVER history AS previous_date,
           adjusted_close / closing_price AS factor,
           lag(factor) OVER history / factor AS step
    FROM {{daily_bars}}
    WHERE isfinite(adjusted_close) AND adjusted_close > 0
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT *,
       CASE WHEN step < 0.8 THEN 'split' WHEN step < 1 THEN 'dividend' ELSE 'reverse' END
           AS event_kind
FROM steps
WHERE step < 0.997 OR step > 1.003
