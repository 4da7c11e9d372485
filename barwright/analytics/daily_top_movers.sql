WITH moves AS (SELECT *, closing_price / close_before AS ratio FROM {{daily_bars}})
SELECT trade_date, CASE WHEN ratio > 1 THEN 'gainer' ELSE 'loser' END AS side,
       CASE WHEN ratio > 1
            THEN row_number() OVER (PARTITION BY trade_date ORDER BY ratio DESC, ticker)
            ELSE row_number() OVER (PARTITION BY trade_date ORDER BY ratio, ticker)
       END::INTEGER AS place,
       ticker, closing_price, closing_price - close_before AS close_delta,
       100 * (ratio - 1) AS change_pct
FROM moves
WHERE ratio <> 1
QUALIFY place <= 10
