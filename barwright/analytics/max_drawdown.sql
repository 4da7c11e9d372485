WITH prices AS (
    SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak
    FROM {{adjusted_prices}}
),
troughs AS (
    SELECT ticker, peak, 1 - price / peak AS max_drawdown,
           CASE WHEN price < peak THEN trade_date END AS trough_date
    FROM prices
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY price / peak, trade_date) = 1
)
SELECT ticker, max_drawdown,
       min(trade_date) FILTER (trade_date < trough_date AND price = t.peak) AS peak_date,
       trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND price >= t.peak) AS recovery_date
FROM troughs t
JOIN prices USING (ticker)
GROUP BY ticker, max_drawdown, trough_date
