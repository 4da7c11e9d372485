-- The cosine of every pair of tickers that take part, in both orders.
WITH units AS (
    SELECT ticker, trade_date, log_return / sqrt(sum(log_return ^ 2) OVER whole) AS unit
    FROM {{log_returns}}
    WINDOW whole AS (PARTITION BY ticker)
    QUALIFY count(*) OVER whole >= 20 AND bool_or(log_return <> 0) OVER whole
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, sum(a.unit * b.unit) AS similarity
FROM units a
JOIN units b USING (trade_date)
GROUP BY ALL
