WITH returns AS {{log_returns}},
paired AS (
    SELECT own.ticker, own.log_return AS y, market.log_return AS x
    FROM returns own
    JOIN returns market USING (trade_date, previous_date)
    WHERE market.ticker = '^ZQX' AND own.ticker <> '^ZQX'
)
SELECT ticker, count(*) AS pairs,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM paired
GROUP BY ticker
HAVING count(*) >= 20
