WITH returns AS {{log_returns}},
paired AS (
    SELECT listed.ticker AS symbol, other.ticker, listed.log_return AS x, other.log_return AS y
    FROM returns listed
    JOIN returns other USING (trade_date)
    WHERE listed.ticker IN (SELECT symbol FROM watchlist) AND other.ticker <> listed.ticker
)
SELECT symbol, ticker, count(*) AS common_days, covar_samp(x, y) AS covariance,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM paired
GROUP BY symbol, ticker
HAVING count(*) >= 20
