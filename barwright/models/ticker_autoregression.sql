WITH paired AS (
    SELECT *, lag(log_return) OVER (PARTITION BY ticker ORDER BY trade_date) AS return_before
    FROM {{log_returns}}
)
SELECT ticker, count(return_before) AS pairs,
       regr_intercept(log_return, return_before) AS intercept,
       regr_slope(log_return, return_before) AS slope,
       max(trade_date) AS last_date,
       arg_max(price, trade_date) * exp(intercept + slope * arg_max(log_return, trade_date))
           AS forecast_price
FROM paired
GROUP BY ticker
HAVING pairs >= 20 AND count(DISTINCT return_before) > 1
