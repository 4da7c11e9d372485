SELECT trade_date, count(*) AS members, avg(log_return) AS mean_return,
       stddev_samp(log_return) AS dispersion,
       100 * exp(sum(avg(log_return)) OVER (ORDER BY trade_date)) AS index_level
FROM {{log_returns}}
WHERE NOT starts_with(ticker, '^')
GROUP BY trade_date
