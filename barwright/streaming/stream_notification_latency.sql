SELECT f.dt, f.ticker, landed_at, min(sent_at) AS notified_at,
       (epoch_us(notified_at) - epoch_us(landed_at)) // 1000 AS latency_ms
FROM raw_bars f
LEFT JOIN {{named_partitions}} n
    ON n.dt = f.dt AND n.ticker = f.ticker
    AND sent_at BETWEEN landed_at AND landed_at + INTERVAL 1 HOUR
GROUP BY f.dt, f.ticker, landed_at
