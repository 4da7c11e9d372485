SELECT ticker_symbol AS ticker, trade_date, count(*) AS row_count,
       count(DISTINCT [open_price, high_price, low_price, close_price, adj_close_price])
           AS price_versions,
       count(DISTINCT (dt, r.ticker)) AS folders,
       min(bar_id) AS first_bar_id,
       first(volume ORDER BY bar_id) AS first_volume,
       sum(volume)::BIGINT AS volume_total,
       coalesce(list_sum(list(volume ORDER BY bar_id)[2:]), 0)::BIGINT AS excess_volume
FROM raw_bars r
GROUP BY ticker_symbol, trade_date
HAVING count(*) > 1
