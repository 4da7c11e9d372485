WITH delivered AS (SELECT * FROM {{kept_quotes}} WHERE from_newest = 1)
SELECT trade_date, open_price, high_price, low_price, close_price, adj_close_price, volume,
       ticker_symbol, dt, ticker
FROM (
    SELECT * FROM raw_bars ANTI JOIN delivered USING (dt, ticker)
    UNION ALL BY NAME
    SELECT * FROM delivered
)
