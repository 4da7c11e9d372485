SELECT trade_date, open_price, high_price, low_price, close_price, adj_close_price, volume,
       ticker_symbol, dt, ticker
FROM (
    SELECT * FROM raw_bars
    UNION ALL BY NAME
    SELECT * FROM {{kept_quotes}} ANTI JOIN raw_bars USING (dt, ticker) WHERE from_oldest = 1
)
