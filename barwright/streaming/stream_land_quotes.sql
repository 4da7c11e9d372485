SELECT DISTINCT fetch_id, line_no,
       trade_date, open_price, high_price, low_price, close_price, adj_close_price, volume,
       ticker_symbol, dt, ticker
FROM {{kept_quotes}}
WHERE from_newest = 1
