SELECT trade_date, open_price, high_price, low_price, close_price, adj_close_price, volume,
       ticker_symbol, dt, ticker
FROM {{parsed_lines of vendor_quotes}}
WHERE kept
  AND symbol IN (SELECT symbol FROM watchlist)
  AND dt BETWEEN DATE '2025-03-21' AND DATE '2025-03-28'
QUALIFY rank() OVER (PARTITION BY dt, ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
