WITH slugs AS (SELECT ticker, list(DISTINCT ticker_symbol) AS symbols FROM raw_bars GROUP BY ticker)
SELECT bar_id AS legacy_bar_id, trade_date,
       open_price, high_price, low_price, close_price, adj_close_price, volume,
       CASE WHEN len(symbols) = 1 THEN symbols[1] ELSE ticker END AS ticker_symbol,
       dt, ticker,
       CASE WHEN len(symbols) = 1 THEN 'lake'
            WHEN len(symbols) > 1 THEN 'ambiguous'
            ELSE 'unknown' END AS symbol_source
FROM (SELECT * FROM {{dated_legacy_bars}} ANTI JOIN raw_bars USING (dt, ticker))
LEFT JOIN slugs USING (ticker)
WHERE trade_date IS NOT NULL
