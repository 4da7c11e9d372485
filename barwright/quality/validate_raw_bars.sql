WITH comparable AS (
    SELECT *,
           nullif(open_price, 'nan') AS o, nullif(high_price, 'nan') AS h,
           nullif(low_price, 'nan') AS l, nullif(close_price, 'nan') AS c,
           list_filter([open_price, high_price, low_price, close_price, adj_close_price],
                       lambda price: NOT isfinite(price) OR price <= 0) AS bad_prices
    FROM raw_bars
),
checked AS (
    SELECT bar_id,
           unnest([
               CASE WHEN trade_date IS NULL THEN 'no_date' END,
               CASE WHEN trade_date <> dt
                      OR ticker <> replace(replace(ticker_symbol, '.', '_'), '^', 'idx_')
                    THEN 'misfiled' END,
               CASE WHEN open_price IS NULL OR close_price IS NULL THEN 'incomplete' END,
               CASE WHEN len(bad_prices) > 0 THEN 'bad_price' END,
               CASE WHEN h < l THEN 'high_below_low' END,
               CASE WHEN o > h OR c > h OR o < l OR c < l THEN 'outside_range' END,
               CASE WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END
           ]) AS rule_name,
           ticker_symbol, trade_date
    FROM comparable
)
SELECT bar_id, rule_name, ticker_symbol AS ticker, trade_date
FROM checked
WHERE rule_name IS NOT NULL
