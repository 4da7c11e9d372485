WITH dated AS (SELECT * FROM raw_bars WHERE trade_date IS NOT NULL)
SELECT ticker, trade_date, closing_price, volume_total, close_ma_5, close_delta
FROM {{refined_rows of dated}}
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
