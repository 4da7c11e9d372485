WITH trusted AS (
    SELECT *
    FROM raw_bars
    WHERE bar_id NOT IN (SELECT bar_id FROM {{validate_raw_bars}})
    QUALIFY bar_id = min(bar_id) OVER (
        PARTITION BY ticker_symbol, trade_date, open_price, high_price, low_price, close_price,
                     adj_close_price, volume)
)
SELECT * FROM {{refined_rows of trusted}}
