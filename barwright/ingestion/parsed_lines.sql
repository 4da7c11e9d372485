-- Vendor lines with every cell parsed, whether or not the line is kept.
WITH numbered AS (
    SELECT *,
           list_transform(
               [open_text, high_text, low_text, close_text, adj_close_text, volume_text],
               lambda cell: CASE
                   WHEN regexp_full_match(
                       lower(trim(cell, ' ')), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
                   THEN TRY_CAST(trim(cell, ' ') AS DOUBLE)
               END) AS numbers
    FROM input_rows
)
SELECT * EXCLUDE (numbers),
       TRY_CAST(regexp_extract(trim(date_text, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS trade_date,
       numbers[1] AS open_price,
       numbers[2] AS high_price,
       numbers[3] AS low_price,
       numbers[4] AS close_price,
       numbers[5] AS adj_close_price,
       numbers[6] AS volume_number,
       coalesce(TRY_CAST(trunc(numbers[6]) AS BIGINT), 0) AS volume,
       symbol AS ticker_symbol,
       trade_date AS dt,
       replace(replace(symbol, '.', '_'), '^', 'idx_') AS ticker,
       trade_date IS NOT NULL AND open_price IS NOT NULL AND close_price IS NOT NULL AS kept
FROM numbered
