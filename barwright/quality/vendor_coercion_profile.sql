WITH cells AS (
    SELECT symbol,
           unnest(['open', 'high', 'low', 'close', 'adj_close', 'volume']) AS field,
           unnest([open_text, high_text, low_text, close_text, adj_close_text, volume_text])
               AS cell,
           unnest([open_price, high_price, low_price, close_price, adj_close_price, volume_number])
               AS number
    FROM {{parsed_lines of vendor_quotes}}
)
SELECT symbol, field,
       count(*) FILTER (coalesce(trim(cell, ' '), '') = '') AS missing,
       count(number) AS parsed,
       count(*) FILTER (trim(cell, ' ') <> '' AND number IS NULL) AS unreadable,
       count(number) FILTER (
           field = 'volume' AND number IS DISTINCT FROM TRY_CAST(trunc(number) AS BIGINT)
       ) AS altered
FROM cells
GROUP BY symbol, field
