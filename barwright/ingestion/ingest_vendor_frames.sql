WITH places AS (
    SELECT frame_id, map(list(field), list(heading_pos)) AS place
    FROM {{vendor_heading_map}}
    GROUP BY frame_id
),
frame_lines AS (
    SELECT symbol,
           line[place['trade_date']] AS date_text,
           line[place['open_price']] AS open_text,
           line[place['high_price']] AS high_text,
           line[place['low_price']] AS low_text,
           line[place['close_price']] AS close_text,
           line[place['adj_close_price']] AS adj_close_text,
           line[place['volume']] AS volume_text
    FROM (SELECT frame_id, symbol, unnest(cell_rows) AS line FROM vendor_frames)
    JOIN places USING (frame_id)
)
SELECT trade_date, open_price, high_price, low_price, close_price, adj_close_price, volume,
       ticker_symbol, dt, ticker
FROM {{parsed_lines of frame_lines}}
WHERE kept
