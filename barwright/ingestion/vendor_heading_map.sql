WITH fields(field, prefix) AS (
    VALUES ('trade_date', NULL), ('open_price', 'open'), ('high_price', 'high'),
           ('low_price', 'low'), ('close_price', 'close'), ('adj_close_price', 'adj close'),
           ('volume', 'volume')
),
headings AS (
    SELECT frame_id,
           generate_subscripts(headings, 1) AS place,
           array_to_string(list_filter(unnest(headings), lambda level: level <> ''), '_') AS name
    FROM vendor_frames
)
SELECT f.frame_id, field,
       arg_min(name, place) AS heading,
       min(place)::INTEGER AS heading_pos,
       count(place)::INTEGER AS candidates
FROM (SELECT frame_id, field, prefix FROM vendor_frames, fields) f
LEFT JOIN headings h
    ON h.frame_id = f.frame_id
    AND CASE WHEN field = 'trade_date' THEN name = 'Date' ELSE starts_with(lower(name), prefix) END
GROUP BY ALL
