SELECT fetch_id, line_no, symbol,
       CASE WHEN trade_date IS NULL THEN 'no_date'
            WHEN open_price IS NULL THEN 'no_open'
            ELSE 'no_close' END AS reason,
       CASE reason WHEN 'no_date' THEN date_text
                   WHEN 'no_open' THEN open_text
                   ELSE close_text END AS bad_text
FROM {{parsed_lines of vendor_quotes}}
WHERE NOT kept
