WITH lines AS (
    SELECT symbol, fetched_at, fetch_id, trade_date, close_price, adj_close_price,
           adj_close_price / close_price AS factor
    FROM {{parsed_lines of vendor_quotes}}
    WHERE trade_date IS NOT NULL AND least(close_price, adj_close_price) > 0
      AND isfinite(close_price) AND isfinite(adj_close_price)
    QUALIFY row_number() OVER (PARTITION BY symbol, fetch_id, trade_date ORDER BY line_no) = 1
),
newest AS (
    SELECT DISTINCT ON (symbol, trade_date) * FROM lines ORDER BY fetched_at DESC, fetch_id DESC
),
dates AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_date
    FROM newest
),
links AS (
    SELECT DISTINCT ON (d.symbol, d.trade_date) d.symbol, d.trade_date, a.factor / b.factor AS link
    FROM dates d
    JOIN lines a ON (a.symbol, a.trade_date) = (d.symbol, d.trade_date)
    JOIN lines b ON (b.symbol, b.fetch_id, b.trade_date) = (a.symbol, a.fetch_id, d.next_date)
    ORDER BY a.fetched_at DESC, a.fetch_id DESC
),
steps AS (
    SELECT *, if(next_date IS NULL, factor, link) AS step
    FROM dates LEFT JOIN links USING (symbol, trade_date)
)
SELECT symbol, trade_date, close_price, adj_close_price AS fetched_adj_close,
       close_price * product(coalesce(step, 1)) OVER onward AS restated_adj_close,
       count(*) FILTER (step IS NULL) OVER onward AS unlinked_dates
FROM steps
WINDOW onward AS (PARTITION BY symbol ORDER BY trade_date DESC)
