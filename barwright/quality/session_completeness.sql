WITH held AS (
    SELECT DISTINCT ticker_symbol, trade_date FROM raw_bars WHERE trade_date <= DATE '2025-03-28'
),
lives AS (
    SELECT min(trade_date) AS first_date, max(trade_date) + 14 AS last_date
    FROM held
    GROUP BY ticker_symbol
),
calendar AS (
    SELECT unnest(generate_series(min(trade_date), DATE '2025-03-28', INTERVAL 1 DAY))::DATE AS day
    FROM held
),
counted AS (
    SELECT day AS trade_date,
           (SELECT count(*) FROM lives WHERE day BETWEEN first_date AND last_date) AS listed,
           (SELECT count(*) FROM held WHERE held.trade_date = day) AS present
    FROM calendar
)
SELECT *,
       CASE WHEN present = 0 THEN 'absent'
            WHEN present < listed * 0.8::DOUBLE THEN 'partial'
            ELSE 'complete' END AS status
FROM counted
WHERE present > 0 OR isodow(trade_date) <= 5
