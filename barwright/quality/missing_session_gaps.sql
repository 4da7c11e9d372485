-- Lists every missing session and groups them by the last date held before them.
WITH held AS (
    SELECT DISTINCT ticker_symbol AS ticker, trade_date FROM raw_bars WHERE trade_date IS NOT NULL
),
steps AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_date FROM held
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_sessions
FROM steps
JOIN (SELECT DISTINCT trade_date AS day FROM held) ON day > trade_date AND day < next_date
GROUP BY ticker, trade_date
