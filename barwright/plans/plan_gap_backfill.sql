WITH delivered AS (
    SELECT DISTINCT symbol, trade_date
    FROM {{kept_quotes}}
    WHERE trade_date IN (SELECT trade_date FROM raw_bars)
)
SELECT ticker, gap_start, gap_end, missing_sessions,
       count(trade_date) AS delivered_sessions,
       CASE WHEN count(trade_date) = missing_sessions THEN 'land' ELSE 'download' END AS action
FROM {{missing_session_gaps}}
LEFT JOIN delivered ON symbol = ticker AND trade_date BETWEEN gap_start AND gap_end
GROUP BY ticker, gap_start, gap_end, missing_sessions
