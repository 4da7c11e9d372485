WITH landed AS (SELECT dt, ticker, max(landed_at) AS landed_at FROM raw_bars GROUP BY dt, ticker)
SELECT dt, ticker, count(DISTINCT message_id) AS messages, max(sent_at) AS last_sent_at, landed_at,
       CASE WHEN landed_at IS NULL THEN 'not_in_lake'
            WHEN messages = 0 THEN 'unannounced'
            WHEN last_sent_at < landed_at THEN 'stale_notice'
            ELSE 'ok' END AS status
FROM (SELECT * FROM {{named_partitions}} FULL JOIN landed USING (dt, ticker))
GROUP BY dt, ticker, landed_at
HAVING messages > 0 OR landed_at >= (SELECT min(sent_at) FROM upload_notifications)
