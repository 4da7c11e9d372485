WITH pauses AS (
    SELECT *,
           sent_at > lag(sent_at) OVER (PARTITION BY bucket_name ORDER BY sent_at)
               + INTERVAL 5 MINUTES AS after_pause
    FROM {{stream_upload_ledger}}
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY bucket_name ORDER BY sent_at) AS burst
    FROM pauses
)
SELECT bucket_name, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(DISTINCT message_id) AS messages, count(*) AS object_count
FROM numbered
GROUP BY bucket_name, burst
