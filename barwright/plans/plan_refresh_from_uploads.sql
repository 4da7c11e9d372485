WITH named AS (
    SELECT ticker, min(dt) AS refresh_from, max(dt) AS last_dt,
           count(DISTINCT dt) AS named_days, count(DISTINCT message_id) AS messages
    FROM {{named_partitions}}
    GROUP BY ticker
)
SELECT *,
       (SELECT count(DISTINCT dt) FROM raw_bars r
        WHERE r.ticker = named.ticker AND r.dt >= refresh_from) AS days_to_rewrite
FROM named
