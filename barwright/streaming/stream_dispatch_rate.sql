SELECT date_trunc('hour', sent_at) AS hour_start,
       count(*) AS deliveries,
       count(*) - count(DISTINCT message_id) AS redeliveries,
       count(*) FILTER (len(objects) > 0) AS started,
       count(*) FILTER (len(objects) = 0) AS ignored,
       sum(len(objects))::BIGINT AS object_count
FROM {{parsed_messages}}
GROUP BY hour_start
