-- Each record of each message once, with the partition that its key names.
WITH records AS (
    SELECT DISTINCT message_id, sent_at, generate_subscripts(records, 1)::INTEGER AS record_pos,
           unnest(records).bucket AS bucket_name, unnest(records).key AS object_key
    FROM {{parsed_messages}}
)
SELECT *, coalesce(bucket_name <> '' AND object_key <> '', false) AS is_valid
FROM {{decoded_keys of records}}
