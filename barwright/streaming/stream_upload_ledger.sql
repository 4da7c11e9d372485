SELECT message_id, record_pos, sent_at, bucket_name, object_key, dt, ticker
FROM {{parsed_records}}
WHERE is_valid
