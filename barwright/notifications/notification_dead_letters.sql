SELECT message_id, 0 AS record_pos,
       CASE WHEN readable THEN 'no_records' ELSE 'unreadable' END AS reason,
       NULL AS object_key
FROM {{parsed_messages}}
WHERE len(records) = 0
UNION
SELECT message_id, record_pos,
       CASE WHEN coalesce(bucket_name, '') = '' THEN 'no_bucket'
            WHEN coalesce(object_key, '') = '' THEN 'no_key'
            WHEN undecodable THEN 'undecodable_key'
            ELSE 'not_a_partition' END,
       object_key
FROM {{parsed_records}}
WHERE NOT is_valid OR dt IS NULL
