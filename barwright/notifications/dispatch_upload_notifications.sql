SELECT message_id,
       CASE WHEN len(objects) > 0 THEN 'started' ELSE 'ignored' END AS status,
       len(objects) AS object_count,
       CASE WHEN len(objects) > 0 THEN to_json(objects)::VARCHAR END AS manifest
FROM {{parsed_messages}}
