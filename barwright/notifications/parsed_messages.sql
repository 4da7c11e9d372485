-- Each delivery with the bucket and key of all its records and of the valid ones.
WITH documents AS (
    SELECT message_id, sent_at, CASE WHEN json_valid(payload) THEN payload END::JSON AS document
    FROM upload_notifications
)
SELECT message_id, sent_at,
       coalesce(json_type(document) = 'OBJECT', false) AS readable,
       list_transform(
           coalesce(json_extract(document, '$.Records[*]'), []),
           lambda record: {'bucket': record ->> '$.s3.bucket.name',
                           'key': record ->> '$.s3.object.key'}) AS records,
       list_filter(records, lambda record: record.bucket <> '' AND record.key <> '') AS objects
FROM documents
