-- Rows that have an object_key, with the partition that it names.
WITH decoded AS (
    SELECT *,
           contains(regexp_replace(object_key, '%[0-9A-Fa-f]{2}', '', 'g'), '%') AS undecodable,
           regexp_extract(
               CASE WHEN NOT undecodable THEN try(url_decode(replace(object_key, '+', ' '))) END,
               '/dt=(\d{4}-\d\d-\d\d)/ticker=([^/]+)/data\.parquet$', ['day', 'slug']) AS folders
    FROM input_rows
)
SELECT * EXCLUDE (folders),
       TRY_CAST(folders.day AS DATE) AS dt,
       CASE WHEN dt IS NOT NULL THEN folders.slug END AS ticker
FROM decoded
