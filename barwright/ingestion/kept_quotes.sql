-- The vendor quotes that become bars, with their download's rank within the lake partition.
SELECT *,
       dense_rank() OVER (PARTITION BY dt, ticker ORDER BY fetched_at, fetch_id) AS from_oldest,
       dense_rank() OVER (PARTITION BY dt, ticker ORDER BY fetched_at DESC, fetch_id DESC)
           AS from_newest
FROM {{parsed_lines of vendor_quotes}}
WHERE kept
