SELECT run_id,
       CASE WHEN coalesce(start_arg, '') = '' THEN started_at::DATE - 7
            ELSE TRY_CAST(regexp_extract(start_arg, '^\d{4}-\d\d-\d\d$') AS DATE) END AS start_date,
       CASE WHEN coalesce(end_arg, '') = '' THEN started_at::DATE
            ELSE TRY_CAST(regexp_extract(end_arg, '^\d{4}-\d\d-\d\d$') AS DATE) END AS end_date,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
            WHEN start_date > end_date THEN 'start_after_end'
            ELSE 'ok' END AS status,
       CASE WHEN tickers IS NULL THEN 1 ELSE len(list_distinct(tickers)) END AS symbol_count,
       CASE WHEN local_output <> '' THEN 'local'
            WHEN dry_run OR coalesce(bucket_name, '') = '' THEN 'none'
            WHEN overwrite_flag THEN 'overwrite'
            ELSE 'skip_existing' END AS write_mode,
       CASE write_mode WHEN 'local' THEN local_output
                       WHEN 'none' THEN NULL
                       ELSE bucket_name || '/' || coalesce(key_prefix, 'raw') END AS destination
FROM ingestion_runs
