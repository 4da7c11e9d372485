WITH latest AS (
    SELECT * FROM lake_changes QUALIFY changed_at = max(changed_at) OVER (PARTITION BY dt, ticker)
),
lake AS (
    SELECT * FROM raw_bars ANTI JOIN latest USING (dt, ticker)
    UNION ALL BY NAME
    SELECT *, change_id + (1::HUGEINT << 64) AS bar_id FROM latest WHERE NOT removed
),
listed AS (
    SELECT unnest(CASE WHEN json_valid(manifest) THEN manifest END ->> '$[*].key') AS object_key
    FROM refine_requests
),
named AS (
    SELECT ticker_symbol AS ticker
    FROM (SELECT * FROM raw_bars UNION ALL BY NAME SELECT * FROM lake) ever
    WHERE ever.ticker IN (SELECT ticker FROM {{decoded_keys of listed}})
),
earlier AS (SELECT * FROM {{refined_rows of raw_bars}} SEMI JOIN named USING (ticker)),
later AS (SELECT * FROM {{refined_rows of lake}} SEMI JOIN named USING (ticker))
SELECT unnest(if(later.ticker IS NULL, earlier, later)),
       CASE WHEN earlier.ticker IS NULL THEN 'inserted'
            WHEN later.ticker IS NULL THEN 'deleted'
            ELSE 'changed' END AS change_kind
FROM earlier
FULL JOIN later
    ON earlier.ticker = later.ticker AND earlier.trade_date IS NOT DISTINCT FROM later.trade_date
WHERE struct_update(earlier, close_ma_5 := 0) IS DISTINCT FROM struct_update(later, close_ma_5 := 0)
   OR earlier.close_ma_5 IS DISTINCT FROM later.close_ma_5
      AND (abs(earlier.close_ma_5 - later.close_ma_5) < 1e-9) IS NOT TRUE
