SELECT *
FROM {{refine_daily_bars}}
WHERE ticker IN (
    SELECT ticker_symbol FROM raw_bars WHERE ticker IN (SELECT ticker FROM {{named_partitions}})
)
