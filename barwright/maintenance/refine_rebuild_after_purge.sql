WITH retained AS (
    SELECT * FROM raw_bars WHERE dt > (SELECT last_day(min(dt)) FROM raw_bars)
)
SELECT * FROM {{refined_rows of retained}}
