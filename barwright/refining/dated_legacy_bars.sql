SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(trade_date, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS trade_date
)
FROM legacy_bars
