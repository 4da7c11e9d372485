WITH legacy AS (SELECT *, ticker AS ticker_symbol FROM {{dated_legacy_bars}})
SELECT * FROM {{refined_rows of legacy}}
