SELECT ticker, trade_date, adjusted_close AS price
FROM {{refine_daily_bars}}
WHERE trade_date IS NOT NULL AND isfinite(adjusted_close) AND adjusted_close > 0
