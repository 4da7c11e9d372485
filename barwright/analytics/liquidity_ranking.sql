WITH months AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, ticker,
           sum(closing_price * volume_total) AS traded_value,
           traded_value / sum(volume_total) AS weighted_price
    FROM {{daily_bars}}
    WHERE volume_total > 0 AND NOT starts_with(ticker, '^')
    GROUP BY month_start, ticker
)
SELECT *, row_number() OVER ranking AS place,
       traded_value / sum(traded_value) OVER (PARTITION BY month_start) AS value_share,
       sum(traded_value) OVER ranking / sum(traded_value) OVER (PARTITION BY month_start)
           AS cumulative_share
FROM months
WINDOW ranking AS (PARTITION BY month_start ORDER BY traded_value DESC, ticker)
