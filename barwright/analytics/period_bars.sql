WITH periods AS (
    SELECT ticker, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
           first(opening_price ORDER BY trade_date) AS opening_price,
           max(high_price) FILTER (NOT isnan(high_price)) AS high_price,
           min(low_price) FILTER (NOT isnan(low_price)) AS low_price,
           last(closing_price ORDER BY trade_date) AS closing_price,
           sum(volume_total)::BIGINT AS volume_total,
           count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS period_kind FROM {{daily_bars}})
    GROUP BY ALL
)
SELECT *,
       closing_price
           - lag(closing_price) OVER (PARTITION BY ticker, period_kind ORDER BY period_start)
           AS close_delta
FROM periods
