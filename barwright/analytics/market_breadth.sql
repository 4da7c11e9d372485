WITH bars AS (
    SELECT *,
           avg(closing_price) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 4 PRECEDING)
               AS average
    FROM {{daily_bars}}
),
days AS (
    SELECT trade_date, count(*) AS tickers,
           count(*) FILTER (closing_price > close_before) AS advancing,
           count(*) FILTER (closing_price < close_before) AS declining,
           count(*) FILTER (closing_price = close_before) AS unchanged,
           count(*) FILTER (closing_price - average > 1e-9 * average) AS above_ma_5,
           sum(volume_total)::BIGINT AS volume_total
    FROM bars
    GROUP BY trade_date
)
SELECT *, (sum(advancing - declining) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM days
