WITH bars AS (
    SELECT *,
           avg(closing_price) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 4 PRECEDING)
               AS average
    FROM {{daily_bars}}
),
signals AS (
    SELECT *, unnest([1, 5, 20]) AS horizon
    FROM bars
    WHERE bar_no >= 5 AND abs(closing_price - average) > 1e-9 * average
)
SELECT s.ticker, CASE WHEN s.closing_price > s.average THEN 'above' ELSE 'below' END AS side,
       horizon, count(*) AS signals,
       count(*) FILTER (later.closing_price > s.closing_price) AS gains,
       avg(later.closing_price / s.closing_price) AS mean_growth,
       min(later.closing_price / s.closing_price) AS worst_growth,
       max(later.closing_price / s.closing_price) AS best_growth
FROM signals s
JOIN bars later ON later.ticker = s.ticker AND later.bar_no = s.bar_no + horizon
GROUP BY ALL
