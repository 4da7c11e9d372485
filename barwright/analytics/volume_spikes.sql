WITH medians AS (
    SELECT *,
           median(volume_total::DOUBLE) OVER (
               PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
           ) AS median_volume
    FROM {{daily_bars}}
)
SELECT ticker, trade_date, volume_total, median_volume,
       volume_total / median_volume AS volume_ratio, closing_price - close_before AS close_delta
FROM medians
WHERE bar_no > 20 AND median_volume > 0 AND volume_total > 3 * median_volume
