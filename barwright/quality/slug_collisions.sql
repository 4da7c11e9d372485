WITH symbols AS (
    SELECT symbol, replace(replace(symbol, '.', '_'), '^', 'idx_') AS slug
    FROM (SELECT symbol FROM vendor_quotes UNION SELECT ticker_symbol FROM raw_bars)
),
days AS (SELECT DISTINCT symbol, slug, dt FROM symbols JOIN raw_bars ON ticker_symbol = symbol)
SELECT symbol, slug,
       count(*) OVER (PARTITION BY slug) AS symbols_in_slug,
       (SELECT count(*) FROM days WHERE days.symbol = s.symbol) AS lake_days,
       (SELECT count(DISTINCT dt) FROM days own JOIN days other USING (slug, dt)
        WHERE own.symbol = s.symbol AND other.symbol <> own.symbol) AS shared_days
FROM symbols s
QUALIFY symbols_in_slug > 1
