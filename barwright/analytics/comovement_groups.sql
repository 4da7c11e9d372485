WITH RECURSIVE links AS (
    SELECT ticker_a, ticker_b FROM {{return_similarities}} WHERE similarity >= 0.75
),
reached AS (
    SELECT ticker_a AS ticker, ticker_b AS member FROM links
    UNION
    SELECT ticker, ticker_b FROM reached JOIN links ON ticker_a = member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) - 1 FROM links WHERE ticker_a = ticker) AS links
FROM reached
GROUP BY ticker
