WITH ages AS (
    SELECT (valid_from::DATE - trade_date)::INTEGER AS age_days,
           count(*) AS revisions,
           count(*) FILTER (valid_to IS NULL) AS final_revisions
    FROM {{quote_revision_history}}
    WHERE version_no > 1
    GROUP BY ALL
)
SELECT *, sum(revisions) OVER (ORDER BY age_days) / sum(revisions) OVER () AS share_caught
FROM ages
