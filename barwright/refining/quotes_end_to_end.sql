WITH landed AS (SELECT *, line_no AS bar_id FROM {{kept_quotes}} WHERE from_newest = 1)
SELECT * FROM {{refined_rows of landed}}
