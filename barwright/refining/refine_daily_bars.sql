SELECT * FROM {{refined_rows of raw_bars}}
