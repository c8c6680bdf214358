-- uses: month_rows, clean_train
WITH z AS (
  SELECT ZIP_prefix, bool_or(in_train) AS in_train FROM (
    SELECT DISTINCT ZIP_prefix, true AS in_train FROM tr_clean
    UNION ALL SELECT '900', false
  ) GROUP BY 1
)
SELECT ZIP_prefix, CAST(row_number() OVER (ORDER BY ZIP_prefix) AS INTEGER) AS position, in_train,
       ZIP_prefix = (SELECT min(ZIP_prefix) FROM tr_clean) AS baseline
FROM z
