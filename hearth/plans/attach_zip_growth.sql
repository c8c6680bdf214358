-- uses: month_rows, clean_train, clean_test
WITH panel AS (
  SELECT ZIP_prefix, CAST(date_trunc('month', CloseDate) AS DATE) AS CloseMonth,
         quantile_cont(ClosePrice, 0.5) AS median_price
  FROM tr_clean WHERE CloseDate IS NOT NULL GROUP BY 1, 2
), growth AS (
  SELECT *, (median_price - lag(median_price) OVER w) / lag(median_price) OVER w AS g
  FROM panel WINDOW w AS (PARTITION BY ZIP_prefix ORDER BY CloseMonth)
), filled AS (
  SELECT *, first_value(g IGNORE NULLS) OVER (PARTITION BY ZIP_prefix ORDER BY CloseMonth
                                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS gf
  FROM growth
), rate AS (SELECT ZIP_prefix, avg(gf) AS zip_growth_rate FROM filled GROUP BY 1)
SELECT 'train' AS split, c.source_file, c.file_row, c.ZIP_prefix, r.zip_growth_rate
FROM tr_clean c LEFT JOIN rate r USING (ZIP_prefix)
UNION ALL
SELECT 'test', c.source_file, c.file_row, c.ZIP_prefix, r.zip_growth_rate
FROM te_clean c LEFT JOIN rate r USING (ZIP_prefix)
