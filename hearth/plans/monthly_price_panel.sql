-- uses: month_rows, clean_train
WITH panel AS (
  SELECT ZIP_prefix, CAST(date_trunc('month', CloseDate) AS DATE) AS CloseMonth, count(*) AS n,
         quantile_cont(ClosePrice, 0.5) AS median_price
  FROM tr_clean WHERE CloseDate IS NOT NULL GROUP BY 1, 2
)
SELECT *, (median_price - prev_median) / prev_median AS mom_growth
FROM (SELECT *, lag(median_price) OVER (PARTITION BY ZIP_prefix ORDER BY CloseMonth) AS prev_median FROM panel)
