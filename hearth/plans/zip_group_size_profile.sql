-- uses: month_rows, clean_train
WITH sizes AS (
  SELECT 'PostalCode' AS level, CAST(count(*) AS DOUBLE) AS size FROM tr_dedupe WHERE PostalCode IS NOT NULL GROUP BY PostalCode
  UNION ALL
  SELECT 'ZIP_prefix', CAST(count(*) AS DOUBLE) FROM tr_dedupe WHERE PostalCode IS NOT NULL GROUP BY substr(PostalCode, 1, 3)
)
SELECT level, count(*) AS groups, avg(size) AS mean, stddev_samp(size) AS std, min(size) AS min,
       quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50, quantile_cont(size, 0.75) AS q75, max(size) AS max
FROM sizes GROUP BY level
