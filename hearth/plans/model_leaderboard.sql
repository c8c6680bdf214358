-- uses: holdout
WITH rows AS (
  SELECT model, a, d, a_log, predicted_log FROM scored
  UNION ALL SELECT 'blend_equal', actual_price, exp(blend_equal_log) - 1, ln(1 + actual_price), blend_equal_log FROM blends WHERE actual_price > 0
  UNION ALL SELECT 'blend_weighted', actual_price, exp(blend_weighted_log) - 1, ln(1 + actual_price), blend_weighted_log FROM blends WHERE actual_price > 0
), m AS (
  SELECT model, count(*) AS n, sum((a - d) ^ 2) AS sse, var_pop(a) * count(*) AS sst,
         sum((a_log - predicted_log) ^ 2) AS sse_l, var_pop(a_log) * count(*) AS sst_l,
         avg(100 * abs(a - d) / a) AS mape, quantile_cont(100 * abs(a - d) / a, 0.5) AS mdape
  FROM rows GROUP BY model
)
SELECT model, n,
       CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2_dollars,
       CASE WHEN n < 2 THEN NULL WHEN sst_l = 0 THEN (CASE WHEN sse_l = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse_l / sst_l END AS r2_log,
       mape, mdape
FROM m
