-- uses: holdout
WITH b AS (
  SELECT *, CASE WHEN a <= 500000 THEN '< $500k' WHEN a <= 1000000 THEN '$500k–1M' WHEN a <= 2000000 THEN '$1M–2M'
                 WHEN a <= 5000000 THEN '$2M–5M' ELSE '> $5M' END AS price_band
  FROM scored WHERE model = 'boost_leaf' AND a > 0
), m AS (
  SELECT price_band, count(*) AS n, sum((a - d) ^ 2) AS sse, var_pop(a) * count(*) AS sst,
         avg(100 * abs(a - d) / a) AS mape, quantile_cont(100 * abs(a - d) / a, 0.5) AS mdape
  FROM b GROUP BY price_band
)
SELECT price_band, n, n / sum(n) OVER () AS share,
       CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2,
       mape, mdape
FROM m
