-- uses: holdout
WITH v AS (
  SELECT 'actual' AS series, a AS x FROM scored WHERE model = 'boost_leaf'
  UNION ALL SELECT 'predicted', d FROM scored WHERE model = 'boost_leaf'
), r AS (SELECT series, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v GROUP BY series),
c AS (
  SELECT v.series, CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((x - r.lo) / r.w) AS INTEGER) + 1, 50) END AS bin, count(*) AS n
  FROM v JOIN r USING (series) GROUP BY 1, 2
)
SELECT r.series, CAST(g.bin AS INTEGER) AS bin, r.lo + (g.bin - 1) * r.w AS lo, r.lo + g.bin * r.w AS hi, coalesce(c.n, 0) AS n
FROM r CROSS JOIN range(1, 51) g(bin) LEFT JOIN c ON c.series = r.series AND c.bin = g.bin
