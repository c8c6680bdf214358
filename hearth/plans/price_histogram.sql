-- uses: month_rows, clean_train
WITH p AS (SELECT ClosePrice AS v FROM tr_dedupe WHERE ClosePrice IS NOT NULL AND NOT isnan(ClosePrice)),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 60 AS w FROM p),
b AS (
  SELECT CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((v - r.lo) / r.w) AS INTEGER) + 1, 60) END AS bin, count(*) AS n
  FROM p, r GROUP BY 1
)
SELECT g.bin, r.lo + (g.bin - 1) * r.w AS lo, r.lo + g.bin * r.w AS hi, coalesce(b.n, 0) AS n
FROM range(1, 61) g(bin) CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
