-- uses: month_rows, clean_train
WITH c AS (SELECT PostalCode, count(*) AS n FROM tr_dedupe WHERE PostalCode IS NOT NULL GROUP BY 1)
SELECT 'most' AS "end", CAST(rank AS INTEGER) AS rank, PostalCode, n FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, PostalCode) AS rank FROM c) WHERE rank <= 20
UNION ALL
SELECT 'least', CAST(rank AS INTEGER), PostalCode, n FROM (
  SELECT *, row_number() OVER (ORDER BY n, PostalCode) AS rank FROM c) WHERE rank <= 10
