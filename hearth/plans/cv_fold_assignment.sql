-- uses: month_rows, clean_train
WITH o AS (
  SELECT source_file, file_row, row_number() OVER (ORDER BY file_month, source_file, file_row) - 1 AS p,
         count(*) OVER () AS n
  FROM tr_clean
), k AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM o)
SELECT source_file, file_row,
       CAST(CASE WHEN p < (q + 1) * rem THEN p // (q + 1) ELSE rem + (p - (q + 1) * rem) // q END AS INTEGER) AS fold
FROM k
