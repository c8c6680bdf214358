-- uses: month_rows, clean_train
WITH cells AS (
  FROM (SELECT COLUMNS(* EXCLUDE (ListPrice, OriginalListPrice, DaysOnMarket))::VARCHAR FROM tr_dedupe)
  UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(*)))
),
shares AS (
  SELECT name, round_even(100.0 * count(*) FILTER (v IS NULL OR v = 'nan') / count(*), 2) AS missing_pct FROM cells GROUP BY name
)
SELECT name AS "column", missing_pct, missing_pct > 80 AS dropped FROM shares WHERE missing_pct > 0
