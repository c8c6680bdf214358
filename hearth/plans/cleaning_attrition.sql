-- uses: month_rows, clean_train, clean_test
WITH counts AS (
  SELECT 'train' AS split, 0 AS step, 'input' AS step_name, (SELECT count(*) FROM tr_input) AS rows
  UNION ALL SELECT 'train', 1, 'segment', (SELECT count(*) FROM tr_segment)
  UNION ALL SELECT 'train', 2, 'price', (SELECT count(*) FROM tr_price)
  UNION ALL SELECT 'train', 3, 'leakage', (SELECT count(*) FROM tr_price)
  UNION ALL SELECT 'train', 4, 'area', (SELECT count(*) FROM tr_area)
  UNION ALL SELECT 'train', 5, 'location', (SELECT count(*) FROM tr_location)
  UNION ALL SELECT 'train', 6, 'plausible', (SELECT count(*) FROM tr_plausible)
  UNION ALL SELECT 'train', 7, 'dedupe', (SELECT count(*) FROM tr_dedupe)
  UNION ALL SELECT 'train', 8, 'sparse', (SELECT count(*) FROM tr_dedupe)
  UNION ALL SELECT 'train', 9, 'zip', (SELECT count(*) FROM tr_clean)
  UNION ALL SELECT 'test', 0, 'input', (SELECT count(*) FROM te_input)
  UNION ALL SELECT 'test', 1, 'segment', (SELECT count(*) FROM te_segment)
  UNION ALL SELECT 'test', 2, 'price', (SELECT count(*) FROM te_price)
  UNION ALL SELECT 'test', 3, 'leakage', (SELECT count(*) FROM te_price)
  UNION ALL SELECT 'test', 4, 'area', (SELECT count(*) FROM te_area)
  UNION ALL SELECT 'test', 5, 'location', (SELECT count(*) FROM te_location)
  UNION ALL SELECT 'test', 6, 'plausible', (SELECT count(*) FROM te_plausible)
  UNION ALL SELECT 'test', 7, 'dedupe', (SELECT count(*) FROM te_dedupe)
  UNION ALL SELECT 'test', 8, 'sparse', (SELECT count(*) FROM te_dedupe)
  UNION ALL SELECT 'test', 9, 'zip', (SELECT count(*) FROM te_clean)
)
SELECT c.split, c.step, c.step_name, c.rows,
       CASE WHEN b.rows = 0 THEN 0.0 ELSE 100.0 * (b.rows - c.rows) / b.rows END AS removed_pct
FROM counts c JOIN counts b ON b.split = c.split AND b.step = 0
