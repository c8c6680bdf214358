-- uses: month_rows, clean_train, clean_test
SELECT 'train' AS split, count(*) AS rows, any_value(b.lo) AS lower, any_value(b.hi) AS upper,
       count(*) FILTER (WHERE s.ClosePrice < b.lo) AS below, count(*) FILTER (WHERE s.ClosePrice > b.hi) AS above,
       count(*) FILTER (WHERE s.ClosePrice < b.lo OR s.ClosePrice > b.hi) AS removed,
       100.0 * count(*) FILTER (WHERE s.ClosePrice < b.lo OR s.ClosePrice > b.hi) / count(*) AS removed_pct
FROM tr_segment s, tr_bounds b
UNION ALL
SELECT 'test', count(*), any_value(b.lo), any_value(b.hi),
       count(*) FILTER (WHERE s.ClosePrice < b.lo), count(*) FILTER (WHERE s.ClosePrice > b.hi),
       count(*) FILTER (WHERE s.ClosePrice < b.lo OR s.ClosePrice > b.hi),
       100.0 * count(*) FILTER (WHERE s.ClosePrice < b.lo OR s.ClosePrice > b.hi) / count(*)
FROM te_segment s, te_bounds b
