-- uses: month_rows
SELECT source_file, file_row, ListingId, file_month,
       CASE WHEN file_month = t.m THEN 'test' ELSE 'train' END AS split
FROM month_rows, test_month t
WHERE file_month <= t.m
