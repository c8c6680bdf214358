-- uses: month_rows, clean_train
SELECT CAST(row_number() OVER (ORDER BY file_month, source_file, file_row) AS INTEGER) AS position,
       source_file, file_row, ListingId, ClosePrice, CloseDate, City, LivingArea, BedroomsTotal, BathroomsTotalInteger
FROM tr_clean
ORDER BY file_month, source_file, file_row
LIMIT 10
