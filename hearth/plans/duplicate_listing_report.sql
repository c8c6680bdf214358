-- uses: month_rows, clean_train
SELECT source_file, file_row, ListingId, ClosePrice, CloseDate, City, LivingArea, BedroomsTotal, occurrences
FROM (SELECT *, count(*) OVER (PARTITION BY ListingId) AS occurrences FROM tr_plausible)
WHERE occurrences > 1
